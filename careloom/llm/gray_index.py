"""A hierarchical index for Hamming-distance search.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries
over MapReduce" (2015). Codes that are adjacent in Gray order share most of their leading bits.
Each node stores the bits common to all its children, so every bit is compared once along a
root-to-leaf path, and a subtree is pruned as soon as the accumulated distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
QUERY_BATCH_SIZE = 1024


class GrayIndex:
    """A tree over Gray-ordered 64-bit ``patterns``. Only the bits set in ``masks`` are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = np.full_like(patterns, -1) if masks is None else masks
        self._levels = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            shared_masks = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            residual_masks = masks & ~np.repeat(shared_masks, FAN_OUT)[: len(masks)]
            self._levels.insert(0, (patterns, residual_masks))
            patterns, masks = shared_ones, shared_masks
        self._levels.insert(0, (patterns, masks))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and leaf indices of matching pairs, one query batch at a time.

        A pair matches if it differs in at most ``max_distance`` bits and in none of ``exact_bits``.
        """
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_ids = np.arange(
                batch_start, min(batch_start + QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.zeros_like(query_ids)
            distances = np.zeros(len(query_ids), np.uint8)
            for patterns, masks in self._levels:
                children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
                diff_bits = queries[query_ids, None] ^ patterns.take(
                    children, mode="clip"
                )
                diff_bits &= masks.take(children, mode="clip")
                child_distances = distances[:, None] + np.bitwise_count(
                    diff_bits.view(np.uint64)
                )
                is_match = (child_distances <= max_distance) & (
                    diff_bits & exact_bits == 0
                )
                is_match &= children < len(patterns)
                query_ids = query_ids[is_match.nonzero()[0]]
                nodes = children[is_match]
                distances = child_distances[is_match]
            yield query_ids, nodes
