"""NumPy helpers for ragged arrays and hashes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into ``n_rows`` lists, one per row. ``row_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute the XXH64 hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh64_intdigest(value, seed) for value in values), np.uint64, len(values)
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finaliser, which is collision-free."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in hash order, and the dense rank of every hash.

    A direct sort is several times faster than an argsort, so each index is packed into the low bits
    of its hash before sorting. A merge sort then fixes the few elements this leaves out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = np.bitwise_and(sort_keys, index_mask, out=sort_keys).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks
