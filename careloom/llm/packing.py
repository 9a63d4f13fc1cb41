"""Pack tokenized documents into fixed-length training sequences.

Uses best-fit decreasing bin packing, as in Ding et al., "Fewer truncations improve language
modeling" (2024). Only documents longer than a sequence are split, and each segment, longest first,
goes to the sequence with the smallest remaining capacity that fits it. Each task packs its own
partition in bounded-size pools, so there is no shuffle. A pool of a few thousand sequences needs
almost no padding.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import lengths_to_offsets, concat_ranges
from careloom.llm.bpe import Vocabulary
from careloom.llm.frames import text_or_empty
from careloom.llm.workers import coalesce_batches, prepare_workers

POOL_TOKENS = 4 << 20


@dataclass(frozen=True)
class Layout:
    """The format of the packed sequences. ``n_ids`` is the largest token id plus one."""

    length: int
    pad_id: int
    n_ids: int

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 <= self.pad_id < self.n_ids:
            raise ValueError(
                "A layout needs a positive length and a padding id below n_ids"
            )

    @classmethod
    def of(cls, vocabulary: Vocabulary, length: int) -> "Layout":
        """Create a layout that pads with the end-of-text id, the first id after the vocabulary."""
        return cls(length, pad_id=vocabulary.size, n_ids=vocabulary.size + 1)

    @property
    def dtype(self) -> np.dtype:
        """The little-endian dtype of ids and positions: uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if max(self.n_ids, self.length) <= 1 << 16 else "<u4")

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode ``input_ids`` or ``position_ids`` into a matrix with one row per sequence."""
        return np.frombuffer(b"".join(column.to_pylist()), self.dtype).reshape(
            -1, self.length
        )


def pack_sequences(
    docs: DataFrame,
    layout: Layout,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack the documents' token ids and return one row per sequence.

    ``sequence_id`` is unique. ``input_ids`` and ``position_ids`` are binary-encoded arrays (see
    :meth:`Layout.matrix`). Positions reset to 0 at each segment, and are 0 in the padding after the
    first ``n_tokens``. Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and contains
    the tokens of ``doc_ids[i]`` starting at ``doc_offsets[i]``. No tokens are dropped.

    A null or empty token list produces no segment. Duplicate rows are each packed, null document
    ids are preserved, and other columns are dropped. A token id outside the layout's range raises
    an error.
    """
    df = docs.select(F.col(id_col), F.col(ids_col).cast("array<int>"))
    return _pack_rows(df, lambda ids: ids, layout, pool_tokens)


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack texts in one pass, like :func:`pack_sequences` with :meth:`Layout.of`.

    Token ids match :func:`careloom.llm.bpe.encode`, but come from the native ``tiktoken`` library.
    The end-of-text id is appended to each text, so a null or empty text produces only that token.
    """
    layout = Layout.of(vocabulary, length)
    end_of_text = np.array([layout.pad_id], np.uint32)
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def tokenize(texts: pa.Array) -> pa.ListArray:
        encode = broadcast_encoding.value.encode_to_numpy
        ids = [
            np.append(encode(text.as_py(), disallowed_special=()), end_of_text)
            for text in texts
        ]
        offsets = lengths_to_offsets([len(row) for row in ids])
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))

    df = docs.select(F.col(id_col), F.make_valid_utf8(text_or_empty(text_col)))
    return _pack_rows(df, tokenize, layout, pool_tokens)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back as a DataFrame."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def _pack_rows(
    df: DataFrame,
    to_ids: Callable[[pa.Array], pa.ListArray],
    layout: Layout,
    pool_tokens: int,
) -> DataFrame:
    """Pack (document id, body) rows, using ``to_ids`` to convert each body to token ids."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        tokenized = (
            pa.record_batch({"id": b["id"], "tokens": to_ids(b["body"])})
            for b in batches
        )
        for pool in coalesce_batches(tokenized, 4 * pool_tokens):
            sequences = _pack_pool(pool, layout, next_id)
            next_id += len(sequences)
            yield sequences

    prepare_workers(df.sparkSession)
    return df.toDF("id", "body").mapInArrow(
        pack_partition,
        "sequence_id long, n_tokens int, input_ids binary, position_ids binary,"
        f" cu_seqlens array<int>, doc_ids array<{df.dtypes[0][1]}>, doc_offsets array<long>",
    )


class CapacitySegmentTree:
    """A segment tree that indexes open sequences by remaining capacity.

    There is one leaf per capacity. It stores that capacity if any sequence currently has it, and 0
    otherwise. Each internal node stores the maximum of its children.
    """

    def __init__(self, length: int) -> None:
        self._first_leaf = 1 << length.bit_length()
        self._nodes = [0] * (2 * self._first_leaf)
        self._sequences = defaultdict(list)

    def add(self, sequence: int, capacity: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[capacity].append(sequence)
        self._set(capacity, capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` as (sequence, capacity), or None if none fits."""
        if self._nodes[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._nodes[2 * node] >= size else 2 * node + 1
        capacity = self._nodes[node]
        sequence = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        self._nodes[node] = value
        while node := node // 2:
            self._nodes[node] = max(self._nodes[2 * node], self._nodes[2 * node + 1])


def best_fit_decreasing(
    sizes: Sequence[int], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sequence index and start offset. Sizes must be from 1 to ``length``."""
    sequences, starts = np.zeros((2, len(sizes)), np.int64)
    tree, n_sequences = CapacitySegmentTree(length), 0
    for segment in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence, capacity = tree.take(sizes[segment]) or (n_sequences, length)
        n_sequences = max(n_sequences, sequence + 1)
        sequences[segment], starts[segment] = sequence, length - capacity
        tree.add(sequence, capacity - sizes[segment])
    return sequences, starts


def _pack_pool(pool: pa.Table, layout: Layout, first_id: int) -> pa.RecordBatch:
    token_lists = pool["tokens"].combine_chunks()
    tokens = token_lists.flatten().fill_null(-1).to_numpy()
    if len(tokens) and not 0 <= tokens.min() <= tokens.max() < layout.n_ids:
        raise ValueError(f"Token ids must lie from 0 to {layout.n_ids - 1}")

    lengths = token_lists.value_lengths().fill_null(0).to_numpy()
    n_segments = -(-lengths // layout.length)
    doc_indices = np.repeat(np.arange(len(token_lists)), n_segments)
    doc_offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * layout.length
    sizes = np.minimum(lengths[doc_indices] - doc_offsets, layout.length)
    sequences, starts = best_fit_decreasing(sizes.tolist(), layout.length)

    n_sequences = sequences.max(initial=-1) + 1
    input_ids = np.full((n_sequences, layout.length), layout.pad_id, layout.dtype)
    position_ids = np.zeros_like(input_ids)
    token_offsets = lengths_to_offsets(lengths)[doc_indices] + doc_offsets
    for sequence, start, offset, size in zip(sequences, starts, token_offsets, sizes):
        input_ids[sequence, start : start + size] = tokens[offset : offset + size]
        position_ids[sequence, start : start + size] = np.arange(size)

    order = np.lexsort((starts, sequences))
    first_segments = np.searchsorted(sequences[order], np.arange(n_sequences + 1))
    ends = (starts + sizes)[order].astype(np.int32)
    cu_seqlens = np.insert(ends, first_segments[:-1], 0)
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(n_sequences),
            "n_tokens": ends[first_segments[1:] - 1],
            "input_ids": pa.array([row.tobytes() for row in input_ids], pa.binary()),
            "position_ids": pa.array(
                [row.tobytes() for row in position_ids], pa.binary()
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                first_segments + np.arange(n_sequences + 1), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                first_segments, pool["id"].combine_chunks().take(doc_indices[order])
            ),
            "doc_offsets": pa.ListArray.from_arrays(first_segments, doc_offsets[order]),
        }
    )
