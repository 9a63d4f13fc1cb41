"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Texts are split into pre-tokens, and each distinct pre-token in a batch is resolved in two tiers. A
minimal perfect hash looks up those already in the vocabulary. The rest are merged from their bytes
using a heap over a linked list, which takes ``O(n log n)`` time even for a very long pre-token.
No shuffle is required, and only the vocabulary is broadcast.
"""

import base64
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import lengths_to_offsets, concat_ranges
from careloom.llm.frames import text_or_empty, with_struct_fields
from careloom.llm.perfect_hash import PerfectHash
from careloom.llm.pre_tokens import PreTokenizer
from careloom.llm.workers import make_arrow_udf

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenisation regex used to train the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits for the per-worker LRU merge cache: maximum entries and maximum pre-token size in bytes.
REMEMBERED, REMEMBERED_BYTES = 400_000, 64

ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenise each text, adding ``token_ids`` and ``n_tokens``. No special tokens are used.

    Null or empty text produces no tokens, and invalid UTF-8 bytes are read as U+FFFD.
    """
    return _apply_codec(
        docs,
        vocabulary,
        _encode_batch,
        ENCODED_SCHEMA,
        text_or_empty(text_col).cast("binary"),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; null for a null list or an unknown id."""
    return _apply_codec(df, vocabulary, _decode_batch, "decoded binary", F.col(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one Python worker instead of two.

    Also adds ``id_bytes``, the ids serialised as little-endian unsigned 32-bit integers.
    """
    schema = f"{ENCODED_SCHEMA}, decoded binary, id_bytes binary"
    return _apply_codec(
        docs,
        vocabulary,
        _round_trip_batch,
        schema,
        text_or_empty(text_col).cast("binary"),
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable[..., dict],
    schema: str,
    column: Column,
) -> DataFrame:
    codec = df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    codec_udf = make_arrow_udf(
        df.sparkSession, lambda batch: batch_fn(codec.value, batch), schema
    )
    return with_struct_fields(df, codec_udf(column))


def _encode_batch(codec: "Codec", texts: pa.BinaryArray) -> dict:
    ids = codec.encode(texts)
    return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}


def _decode_batch(codec: "Codec", ids: pa.ListArray) -> dict:
    return {"decoded": codec.decode(ids)}


def _round_trip_batch(codec: "Codec", texts: pa.BinaryArray) -> dict:
    encoded = _encode_batch(codec, texts)
    id_bytes = [
        ids.values.to_numpy().astype("<u4").tobytes() for ids in encoded["token_ids"]
    ]
    return {
        **encoded,
        **_decode_batch(codec, encoded["token_ids"]),
        "id_bytes": id_bytes,
    }


class Codec:
    """BPE encoder and decoder for Arrow batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._splitter = PreTokenizer(vocabulary.pattern)
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(vocabulary.size)), pa.binary()
        )
        keys = pa.array(self._ranks.keys(), pa.binary())
        self._perfect_hash = PerfectHash(keys)
        slot_order = np.argsort(self._perfect_hash.slots(keys))
        self._slot_ids = np.fromiter(self._ranks.values(), np.int32)[slot_order]

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens = self._splitter.split(texts)
        dict_encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        ids, starts, lengths = self._resolve(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[codes])[
            lengths_to_offsets([len(pieces) for pieces in pre_tokens])
        ]
        return pa.ListArray.from_arrays(
            offsets, ids[concat_ranges(starts[codes], lengths[codes])]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _resolve(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the start and length of each pre-token's slice."""
        candidate_ids = self._slot_ids[self._perfect_hash.slots(pre_tokens)]
        needs_merge = pc.not_equal(self._tokens.take(candidate_ids), pre_tokens)
        merged = [
            (
                self._remembered(piece)
                if len(piece) <= REMEMBERED_BYTES
                else self._merge(piece)
            )
            for piece in pre_tokens.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        needs_merge = needs_merge.to_numpy(zero_copy_only=False)
        starts = np.arange(len(candidate_ids))
        lengths = np.ones(len(candidate_ids), np.int64)
        lengths[needs_merge] = np.fromiter(map(len, merged), np.int64) // 4
        starts[needs_merge] = (
            len(candidate_ids) + lengths_to_offsets(lengths[needs_merge])[:-1]
        )
        ids = np.concatenate([candidate_ids, np.frombuffer(b"".join(merged), np.int32)])
        return ids, starts, lengths

    @cached_property
    def _remembered(self) -> Callable[[bytes], bytes]:
        return lru_cache(REMEMBERED)(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        """Merge adjacent pairs by lowest rank, leftmost first. Returns the ids as packed int32s.

        Segments form a doubly linked list indexed by start offset. The heap uses lazy deletion:
        pairs invalidated by an earlier merge are detected from the links and skipped when popped.
        """
        get_rank, size = self._ranks.get, len(piece)
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 1))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if middle >= end or next_start[middle] != end:
                continue
            next_start[start], prev_start[end], next_start[middle] = end, start, size
            if (
                start > 0
                and (rank := get_rank(piece[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))

        ids, start = array("i"), 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids.tobytes()
