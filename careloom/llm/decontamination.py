"""Detect and remove benchmark contamination in training documents.

Text is tokenized into runs of letters and digits, with A-Z lower-cased, so matching ignores ASCII
case and punctuation. A hash index of the benchmark's word n-grams is broadcast. Each task slides a
window over its documents and verifies every hash match word by word. Documents are not shuffled.

A benchmark too large for one broadcast is split into shards. Each shard but the last costs one
extra scan, whose hits are joined to the documents before the final scan.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import group_values_by_row, concat_ranges, mix_hashes
from careloom.llm.frames import (
    restore_passthrough_columns,
    expand_struct,
    join_lookup,
    alias_passthrough_columns,
)
from careloom.llm.spans import replace_spans
from careloom.llm.words import ALPHANUMERIC, TokenizedTexts
from careloom.llm.workers import make_arrow_udf
from careloom.storage.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# A shard's index uses about ten times this much memory on each worker.
BENCHMARK_SHARD_BYTES = 32 << 20

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans", "contaminated")
SCAN_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>,"
    " hit_spans array<struct<start: int, end: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    part_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document word is a hit if it is part of a matching n-gram. The added columns are ``n_words``,
    ``n_hit``, ``item_ids`` (sorted, as strings), ``hit_spans`` (runs of consecutive hits) and
    ``contaminated``, which is true if at least ``min_hit_percent`` of the words are hits.

    A text with no words is not contaminated, and an item with no words matches nothing. Items are
    deduplicated. An item with a null id produces hits but is omitted from ``item_ids``.

    Args:
        part_bytes: Target bytes of benchmark text per shard. Shards are indexed and broadcast one
            at a time.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_shards = ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / part_bytes
    )

    def broadcast_shard_index(shard: int) -> Broadcast:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        )
        return spark.sparkContext.broadcast(
            BenchmarkNGramIndex(shard_items.toArrow(), window_words)
        )

    def scan(index: Broadcast, known_hits: Column) -> Column:
        scan_udf = make_arrow_udf(
            spark, lambda *batch: index.value.scan(*batch), SCAN_SCHEMA
        )
        return expand_struct(scan_udf("text", known_hits))

    no_hits = F.array().cast("array<int>")
    df = alias_passthrough_columns(docs, text=F.col(text_col))
    shard_hits = []
    for shard in range(1, n_shards):
        index = broadcast_shard_index(shard)
        hits = df.select(_hash_text(), scan(index, no_hits)).where(
            "size(hit_words) > 0"
        )
        shard_hits.append(
            materialize(
                hits.select("text_key", "hit_words", "item_ids").distinct(), "hits"
            )
        )
        index.destroy()

    if shard_hits:
        df = join_lookup(
            df.select("*", _hash_text()), _merge_hits(shard_hits), "text_key", "left"
        )
    else:
        df = df.withColumns({"known_hits": no_hits, "known_items": F.array()})
    n_hit = F.size("hit_words").cast("long")
    item_ids = F.array_union("item_ids", F.ifnull("known_items", F.array()))
    annotated_df = df.select(
        "*", scan(broadcast_shard_index(0), F.coalesce("known_hits", no_hits))
    ).withColumns(
        {
            "n_hit": n_hit,
            "item_ids": F.sort_array(F.array_compact(item_ids)),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        }
    )
    return restore_passthrough_columns(annotated_df, docs, RESULT_COLUMNS)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    drop_documents: bool = True,
    cut_spans: bool = True,
    **options: float,
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the remaining ones.

    The input columns are preserved, and texts with no hits, including nulls, are unchanged.
    ``options`` are passed to :func:`find_contamination`.
    """
    annotated_df = find_contamination(
        alias_passthrough_columns(docs, text=F.col(text_col)), benchmark, **options
    )
    if drop_documents:
        annotated_df = annotated_df.where("NOT contaminated")
    if not cut_spans:
        return restore_passthrough_columns(annotated_df, docs)
    cleaned_text = replace_spans(
        F.col("text"), F.col("hit_spans"), lambda span: F.lit("")
    )
    return restore_passthrough_columns(
        annotated_df, docs, changes={text_col: cleaned_text}
    )


def _hash_text() -> Column:
    return F.md5("text").alias("text_key")


def _merge_hits(shard_hits: list[DataFrame]) -> DataFrame:
    """Merge per-shard hits into one row per text. Each shard has at most one row per text."""
    return (
        reduce(DataFrame.union, shard_hits)
        .groupBy("text_key")
        .agg(
            F.flatten(F.collect_list("hit_words")).alias("known_hits"),
            F.flatten(F.collect_list("item_ids")).alias("known_items"),
        )
    )


@dataclass(frozen=True)
class _FixedLengthNGrams:
    """The distinct n-grams of one length, with collision-free hashes."""

    length: int
    seed: int
    hashes: pd.Index
    starts: np.ndarray
    """The word offset of one occurrence of each n-gram in the benchmark."""
    items: pa.ListArray
    """The row indices of the items that contain each n-gram."""


class BenchmarkNGramIndex:
    """A hash index of the word n-grams in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC).words()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        self._by_length = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            n_ngrams = words.counts[rows] - length + 1
            starts = concat_ranges(words.offsets[rows], n_ngrams)
            self._by_length.append(
                self._index(starts, np.repeat(rows, n_ngrams), length)
            )

    def scan(self, texts: pa.Array, known_hits: pa.ListArray) -> dict:
        """Find the hits in a batch of texts and merge them with ``known_hits``."""
        tokenized = TokenizedTexts(texts, ALPHANUMERIC)
        words = tokenized.words()
        rows, n_texts = words.rows, len(texts)
        codes = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        codes = codes[words.codes]

        # A match cannot cross a text boundary or contain an out-of-vocabulary word.
        positions = np.arange(len(codes))
        limits = np.where(codes < 0, positions, words.offsets[1:][rows])
        max_lengths = np.minimum.accumulate(limits[::-1])[::-1] - positions

        is_hit = np.zeros(len(codes), bool)
        known_rows = pc.list_parent_indices(known_hits).to_numpy()
        is_hit[words.offsets[known_rows] + known_hits.flatten().to_numpy()] = True
        pairs = [np.empty(0, np.int64)]
        for ngrams in self._by_length:
            starts, ngram_ids = self._occurrences(
                ngrams, codes, positions[max_lengths >= ngrams.length]
            )
            for offset in range(ngrams.length):
                is_hit[starts + offset] = True
            matches = np.unique(rows[starts] << 32 | ngram_ids)
            item_rows = ngrams.items.take(matches & 0xFFFFFFFF)
            text_rows = (matches >> 32)[pc.list_parent_indices(item_rows).to_numpy()]
            pairs.append(text_rows << 32 | item_rows.flatten().to_numpy())

        pairs = np.unique(np.concatenate(pairs))
        hits = np.flatnonzero(is_hit)
        # Add the row index so that a run of hits cannot continue into the next text.
        is_boundary = np.diff(hits + rows[hits], prepend=-2, append=-2) != 1
        first = hits[is_boundary[:-1]]
        last = hits[is_boundary[1:]]
        word_indices = (hits - words.offsets[rows[hits]]).astype(np.int32)
        return {
            "n_words": words.counts,
            "hit_words": group_values_by_row(rows[hits], word_indices, n_texts),
            "item_ids": group_values_by_row(
                pairs >> 32, self._item_ids.take(pairs & 0xFFFFFFFF), n_texts
            ),
            "hit_spans": group_values_by_row(
                rows[first], tokenized.spans(rows[first], first, last), n_texts
            ),
        }

    def _index(
        self, starts: np.ndarray, item_rows: np.ndarray, length: int
    ) -> _FixedLengthNGrams:
        for seed in count():
            hashes = hash_windows(self._codes, starts, length, seed)
            hashes, first, ngram_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            if self._agree(self._codes, starts, starts[first][ngram_ids], length).all():
                pairs = np.unique(ngram_ids << 32 | item_rows)
                postings = group_values_by_row(
                    pairs >> 32, pairs & 0xFFFFFFFF, len(hashes)
                )
                return _FixedLengthNGrams(
                    length, seed, pd.Index(hashes), starts[first], postings
                )

    def _occurrences(
        self, ngrams: _FixedLengthNGrams, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` with a verified match, and the index of each matched n-gram."""
        hashes = hash_windows(codes, starts, ngrams.length, ngrams.seed)
        ngram_ids = ngrams.hashes.get_indexer(hashes)
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        verified = self._agree(codes, starts, ngrams.starts[ngram_ids], ngrams.length)
        return starts[verified], ngram_ids[verified]

    def _agree(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        benchmark_starts: np.ndarray,
        length: int,
    ) -> np.ndarray:
        word_matches = (
            codes[starts + i] == self._codes[benchmark_starts + i]
            for i in range(length)
        )
        return reduce(np.logical_and, word_matches)


def hash_windows(
    codes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash the window of ``length`` word codes beginning at each offset in ``starts``."""
    multiplier = mix_hashes(np.array([seed + 1], np.uint64)) | 1
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * multiplier + codes[starts + offset].astype(np.uint64)
    return hashes
