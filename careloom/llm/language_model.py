"""Score texts with an n-gram language model trained on the corpus itself.

The model keeps every training n-gram without pruning, so it is never collected on one node. As in
Brants et al., "Large language models in machine translation" (2007), texts are scored in blocks.
Each block emits its distinct n-grams with their local training counts and receives their global
counts. From these it builds the automaton states and arcs reachable by its texts, and traverses
them. N-grams are keyed across blocks by 63-bit hashes.
"""

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import mix_hashes
from careloom.llm.backoff import ROOT_STATE, BackoffAutomaton, NGramIndex, Smoothing
from careloom.llm.tallies import (
    BITS_PER_HOP,
    SLICE_SCHEMA,
    CountExchange,
    decode_totals,
)
from careloom.llm.workers import coalesce_batches, prepare_workers

ORDER = 3
BLOCK_BYTES = 7 << 20

SCORE_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    bits_per_hop: int = BITS_PER_HOP,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. The result
    has one row per input row. It keeps only the id column and adds ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (the corpus-wide total), the log10
    probability of the text under the add-one unigram model (``base_score``) and under the model of
    the given ``order`` (``score``), and ``perplexity``.

    A null or empty text has only the end token. Duplicate rows each count in training, and a null
    ``held_out`` is treated as false. With no training texts, every score is 0. The model memorizes
    its training texts, so only compare the scores of held-out texts with each other.

    Args:
        block_bytes: Bytes of text that a task scores at a time. Does not affect results.
        bits_per_hop: See :class:`careloom.llm.tallies.CountExchange`. Does not affect results.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    prepare_workers(spark)
    df = docs.select(
        F.col(id_col).alias("id"),
        F.ifnull(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).alias("text"),
    )
    # With as many reducers as blocks, each reducer aggregates about one block's worth of n-grams.
    n_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_reducers = max(n_bytes / block_bytes, spark.sparkContext.defaultParallelism, 2)
    exchange = CountExchange(ceil(log2(n_reducers)), bits_per_hop)

    def emit_local_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            texts = _deserialize_batch(block["content"])
            ngrams = NGramIndex(texts["text"], order)
            counts = ngrams.counts(~texts["held_out"].to_numpy(zero_copy_only=False))
            key_order = ngrams.by_key()
            slices = exchange.slices(
                block["block"], ngrams.keys[key_order], counts[key_order]
            )
            yield from slices.to_batches()

    def score_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        texts = _deserialize_batch(block["content"][0].as_py())
        ngrams = NGramIndex(texts["text"], order)
        counts = np.empty(len(ngrams.keys), np.int64)
        counts[ngrams.by_key()], n_distinct = decode_totals(global_counts)
        automaton = BackoffAutomaton(ngrams, counts, n_distinct, smoothing)
        return pa.table(
            {
                "id": texts["id"],
                "held_out": texts["held_out"],
                "n_tokens": ngrams.lengths,
                "n_known": ngrams.sum_by_text(np.sign(counts[ngrams.tape + 1])),
                "train_tokens": np.full(len(texts), counts[ROOT_STATE]),
                "base_score": ngrams.sum_by_text(automaton.token_weights[ngrams.tape]),
                "score": ngrams.sum_by_text(automaton.traverse(ngrams.tape)),
            }
        )

    blocks = build_text_blocks(df, block_bytes)
    global_counts = exchange.answers(blocks.mapInArrow(emit_local_counts, SLICE_SCHEMA))
    cogrouped = blocks.groupBy("block").cogroup(global_counts.groupBy("sender"))
    scores = cogrouped.applyInArrow(
        score_block, f"id {df.dtypes[0][1]}, {SCORE_SCHEMA}"
    )
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scores.select(F.col("id").alias(id_col), *scores.columns[1:], perplexity)


def build_text_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize rows into compressed blocks, with one shuffle shared by counting and scoring.

    Rows are sorted first so that a task retried after executor loss produces the same blocks.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_index = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block_index, table in enumerate(
            coalesce_batches(batches, block_bytes), first_index
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.combine_chunks())
            block_id = mix_hashes(np.array([block_index], np.uint64)).view(np.int64)
            yield pa.record_batch(
                {"block": block_id, "content": [sink.getvalue().to_pybytes()]}
            )

    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(
        serialize_blocks, "block long, content binary"
    ).repartition("block")


def _deserialize_batch(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()
