"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the
``documents`` schema and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import bpe
from careloom.llm.decontamination import decontaminate
from careloom.llm.frames import text_or_empty
from careloom.llm.pii import redact_personal_data
from careloom.llm.quality_rules import filter_by_quality
from careloom.llm.simhash import drop_near_duplicates
from careloom.llm.tables import read_table, repartition_if_small
from careloom.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop short, repetitive, over-stripped or null texts."""
    return _recompute_n_chars(filter_by_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark spans from the remaining ones."""
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any rows."""
    return _recompute_n_chars(redact_personal_data(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode to its text. Null text yields no IDs."""
    decoded_df = bpe.round_trip(docs, bpe.Vocabulary.load())
    is_lossless = F.col("decoded") == text_or_empty("text").cast("binary")
    return decoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("round_trip")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii_redaction", remove_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = materialize(
            transform(spark, repartition_if_small(docs), sf_dir), stage_name
        )
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
