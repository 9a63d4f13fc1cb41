"""Queries that run each operator with its standard parameters on a corpus directory.

The directory contains the tables ``documents`` (doc_id, text, source), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html). Large outputs are returned as
SHA-256 digests so that runs are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import bpe, packing, toxicity
from careloom.llm.decontamination import find_contamination
from careloom.llm.language_model import score_texts
from careloom.llm.pages.extraction import extract_main_text
from careloom.llm.pii import find_personal_data
from careloom.llm.pii_kinds import PII_TYPES
from careloom.llm.quality_rules import METRIC_COLUMNS, judge_quality
from careloom.llm.secret_scan import SECRET_FORMATS, find_secrets
from careloom.llm.simhash import near_duplicate_groups
from careloom.llm.tables import read_table, read_texts
from careloom.storage.scratch import create_scratch_folder

SEQUENCE_LENGTH = 2048
SEVERITY_LEVELS = 3
N_FOLDS, HELD_OUT_FOLD = 7, 2


def packed_sequences(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences to ``path`` (default: a scratch folder)."""
    docs = read_texts(spark, source_dir)
    sequences = packing.pack_texts(docs, bpe.Vocabulary.load(), SEQUENCE_LENGTH)
    return packing.write_packed(
        sequences, path or create_scratch_folder(spark, "packed").path
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and the items it overlaps with."""
    benchmark_df = read_table(spark, source_dir, "benchmark")
    return find_contamination(read_texts(spark, source_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    return bpe.round_trip(read_texts(spark, source_dir), bpe.Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the PII spans in each document."""
    base_kinds = [pii_type.name for pii_type in PII_TYPES if pii_type.base]
    spans_df = find_personal_data(read_texts(spark, source_dir))
    return spans_df.select("doc_id", *_summarize_spans(F.col("pii_spans"), base_kinds))


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the labeled documents, then grade each document's toxicity from 0 (none) to 3."""
    docs = read_texts(spark, source_dir)
    training_set = toxicity.build_training_set(
        docs, read_table(spark, source_dir, "labels")
    )
    model = training_set.graded_by_markers(SEVERITY_LEVELS).fit()
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the spans of credentials and random keys in each document."""
    spans_df = find_secrets(read_texts(spark, source_dir))
    return spans_df.select(
        "doc_id", *_summarize_spans(F.col("secret_spans"), SECRET_FORMATS)
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a trigram model trained with one of seven folds held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD
    return score_texts(read_texts(spark, source_dir), is_held_out)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_texts(spark, source_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_texts(spark, source_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    result_cols = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return judge_quality(read_texts(spark, source_dir)).select(
        "doc_id", *METRIC_COLUMNS, *result_cols
    )


def _summarize_spans(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return base span counts per kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter(spans, lambda span: span["base"])
    return [
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
