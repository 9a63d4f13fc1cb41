"""Rejecting poor documents, and removing the lines that a host repeats across its documents.

Menus, footers and licence notices recur in many documents of a host. Each line is reduced to a
hash, and only the hashes are shuffled to be counted. Everything runs on built-in functions.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.frames import (
    restore_passthrough_columns,
    expand_struct,
    join_lookup,
    alias_passthrough_columns,
    text_or_empty,
)
from careloom.llm.spans import let
from careloom.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityThresholds:
    """When a line is removed and a document is rejected."""

    min_words: int = 50
    max_repeat_percent: float = 50
    line_max_docs: int = 5
    """A line is removed if it is in more of a host's documents than this ..."""
    line_max_percent: float = 0.2
    """... and in more than this share of them, which spares common sentences on a large host."""
    max_removed_percent: float = 50
    """A document is depleted if the removed lines hold more than this share of its words."""


def judge_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Add each document's measures, its text without the host's frequent lines, and the verdict.

    Words are separated by ASCII white space. The measures are ``n_words``, their ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in a three-word window that the text has more than once).
    ``base_failed`` marks texts that are too short or too repetitive. ``clean_text`` lacks
    ``n_removed_lines`` lines with ``n_removed_words`` words. A document is ``kept`` unless it
    failed or is depleted.

    Lines are compared by their letters, in lower case, with every number read as 0; a line with
    neither stays. Documents with the same text count as one, so a much copied article is left to
    de-duplication and not taken for boilerplate. The documents without a host form one host. A
    null text has no words, and so fails.
    """
    rows = alias_passthrough_columns(
        docs, id=F.col(id_col), text=text_or_empty(text_col), host=F.xxhash64(host_col)
    )
    rows = rows.withColumn("version", F.xxhash64("host", "text"))
    removed = _find_frequent_lines(rows, limits)
    same_document = F.expr("id <=> removed_id AND version = removed_version")

    n_words = F.col("n_words")
    n_removed_words = F.ifnull("removed_words", F.lit(0))
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    failed = (n_words < limits.min_words) | repetitive
    depleted = 100 * n_removed_words > limits.max_removed_percent * n_words
    judged = (
        _add_quality_metrics(rows)
        .join(removed, same_document, "left")
        .withColumns(
            {
                "base_failed": failed,
                "kept": ~(failed | depleted),
                "n_removed_lines": F.ifnull(
                    F.array_size("removed_lines"), F.lit(0)
                ).cast("long"),
                "n_removed_words": n_removed_words,
                "clean_text": _remove_lines(F.col("text"), F.col("removed_lines")),
            }
        )
    )
    return restore_passthrough_columns(judged, docs, RESULT_COLUMNS)


def filter_by_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with their own columns and clean texts."""
    rows = alias_passthrough_columns(
        docs, doc_id=F.col(id_col), text=F.col(text_col), source=F.col(host_col)
    )
    kept = judge_quality(rows, limits).where("kept")
    return restore_passthrough_columns(
        kept, docs, changes={text_col: F.col("clean_text")}
    )


def _find_frequent_lines(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each document with frequent lines, their numbers and how many words they hold."""
    letters = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]+", "")
    lines = rows.select("id", "host", "version", F.posexplode(F.split("text", "\n")))
    lines = lines.toDF("id", "host", "version", "number", "line").select(
        "id",
        "host",
        "version",
        "number",
        F.regexp_count("line", F.lit(WORD_PATTERN)).alias("n_words"),
        F.regexp_replace(letters, r"\p{N}+", "0").alias("normal"),
    )
    line_key = F.when(F.col("normal") != "", F.xxhash64("host", "normal"))
    lines = materialize(lines.withColumn("line_key", line_key).drop("normal"), "lines")

    # Distinct counts are first grouped with the document, so no host or line meets in one task.
    hosts = lines.where("number = 0").groupBy("host")
    hosts = hosts.agg(F.count_distinct("version").alias("host_docs"))
    repeated = (
        lines.where("line_key IS NOT NULL")
        .groupBy("host", "line_key")
        .agg(F.count_distinct("version").alias("n_docs"))
        .where(F.col("n_docs") > limits.line_max_docs)
    )
    frequent = join_lookup(
        materialize(repeated, "repeated-lines"), hosts, "host"
    ).where(100 * F.col("n_docs") > limits.line_max_percent * F.col("host_docs"))
    return (
        join_lookup(lines, frequent.select("line_key"), "line_key", "left_semi")
        .groupBy(F.expr("id AS removed_id"), F.expr("version AS removed_version"))
        .agg(F.collect_set(F.struct("number", "n_words")).alias("lines"))
        .selectExpr(
            "removed_id",
            "removed_version",
            "lines.number AS removed_lines",
            "aggregate(lines.n_words, 0L, (total, n) -> total + n) AS removed_words",
        )
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    def others(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return F.when(numbers.isNull(), text).otherwise(let(F.split(text, "\n"), others))


def _add_quality_metrics(rows: DataFrame) -> DataFrame:
    """Add the measures. Sorting a text's windows puts the equal ones side by side."""
    words = F.col("words")
    windows = F.col("windows")
    steps = range(WINDOW_WORDS)
    n_windows = F.size(words) - WINDOW_WORDS + 1
    zipped = F.arrays_zip(
        *(F.slice(words, step + 1, n_windows).alias(f"word{step}") for step in steps),
        F.sequence(F.lit(1), n_windows).alias("place"),
    )

    def same(window: Column, other: Column) -> Column:
        return reduce(
            operator.and_, (window[f"word{s}"] == other[f"word{s}"] for s in steps)
        )

    repeated = F.filter(
        windows,
        lambda own, i: same(own, F.get(windows, i - 1))
        | same(own, F.get(windows, i + 1)),
    )
    covered = F.transform(
        repeated, lambda own: F.array(*(own["place"] + step for step in steps))
    )
    n_repeat_words = F.ifnull(
        F.array_size(F.array_distinct(F.flatten(covered))), F.lit(0)
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        n_repeat_words,
    )
    named = (
        measure.cast("long").alias(name)
        for name, measure in zip(METRIC_COLUMNS, measures)
    )
    return (
        rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("windows", F.when(n_windows > 1, F.sort_array(zipped)))
        .select(*rows.columns, expand_struct(F.struct(*named)))
    )
