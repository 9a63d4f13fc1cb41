"""Tests for document quality metrics and boilerplate line removal."""

import pytest

from careloom.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityThresholds,
    filter_by_quality,
    judge_quality,
)
from careloom.llm.queries import quality_verdicts
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, collect_sorted, generate_text

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_quality_metrics_match_expected_values(documents):
    texts = ["a b c a b c d", "x x x x", "é#😀\n \né#😀\n \n<b>", None, "A b c a b c"]
    metrics_df = judge_quality(documents(texts)).select("doc_id", *METRIC_COLUMNS)
    assert [row[1:] for row in collect_sorted(metrics_df)] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 9, 4, 1, 0),
        (0, 0, 0, 0, 0),
        (6, 6, 0, 0, 0),
    ]


def test_enforces_length_and_repetition_thresholds(documents):
    repeated_text = f"{generate_text(25, 1)} {generate_text(25, 1)}"
    texts = [
        generate_text(49, 2),
        generate_text(50, 2),
        f"{repeated_text} {generate_text(50, 3)}",
        f"{repeated_text} {generate_text(49, 3)}",
    ]
    texts += [generate_text(100_000, 4), "same words\n" * 100_000]
    kept_flags = [row.kept for row in collect_sorted(judge_quality(documents(texts)))]
    assert kept_flags == [False, True, True, False, True, False]


@pytest.mark.parametrize("large", [False, True])
def test_removes_frequent_lines_per_host(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    hosts = ["six"] * 6 + ["five"] * 5 + [None] * 12
    rows = [
        (n, f"{generate_text(60, n)}\n---\nPage {n}, ALL rights{'.' * n}", host)
        for n, host in enumerate(hosts)
    ]
    texts = [
        row.text
        for row in collect_sorted(
            filter_by_quality(create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
        )
    ]
    assert texts == [
        text if host == "five" else f"{generate_text(60, n)}\n---"
        for n, text, host in rows
    ]


def test_rejects_document_when_over_half_of_words_are_removed(documents):
    texts = [f"{generate_text(60, 0)}\n{generate_text(n, n)}" for n in range(57, 64)]
    rows = collect_sorted(judge_quality(documents(texts)))
    assert [row.kept for row in rows] == [False] * 3 + [True] * 4
    assert {(row.base_failed, row.n_removed_words) for row in rows} == {(False, 60)}


def test_duplicate_documents_count_once_toward_line_frequency(spark):
    rows = [(n // 2, generate_text(60, 1), "host") for n in range(20)] + [
        (None, generate_text(60, 1), "host")
    ]
    assert (
        filter_by_quality(create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)).count() == 21
    )


def test_removes_line_only_above_host_percentage_threshold(documents):
    docs_df = documents(
        [generate_text(60, n) + "\nThank you." * (n < 10) for n in range(20)]
    )
    for max_percent, expected_count in ((50, 0), (49, 10)):
        quality_df = judge_quality(
            docs_df, QualityThresholds(line_max_percent=max_percent)
        )
        assert quality_df.where("n_removed_lines > 0").count() == expected_count


def test_quality_verdicts_match_sql_on_sample_and_edge_cases(
    spark, sample_dir, statements, documents, tmp_path
):
    documents(EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (sample_dir, str(tmp_path)):
        statement = statements.statement("quality_verdicts")
        assert (
            assert_matches_sql(quality_verdicts(spark, data_dir), statement, data_dir)
            > 0
        )
