"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

import pytest

from careloom.llm import bpe
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    collect_sorted,
    create_edge_case_documents,
    generate_text,
)

BENCHMARK_QUESTION = generate_text(20, 100)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, vocabulary):
    texts = [f"{generate_text(80, n)}\nShare this page" for n in range(6)] + [
        "too short",
        generate_text(80, 0).replace("a", "A"),
        f"{generate_text(80, 8)} {BENCHMARK_QUESTION}",
        f"{generate_text(500, 9)} ({BENCHMARK_QUESTION})",
        f"{generate_text(80, 10)} kim@example.org",
    ]
    rows = [
        (doc_id, text, "en", "host", len(text)) for doc_id, text in enumerate(texts)
    ]
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = collect_sorted(bpe.decode(run(spark, folder), vocabulary))
    assert {row.doc_id: row.decoded.decode() for row in result} == {
        **{n: generate_text(80, n) for n in range(6)},
        9: f"{generate_text(500, 9)} ()",
        10: f"{generate_text(80, 10)} [EMAIL]",
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize(
    ("name", "n_kept"), list(zip(dict(STAGES), [3, 8, 13, 13, 13]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, n_kept):
    docs_df = create_edge_case_documents(spark)
    stage_fn = dict(STAGES)[name]
    result_df = stage_fn(spark, docs_df, folder)
    rows = result_df.collect()
    assert len(rows) == n_kept
    if name != STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes
    if name == "quality_rules":
        assert all(row.n_chars == len(row.text) for row in rows)
    assert stage_fn(spark, docs_df.limit(0), folder).collect() == []
