"""Tests for detecting and removing benchmark contamination."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm import decontamination
from careloom.llm.decontamination import (
    BenchmarkNGramIndex,
    decontaminate,
    find_contamination,
)
from careloom.llm.queries import benchmark_overlap
from tests.comparing import assert_matches_sql
from tests.llm.corpus import create_df, collect_sorted, generate_text

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_QUESTION = generate_text(13, 1)
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAé ,\n", max_size=25), min_size=1, max_size=6
)


def scan(items: list, texts: list, ngram_size: int) -> dict:
    columns = {
        "item_id": list(map(str, range(len(items)))),
        "text": pa.array(items, pa.string()),
    }
    no_hits = pa.array([[]] * len(texts), pa.list_(pa.int32()))
    return BenchmarkNGramIndex(pa.table(columns), ngram_size).scan(
        pa.array(texts, pa.string()), no_hits
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY)
def test_hits_match_brute_force_ngram_search(items, texts):
    def tokenize(text):
        return re.findall("[abé]+", (text or "").lower())

    result = scan(items, texts, 3)
    for row, doc_words in enumerate(map(tokenize, texts)):
        hits, matched_item_ids = set(), set()
        for item_id, item in enumerate(map(tokenize, items)):
            size = min(len(item), 3)
            ngrams = [
                item[start : start + size]
                for start in range(len(item) - size + 1)
                if size
            ]
            for start in range(len(doc_words)):
                if doc_words[start : start + size] in ngrams:
                    hits.update(range(start, start + size))
                    matched_item_ids.add(str(item_id))
        assert result["n_words"][row] == len(doc_words)
        assert result["hit_words"][row].as_py() == sorted(hits)
        assert sorted(result["item_ids"][row].as_py()) == sorted(matched_item_ids)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def hash_first_word(codes, starts, length, seed):
        return codes[starts].astype(np.uint64)

    monkeypatch.setattr(decontamination, "hash_windows", hash_first_word)
    assert scan(["a b c"], ["a c b", "a b c"], 3)["hit_words"].to_pylist() == [
        [],
        [0, 1, 2],
    ]


def test_contamination_threshold_is_five_percent_of_words(spark, documents):
    docs = documents(
        [f"{BENCHMARK_QUESTION} {generate_text(n, 2)}" for n in (247, 248)]
        + [None, BENCHMARK_QUESTION[:-1]]
    )
    rows = collect_sorted(
        find_contamination(
            docs, create_df(spark, [(1, BENCHMARK_QUESTION)], ITEM_SCHEMA)
        )
    )
    assert [(row.n_words, row.n_hit, row.contaminated) for row in rows] == [
        (260, 13, True),
        (261, 13, False),
        (0, 0, False),
        (13, 0, False),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 9])
def test_handles_edge_case_items_regardless_of_part_size(spark, documents, part_bytes):
    items = [
        (9, "red fox"),
        (9, "red fox"),
        (10, "Fox runs"),
        (None, "far"),
        (3, None),
        (4, "?"),
    ]
    docs = documents(
        ["😀 é RED, fox runs away... far", None, "nothing", "red fox", "red fox"]
    )
    rows = collect_sorted(
        find_contamination(
            docs, create_df(spark, items, ITEM_SCHEMA), part_bytes=part_bytes
        )
    )
    assert [(row.n_hit, row.item_ids, row.hit_spans) for row in rows] == [
        (4, ["10", "9"], [(4, 17), (26, 29)]),
        (0, [], []),
        (0, [], []),
        *[(2, ["9"], [(0, 7)])] * 2,
    ]


def test_removes_contaminated_documents_or_spans(spark, documents):
    long_text = generate_text(200_000, 3)
    benchmark = create_df(spark, [(1, BENCHMARK_QUESTION)], ITEM_SCHEMA)
    docs = documents(
        [
            f"😀 {BENCHMARK_QUESTION}! {long_text}",
            f"Quiz: {BENCHMARK_QUESTION}",
            "clean",
            None,
        ]
    )
    texts = [row.text for row in collect_sorted(decontaminate(docs, benchmark))]
    assert texts == [f"😀 ! {long_text}", "clean", None]
    assert (
        collect_sorted(decontaminate(docs, benchmark, drop_documents=False))[1].text
        == "Quiz: "
    )
    assert (
        BENCHMARK_QUESTION
        in collect_sorted(decontaminate(docs, benchmark, cut_spans=False))[0].text
    )


def test_empty_benchmark_leaves_documents_unchanged(spark, documents):
    docs = documents([BENCHMARK_QUESTION, None])
    assert collect_sorted(
        decontaminate(docs, create_df(spark, [], ITEM_SCHEMA))
    ) == collect_sorted(docs)


def test_sample_matches_reference_sql(spark, sample_dir, statements):
    result = benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result, statements.statement("benchmark_overlap"), sample_dir)
    assert not result.where("contaminated").isEmpty()
