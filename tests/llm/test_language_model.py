"""Tests for the backoff automaton against a recursive reference implementation."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careloom.llm.backoff import BackoffAutomaton, NGramIndex, Smoothing
from careloom.llm.language_model import score_texts, build_text_blocks
from careloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column,
    create_df,
    collect_sorted,
    generate_text,
)

START, END = "start", "end"


def compute_reference_scores(texts: list, held_out: list[bool], order: int) -> list:
    """Compute the expected result for each text from in-memory n-gram counts."""
    tokens = [(START, *(text or "").encode().lower().split(), END) for text in texts]
    ngram_counts = Counter()
    history_counts = Counter()
    for text in (
        text for text, is_held_out in zip(tokens, held_out) if not is_held_out
    ):
        for pos in range(1, len(text)):
            for start in range(max(pos - order + 1, 0), pos + 1):
                ngram_counts[text[start : pos + 1]] += 1
                history_counts[text[start:pos]] += 1
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        history_count = history_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (history_count + vocab_size + 1)
        prior_mass = 3 * max(history_count, 1) ** 0.75
        return (ngram_counts[ngram] + prior_mass * probability(ngram[1:])) / (
            history_count + prior_mass
        )

    def score(text: tuple, n: int) -> float:
        ngrams = (text[max(pos - n + 1, 0) : pos + 1] for pos in range(1, len(text)))
        return pytest.approx(
            sum(log10(probability(ngram)) for ngram in ngrams), rel=1e-10
        )

    def count_known(text: tuple) -> int:
        return sum(ngram_counts[token,] > 0 for token in text[1:])

    return [
        (
            is_held_out,
            len(text) - 1,
            count_known(text),
            history_counts[()],
            score(text, 1),
            score(text, order),
        )
        for text, is_held_out in zip(tokens, held_out)
    ]


@pytest.mark.parametrize(("order", "bits_per_hop"), [(1, 13), (2, 13), (3, 1), (5, 2)])
def test_edge_case_scores_match_reference_for_any_hop_count(
    documents, order, bits_per_hop
):
    rng = random.Random(order)
    texts = EDGE_CASE_TEXTS + [
        " ".join(rng.choices("abcdE", k=n * n)) for n in range(30)
    ]
    texts.append(generate_text(30_000, 1))
    scores = score_texts(
        documents(texts),
        F.col("doc_id") % 3 == 1,
        order=order,
        bits_per_hop=bits_per_hop,
    )
    expected = compute_reference_scores(
        texts, [n % 3 == 1 for n in range(len(texts))], order
    )
    assert [row[1:7] for row in collect_sorted(scores)] == expected


@pytest.mark.parametrize("history", ["", "a", "a b", "c c", "new a", "a new"])
def test_next_token_probabilities_sum_to_one(history):
    train_texts = ["a b c", "a b b a", "", "c"]
    texts = train_texts + [
        f"{history} {word}" for word in ("a", "b", "c", "", "unseen")
    ]
    ngrams = NGramIndex(pa.array(texts), 3)
    counts = ngrams.counts(np.arange(len(texts)) < len(train_texts))
    log_probs = BackoffAutomaton(ngrams, counts, 4, Smoothing()).traverse(ngrams.tape)
    next_token_positions = ngrams.text_starts[len(train_texts) :] + len(history.split())
    assert (10 ** log_probs[next_token_positions]).sum() == pytest.approx(1)


def test_word_order_affects_ngram_score_but_not_unigram_baseline(documents):
    texts = [
        "the cat sat down",
        "down sat cat the",
        *(f"the cat sat down {n}" for n in range(9)),
    ]
    fluent, shuffled, *_ = collect_sorted(
        score_texts(documents(texts), F.col("doc_id") < 2)
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_scores_are_zero_without_training_data(documents):
    rows = collect_sorted(score_texts(documents(["a b", None]), F.lit(True)))
    assert [row[2:7] for row in rows] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]


def test_duplicate_rows_and_null_ids_are_counted(spark):
    docs = create_df(
        spark, [(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"
    )
    rows = score_texts(docs, F.col("doc_id") > 5).collect()
    assert [(row.held_out, row.train_tokens) for row in rows] == [(False, 6)] * 3


def test_text_blocks_are_deterministic_on_task_retry(spark):
    rows = [(n, generate_text(20, n)) for n in range(50)]
    schema = "id long, text string"
    original_df, reversed_df = (
        create_df(spark, data, schema).coalesce(1) for data in (rows, rows[::-1])
    )
    assert (
        build_text_blocks(original_df, 1).collect()
        == build_text_blocks(reversed_df, 1).collect()
    )


def test_sample_scores_match_reference(spark, sample_dir):
    rows = collect_sorted(language_model_scores(spark, sample_dir))
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows]
    expected = compute_reference_scores(
        read_column(sample_dir, "documents", "text"), held_out, 3
    )
    assert [row[1:7] for row in rows] == expected
