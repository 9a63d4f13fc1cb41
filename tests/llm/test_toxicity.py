"""Tests for ordinal regression and toxicity grading. The toxic words are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from careloom.llm.ordinal import SparseRows, fit_ordinal
from careloom.llm.queries import toxicity_grades
from careloom.llm.tables import read_table
from careloom.llm.toxicity import score_toxicity, build_training_set
from tests.llm.corpus import create_df, collect_sorted, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["", "grumph", "zorkle", "wazzik"]


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, 1.0, 0.0]
    thresholds = [0.5, 1.5, 3.0]
    features = (rng.random((8000, 3)) < 0.4).astype(float)
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = SparseRows(
        *features.nonzero(), features[features > 0], features.shape
    )
    model = fit_ordinal(sparse_features, grades, penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)


def test_predicts_grades_for_unseen_texts_from_ordinal_labels(spark, documents):
    docs_df = documents(
        [f"{generate_text(30, n)} {TOXIC_WORDS[n % 4]}" for n in range(200)]
    )
    model = build_training_set(
        docs_df, create_df(spark, [(n, n % 4) for n in range(200)], LABEL_SCHEMA)
    ).fit()
    unseen_texts = [
        f"{word.upper()}! {generate_text(30, 999)}" for word in TOXIC_WORDS
    ] + [None, generate_text(100_000, 1)]
    rows = collect_sorted(score_toxicity(documents(unseen_texts), model))
    assert [row.grade for row in rows] == [0, 1, 2, 3, 0, 0]
    for row in rows:
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.severity == pytest.approx(np.arange(4) @ row.grade_probabilities)
        assert row.toxic == (row.grade > 0)


def test_binary_labels_are_graded_by_toxic_word_count(spark, documents):
    toxic_word_counts = [0, 1, 4, 16]
    docs_df = documents(
        [
            generate_text(30, n) + " grumph" * toxic_word_counts[n % 4]
            for n in range(120)
        ]
    )
    labels_df = create_df(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], LABEL_SCHEMA
    )
    model = build_training_set(docs_df, labels_df).graded_by_markers(3).fit()
    rows = collect_sorted(
        score_toxicity(
            documents(["well" + " grumph" * n for n in toxic_word_counts]), model
        )
    )
    assert [row.grade for row in rows] == [0, 1, 2, 3]


def test_training_set_is_capped_and_deduplicated(spark, documents):
    docs_df = documents([generate_text(5, n) for n in range(100)])
    labels_df = create_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert len(build_training_set(docs_df, labels_df, sample_rows=20).grades) == 20
    assert build_training_set(documents(["same"] * 100), labels_df).grades.tolist() == [
        1
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (0, 0), (1, 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, documents, labels):
    docs_df = documents(["grumph", None])
    model = (
        build_training_set(docs_df, create_df(spark, labels, LABEL_SCHEMA))
        .graded_by_markers(3)
        .fit()
    )
    assert [row.toxic for row in score_toxicity(docs_df, model).collect()] == [
        False,
        False,
    ]


def test_held_out_accuracy_on_sample(spark, larger_sample_dir):
    docs_df, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = (
        build_training_set(docs_df, labels_df.where(~is_held_out))
        .graded_by_markers(3)
        .fit()
    )
    ground_truth_df = labels_df.where(is_held_out).selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scored_df = score_toxicity(docs_df.join(ground_truth_df, "doc_id"), model)
    confusion_matrix = Counter(map(tuple, scored_df.select("truth", "toxic").collect()))
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )


def test_grades_every_sample_document(spark, sample_dir):
    rows = toxicity_grades(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert {row.grade for row in rows} == {0, 1, 2, 3}
