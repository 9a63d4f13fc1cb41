"""Contract tests for all operators: empty input, nulls, duplicates and column name collisions."""

import re

import pytest
from pyspark.sql import functions as F

from careloom.llm import bpe, packing, toxicity
from careloom.llm.decontamination import find_contamination
from careloom.llm.language_model import score_texts
from careloom.llm.pii import find_personal_data
from careloom.llm.quality_rules import judge_quality
from careloom.llm.secret_scan import find_secrets
from careloom.llm.simhash import near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EXTRA_COLUMNS,
    create_df,
    create_edge_case_documents,
)


def contamination(docs):
    return find_contamination(docs, docs.selectExpr("doc_id AS item_id", "*"))


def graded(docs):
    model = toxicity.build_training_set(
        docs, docs.withColumn("toxic", F.col("doc_id") % 2)
    ).fit()
    return toxicity.score_toxicity(docs, model)


def round_trip(docs):
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def packed_segments(docs):
    return packing.pack_texts(docs, bpe.Vocabulary.load(), 512).select(
        F.explode("doc_ids")
    )


def scored(docs):
    return score_texts(docs, F.col("doc_id") == 3)


BUILT_IN_OPERATORS = [find_personal_data, find_secrets, judge_quality]
COLUMN_PRESERVING_OPERATORS = [*BUILT_IN_OPERATORS, contamination, graded, round_trip]
OPERATORS = [
    *COLUMN_PRESERVING_OPERATORS,
    near_duplicate_groups,
    packed_segments,
    scored,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_row_count_for_edge_case_input(spark, capsys, operator):
    docs = create_edge_case_documents(spark)
    result = operator(docs)
    rows = result.collect()
    assert len(rows) == docs.count()
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    if operator in COLUMN_PRESERVING_OPERATORS:
        passthrough_cols = [name for name in EXTRA_COLUMNS if not name.isupper()]
        assert {row[name] for row in rows for name in passthrough_cols} == {"mine"}
    if operator in BUILT_IN_OPERATORS:
        result.explain()
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
        )
