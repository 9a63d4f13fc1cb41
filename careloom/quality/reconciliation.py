"""Reconcile packed observations against raw observations, since the extracts read both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators.narrowing import prefilter
from careloom.operators.observations import (
    exclude_voided,
    pack_obs,
    packed_value,
    unpack_obs,
)
from careloom.operators.skew import semi_join_keys
from careloom.sources.catalog import Sources
from careloom.storage.scratch import materialize

MISMATCH_TYPE_SQL = """
    CASE
        WHEN packed_for IS NOT NULL AND NOT voided <=> 0 THEN 'not_live'
        WHEN packed_for IS NULL AND voided = 0 THEN 'not_packed'
        WHEN packed_for IS NOT NULL AND missing_answers + extra_answers > 0 THEN 'answers_differ'
    END
"""


def diff_answers(obs: DataFrame, flat_obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the missing and extra packed answers for each encounter whose answers differ.

    ``by`` is the comparison key: ``concept_id``, optionally with ``value``. Raw answers are
    weighted +1 and packed answers -1, so a single aggregation replaces an outer join.
    """
    raw_df = (
        exclude_voided(obs)
        .withColumn("value", packed_value())
        .dropna(subset=["encounter_id", "value"])
    )
    weighted_df = raw_df.selectExpr("encounter_id", *by, "1 AS weight").unionByName(
        unpack_obs(flat_obs).selectExpr("encounter_id", *by, "-1 AS weight")
    )
    return (
        weighted_df.groupBy("encounter_id", *by)
        .agg(F.sum("weight").alias("balance"))
        .where("balance <> 0")
        .groupBy("encounter_id")
        .agg(
            F.expr("sum(greatest(balance, 0)) AS missing_answers"),
            F.expr("sum(greatest(-balance, 0)) AS extra_answers"),
        )
    )


def packed_obs_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return encounters whose packed row is orphaned, missing or inconsistent with the raw data.

    A packed row is orphaned if its encounter is voided or absent. Only the number of answers per
    concept is compared, not their values.
    """
    return _find_mismatches(Sources(spark, source_dir), by=["concept_id"])


def repack_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the expected packed text for non-voided encounters whose row is missing or differs.

    A row differs if it has a missing or extra answer, or a stale value. Answer order is ignored.
    """
    sources = Sources(spark, source_dir)
    mismatches_df = _find_mismatches(sources, by=["concept_id", "value"]).where(
        "problem <> 'not_live'"
    )
    invalid_df = materialize(
        mismatches_df.select("encounter_id", "person_id", "problem"),
        "faulty-encounters",
    )
    obs_df = semi_join_keys(sources["obs"], invalid_df.select("encounter_id"))
    repacked_df = invalid_df.join(
        pack_obs(obs_df, by="encounter_id"), "encounter_id", "left"
    )
    # Drop false positives: free text containing the entry marker misparses even in a correct row.
    stored_df = prefilter(
        sources["flat_obs"], invalid_df.select("encounter_id")
    ).selectExpr("encounter_id AS stored_id", "obs AS stored_obs")
    matches_stored = F.expr("encounter_id = stored_id AND obs <=> stored_obs")
    return repacked_df.join(stored_df, matches_stored, "left_anti").select(
        *invalid_df.columns, "obs", "max_date_created"
    )


def _find_mismatches(sources: Sources, by: Sequence[str]) -> DataFrame:
    packed_df = sources["flat_obs"].selectExpr(
        "encounter_id", "person_id AS packed_for"
    )
    diff_df = diff_answers(sources["obs"], sources["flat_obs"], by)
    return (
        sources["encounter"]
        .join(packed_df, "encounter_id", "full")
        .join(diff_df, "encounter_id", "left")
        .fillna(0, ["missing_answers", "extra_answers"])
        .selectExpr(
            "encounter_id",
            "coalesce(patient_id, packed_for) AS person_id",
            f"{MISMATCH_TYPE_SQL} AS problem",
            "missing_answers",
            "extra_answers",
        )
        .where("problem IS NOT NULL")
    )
