"""Checks for patient summary errors that cause the extracts to drop, repair or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import PROGRAMME_START_DATE, UNKNOWN_DATE_SENTINEL
from careloom.functions.literals import sql
from careloom.operators.cohorts import explode_matching_names
from careloom.operators.shaping import create_constant_df
from careloom.operators.sites import attach_site
from careloom.operators.sizing import broadcast_if_small
from careloom.operators.skew import salted_join
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse

# Failure predicate for each check. A predicate that evaluates to null is not a failure.
CHECKS = {
    "repeated_row": "copies > 1",
    "unmapped_location": "SiteCode IS NULL",
    "no_home_location": "home_is_known IS NULL",
    "no_live_person": "NOT voided <=> 0",
    "unknown_enrolment": f"enrolled IS NULL OR enrolled = {sql(UNKNOWN_DATE_SENTINEL)}",
    "enrolled_before_birth": f"enrolled > {sql(UNKNOWN_DATE_SENTINEL)} AND enrolled < birthdate",
    "visit_after_death": "clinical AND visited > died",
    "implausible_visit_date": f"visited < {sql(PROGRAMME_START_DATE)} OR visited > entered",
    "several_current_rows": "clinical AND current_rows > 1",
    "no_current_row": "clinical AND current_rows IS NULL",
}


def find_failing_encounters(sources: Sources) -> DataFrame:
    """Return one row per summary encounter and failed ``check_name``."""
    summary_df = sources["hiv_summary"].selectExpr(
        "encounter_id",
        "person_id",
        "location_id",
        "last_non_transit_location_id AS home",
        "is_clinical_encounter = 1 AS clinical",
        "next_clinical_datetime_hiv IS NULL AS marked_current",
        "CAST(encounter_datetime AS DATE) AS visited",
        "CAST(enrollment_date AS DATE) AS enrolled",
        "CAST(death_date AS DATE) AS died",
        "CAST(date_created AS DATE) AS entered",
    )
    encounters_df = summary_df.groupBy(*summary_df.columns).agg(
        F.count("*").alias("copies")
    )
    current_row_counts_df = (
        summary_df.where("clinical AND marked_current")
        .groupBy("person_id")
        .agg(F.count_distinct("encounter_id").alias("current_rows"))
    )
    persons_df = sources["person"].select("person_id", "voided", "birthdate")
    home_locations_df = sources["site_location"].selectExpr(
        "location_id AS home", "true AS home_is_known"
    )
    enriched_df = salted_join(
        encounters_df,
        persons_df.join(current_row_counts_df, "person_id", "full"),
        "person_id",
        sources.hot("hiv_summary"),
        how="left",
        spread_by=["encounter_id"],
    )
    return (
        attach_site(enriched_df, sources["site_location"], how="left")
        .join(broadcast_if_small(home_locations_df), "home", "left")
        .select(
            explode_matching_names(CHECKS).alias("check_name"),
            "encounter_id",
            "person_id",
        )
    )


def source_quality_report(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the failing encounters for correction and return failure counts per check.

    An encounter can fail several checks, and duplicates count once. See ``CHECKS`` for the rules.
    """
    table = Warehouse(spark, target_dir).table("summary_faults")
    failure_counts_df = (
        table.publish(find_failing_encounters(Sources(spark, source_dir)))
        .groupBy("check_name")
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct("person_id").alias("patients"),
        )
    )
    checks_df = create_constant_df(spark, [[name] for name in CHECKS], "check_name")
    return checks_df.join(failure_counts_df, "check_name", "left").fillna(0)
