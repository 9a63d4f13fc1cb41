"""Snapshot tables for cohort studies, with one row per patient for a reporting period.

Each column is filled independently with its latest or earliest non-null value, so a value and its
date can come from different visits. Zeros and empty strings are not treated as missing.
"""

from collections.abc import Callable
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.functions import packed
from careloom.functions.clinical import GRACE_DAYS
from careloom.functions.dates import add_days
from careloom.functions.literals import sql, sql_list
from careloom.operators.observations import (
    filter_by_obs,
    obs_to_columns,
    filter_by_encounter_type,
)
from careloom.operators.reduce import earliest_non_null, latest_non_null
from careloom.settings import Period, start_of_day
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse

# Maps the summary's clinical state columns to their names in the snapshots.
CLINICAL_STATE_COLUMNS = {
    "vl_1": "last_vl_1",
    "vl_1_date": "last_vl_1_date",
    "vl_2": "vl_2",
    "vl_2_date": "vl_2_date",
    "cd4_1": "cd4_1_latest",
    "cd4_1_date": "cd4_1_date_latest",
    "enrollment_date": "enrollment_date",
    "arv_first_regimen_start_date": "arv_first_regimen_start_date",
    "cur_arv_adherence": "cur_arv_adherence",
    "cur_arv_meds": "cur_arv_meds",
    "cur_who_stage": "cur_who_stage",
    "location_id": "last_location",
    "encounter_type": "last_encounter_type",
}

# Concept IDs of the social questions. SIBLINGS has a numeric answer; the others are coded.
SIBLINGS = 5573
CODED_SOCIAL_QUESTIONS = {
    "last_marital_status": codes.MARITAL_STATUS,
    "last_occupation": 1972,
    "last_nutrition_status": 7369,
    "last_child_disclosure_status": 6596,
    "last_discordant_couple": 6096,
    "last_education_level": 1605,
}


def _filter_to_period(
    df: DataFrame, period: Period, timestamp_col: str = "encounter_datetime"
) -> DataFrame:
    start = sql(start_of_day(period.start))
    end = sql(start_of_day(period.end))
    return df.where(f"{timestamp_col} BETWEEN {start} AND {end}")


def _get_latest_state(summary_df: DataFrame) -> DataFrame:
    agg_exprs = (
        latest_non_null(column).alias(alias)
        for column, alias in CLINICAL_STATE_COLUMNS.items()
    )
    return summary_df.groupBy("person_id").agg(*agg_exprs)


def _build_art_cohort(sources: Sources, period: Period) -> DataFrame:
    return _get_latest_state(
        _filter_to_period(
            sources["hiv_summary"], period, "arv_first_regimen_start_date"
        )
    )


def _build_current_care(sources: Sources, period: Period) -> DataFrame:
    return _get_latest_state(
        sources["hiv_summary"].where(f"rtc_date >= {sql(start_of_day(period.start))}")
    )


def _build_initial_values(sources: Sources, period: Period) -> DataFrame:
    is_start_unknown = f"arv_first_regimen_start_date <=> {sql(start_of_day(codes.UNKNOWN_DATE_SENTINEL))}"
    start_location = F.when(
        F.expr(f"NOT any({is_start_unknown})"), earliest_non_null("location_id")
    )
    return (
        _filter_to_period(sources["hiv_summary"], period)
        .groupBy("person_id")
        .agg(
            earliest_non_null("cd4_1").alias("enrollment_cd4_1"),
            earliest_non_null("cd4_1_date").alias("enrollment_cd4_1_date"),
            earliest_non_null("cur_arv_meds").alias("first_arv_meds"),
            start_location.alias("arv_start_location"),
        )
    )


def _build_second_visit(sources: Sources, period: Period) -> DataFrame:
    return (
        _filter_to_period(sources["hiv_summary"], period)
        .where("is_clinical_encounter = 1")
        .where("datediff(encounter_datetime, arv_first_regimen_start_date) > 0")
        .groupBy("person_id")
        .agg(
            earliest_non_null("scheduled_visit").alias("tx_second_visit_status"),
            F.min("encounter_datetime").alias("tx_second_visit_date_time"),
        )
    )


def _build_last_outreach(sources: Sources, period: Period) -> DataFrame:
    return (
        _filter_to_period(
            filter_by_encounter_type(sources["hiv_summary"], codes.OUTREACH), period
        )
        .groupBy("person_id")
        .agg(
            latest_non_null("patient_care_status").alias("last_out_reach_visit_status"),
            F.max("encounter_datetime").alias("last_out_reach_visit_date"),
        )
    )


def _build_ltfu_details(sources: Sources, period: Period) -> DataFrame:
    status_cols = (
        "encounter_datetime",
        "rtc_date",
        "death_date",
        "patient_care_status",
    )
    return (
        _filter_to_period(sources["hiv_summary"], period)
        .groupBy("person_id")
        .agg(
            *(latest_non_null(column).alias(f"last_{column}") for column in status_cols)
        )
        .where("last_rtc_date IS NOT NULL")
        .withColumn("after_28", add_days(F.col("last_rtc_date"), GRACE_DAYS))
        .selectExpr(
            "person_id",
            "last_encounter_datetime",
            "last_rtc_date",
            "after_28",
            "last_death_date",
            "if(last_death_date < last_encounter_datetime, 'Wrong', '') AS death_status",
            f"""CASE
                WHEN last_patient_care_status = {codes.DIED} OR last_death_date IS NOT NULL
                    THEN 'DECEASED'
                WHEN last_patient_care_status = {codes.TRANSFERRED} THEN 'Transfer Out'
                WHEN after_28 < {sql(start_of_day(period.end))} THEN 'LTFU'
                ELSE 'Active'
            END AS care_status""",
        )
    )


def _build_social_demographics(sources: Sources, period: Period) -> DataFrame:
    questions = {"last_number_of_siblings": SIBLINGS, **CODED_SOCIAL_QUESTIONS}
    forms_df = filter_by_obs(
        _filter_to_period(sources["flat_obs"], period), questions.values()
    )
    answer_exprs = {
        name: packed.extract_integer(concept_id)
        for name, concept_id in questions.items()
    }
    missing_value_codes = sql_list([codes.UNKNOWN, codes.NOT_APPLICABLE])
    cleaned_answer_exprs = {
        name: F.expr(f"if({name} IN {missing_value_codes}, NULL, {name})")
        for name in CODED_SOCIAL_QUESTIONS
    }
    return (
        obs_to_columns(forms_df, answer_exprs)
        .withColumns(cleaned_answer_exprs)
        .groupBy("person_id")
        .agg(*(latest_non_null(name).alias(name) for name in questions))
        .dropna(
            how="all",
            subset=[name for name in questions if name != "last_education_level"],
        )
    )


SNAPSHOT_BUILDERS: dict[str, Callable[[Sources, Period], DataFrame]] = {
    "art_cohort_snapshot": _build_art_cohort,
    "current_care_snapshot": _build_current_care,
    "initial_snapshot": _build_initial_values,
    "second_visit": _build_second_visit,
    "last_outreach": _build_last_outreach,
    "ltfu_details": _build_ltfu_details,
    "social_demographics": _build_social_demographics,
}


class SnapshotOptions(TypedDict, total=False):
    """Keyword arguments shared by all snapshot functions; see ``run_snapshot``."""

    target_dir: str | None
    period: Period


def publish_snapshot(
    name: str, sources: Sources, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Overwrite a snapshot table, regardless of the period it previously covered, and return it."""
    return warehouse.table(name, ["person_id"]).publish(
        SNAPSHOT_BUILDERS[name](sources, period)
    )


def run_snapshot(
    name: str,
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Publish a snapshot to ``target_dir`` (by default a new scratch directory) and return it."""
    return publish_snapshot(
        name, Sources(spark, source_dir), Warehouse(spark, target_dir), period
    )


def art_cohort_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish the latest state of patients who started ART in the period, including later visits."""
    return run_snapshot("art_cohort_snapshot", spark, source_dir, **options)


def current_care_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish the latest state of patients with a return date on or after the period start."""
    return run_snapshot("current_care_snapshot", spark, source_dir, **options)


def initial_snapshot(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish each patient's first CD4 count, regimen and location in the period."""
    return run_snapshot("initial_snapshot", spark, source_dir, **options)


def second_visit(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish each patient's first clinical visit in the period after their ART start date."""
    return run_snapshot("second_visit", spark, source_dir, **options)


def last_outreach(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish each patient's latest outreach date and latest outreach status in the period."""
    return run_snapshot("last_outreach", spark, source_dir, **options)


def ltfu_details(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish each patient's status: deceased, transferred, lost to follow-up (LTFU) or active.

    Also flags visits dated after the patient's death. The classification is stricter than the
    extracts' care status because it has no defaulter stage.
    """
    return run_snapshot("ltfu_details", spark, source_dir, **options)


def social_demographics(
    spark: SparkSession, source_dir: str, **options: Unpack[SnapshotOptions]
) -> DataFrame:
    """Publish each patient's latest social demographics, ignoring "unknown" and N/A answers."""
    return run_snapshot("social_demographics", spark, source_dir, **options)
