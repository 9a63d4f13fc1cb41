"""Reports on each site's current patient caseload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import DIED, HIGH_VIRAL_LOAD_THRESHOLD, OUTREACH, TRANSFERRED
from careloom.functions.literals import sql
from careloom.functions.numbers import percent
from careloom.operators import anchors
from careloom.operators.cohorts import exclude_test_patients
from careloom.operators.observations import exclude_voided
from careloom.operators.reduce import VISIT_ORDER
from careloom.records.care_status import (
    CLASSIFY_INPUTS,
    classify_care_status,
    get_current_visits,
)
from careloom.records.demographics import with_identifiers
from careloom.records.labs import result_series
from careloom.settings import Settings, month_end
from careloom.sources.catalog import Sources

# Months on treatment before the first viral load test is due, and months a result stays valid.
MONTHS_UNTIL_FIRST_TEST = 6
MONTHS_BETWEEN_TESTS = 12

HAS_DEATH_RECORD = f"death_date IS NOT NULL OR patient_care_status = {DIED}"
HAS_TRANSFER_RECORD = (
    f"transfer_out_date IS NOT NULL OR patient_care_status = {TRANSFERRED}"
)

AGE_BAND_SQL = """
    CASE
        WHEN age IS NULL OR age < 0 THEN 'unknown'
        WHEN age < 1 THEN '<1'
        WHEN age < 5 THEN '1-4'
        WHEN age >= 65 THEN '65+'
        ELSE concat(age - age % 5, '-', age - age % 5 + 4)
    END
"""


def _get_classified_patients(
    sources: Sources, settings: Settings, *extra_cols: str
) -> DataFrame:
    current_visits_df = get_current_visits(
        sources, settings, [*CLASSIFY_INPUTS, *extra_cols]
    )
    return classify_care_status(current_visits_df, sources["site_location"], settings)


def active_patients_by_age(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count active patients at month end by site, sex and five-year age band."""
    sources = Sources(spark, source_dir)
    demographics_df = exclude_voided(sources["person"]).selectExpr(
        "person_id AS PatientPK",
        "upper(trim(gender)) AS gender",
        f"floor(months_between({sql(settings.month_end)}, birthdate) / 12) AS age",
    )
    return (
        _get_classified_patients(sources, settings)
        .where("StatusAtCCC = 'active'")
        .join(demographics_df, "PatientPK", "left")
        .groupBy(
            "SiteCode",
            F.expr("if(gender IN ('F', 'M'), gender, 'unknown') AS sex"),
            F.expr(f"{AGE_BAND_SQL} AS age_band"),
        )
        .agg(F.count("*").alias("patients"))
    )


def viral_load_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute viral load testing coverage and suppression among eligible active patients per site.

    The monthly ``TX_PVLS`` indicator uses all patients as its denominator, so it cannot distinguish
    low testing coverage from treatment failure. This report gives a separate percentage for each.
    """
    sources = Sources(spark, source_dir)
    art_start_cutoff = sql(month_end(settings.as_of, -MONTHS_UNTIL_FIRST_TEST))
    result_cutoff = sql(month_end(settings.as_of, -MONTHS_BETWEEN_TESTS))
    latest_results_df = (
        result_series(sources["flat_lab_obs"], "viral_load")
        .where(
            f"date(measured_at) > {result_cutoff} AND date(measured_at) <= {sql(settings.month_end)}"
        )
        .groupBy(F.expr("person_id AS PatientPK"))
        .agg(anchors.last_of_all()["value"].alias("copies"))
    )
    return (
        _get_classified_patients(sources, settings, "arv_first_regimen_start_date")
        .where(
            f"StatusAtCCC = 'active' AND date(arv_first_regimen_start_date) <= {art_start_cutoff}"
        )
        .join(latest_results_df, "PatientPK", "left")
        .groupBy("SiteCode")
        .agg(
            F.count("*").alias("eligible"),
            F.count("copies").alias("tested"),
            F.expr(f"count_if(copies < {HIGH_VIRAL_LOAD_THRESHOLD}) AS suppressed"),
        )
        .withColumns(
            {
                "tested_percent": percent(F.col("tested"), F.col("eligible")),
                "suppressed_percent": percent(F.col("suppressed"), F.col("tested")),
            }
        )
    )


def tracing_worklist(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return overdue patients with no outreach attempt since their due date.

    Excludes patients with a death recorded on any summary row, even one in the reporting month.
    Also excludes patients who transferred out with no later clinical visit, voided persons and
    test patients.
    """
    sources = Sources(spark, source_dir)
    is_by_month_end = f"date(encounter_datetime) <= {sql(settings.month_end)}"
    is_outreach = f"encounter_type = {OUTREACH} AND {is_by_month_end}"
    latest_visit_where = (
        f"max(struct({', '.join(VISIT_ORDER)})) FILTER (WHERE {{}})".format
    )
    is_transferred_out = f"{latest_visit_where(HAS_TRANSFER_RECORD)} >= {latest_visit_where('is_clinical_encounter = 1')}"
    history_df = (
        sources["hiv_summary"]
        .groupBy(F.expr("person_id AS PatientPK"))
        .agg(
            F.expr(
                f"max(encounter_datetime) FILTER (WHERE {is_outreach}) AS LastOutreach"
            ),
            F.expr(f"count_if({HAS_DEATH_RECORD}) > 0 AS has_died"),
            F.expr(f"{is_transferred_out} AS has_left"),
        )
    )
    voided_df = (
        sources["person"].where("voided <> 0").selectExpr("person_id AS PatientPK")
    )
    overdue_df = _get_classified_patients(sources, settings).where("DaysLate > 0")
    untraced_df = (
        exclude_test_patients(overdue_df, sources["person"], "PatientPK")
        .join(voided_df, "PatientPK", "left_anti")
        .join(history_df, "PatientPK")
        .where("NOT has_died AND has_left IS NOT TRUE")
        .where("LastOutreach IS NULL OR LastOutreach <= DueDate")
    )
    return with_identifiers(untraced_df, sources).select(
        "SiteCode",
        "PatientPK",
        "PatientID",
        "DueDate",
        "DaysLate",
        "StatusAtCCC",
        "LastOutreach",
    )
