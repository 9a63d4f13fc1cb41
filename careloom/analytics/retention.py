"""Retention analytics: care status history, cohorts, treatment interruptions and site transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import OUTREACH, TRANSIT_VISIT_TYPES
from careloom.functions.clinical import (
    GRACE_DAYS,
    STATUS_INPUT_COLUMNS,
    care_status,
    due_date,
)
from careloom.functions.dates import full_days_between
from careloom.functions.literals import literal, sql, sql_list
from careloom.functions.numbers import percent
from careloom.operators.intervals import count_events_in_intervals
from careloom.operators.reduce import (
    VISIT_ORDER,
    deduplicate_visits,
    deduplicate_by_key,
)
from careloom.operators.shaping import cross_join_months
from careloom.operators.sites import attach_site
from careloom.operators.timelines import Timelines, forward_fill, next_value
from careloom.settings import Settings, start_of_day, month_end
from careloom.sources.catalog import Sources

# Conditions that classify a cohort member's status in a monthly snapshot.
RETENTION_STATUS_CONDITIONS = {
    "retained": "on_art_this_month = 1 AND lower(status) = 'active'",
    "dead": "lower(status) = 'dead'",
    "transferred": "lower(status) = 'transfer_out'",
}

INTERRUPTION_OUTCOME_SQL = """
    CASE
        WHEN returned_at IS NOT NULL THEN 'returned'
        WHEN coalesce(death_so_far, death_later) IS NOT NULL THEN 'dead'
        WHEN transfer_out_date IS NOT NULL THEN 'transfer_out'
        ELSE 'missing'
    END
"""


def _month_diff_sql(start: str, end: str) -> str:
    return f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"


def build_monthly_statuses(
    hiv_summary: DataFrame, first_month_end: date, months: int
) -> DataFrame:
    """Return each person's ``status`` and location at month ends 0 to ``months``.

    A person's rows start at their first visit. Visits are deduplicated to the latest per month, with
    all earlier history assigned to month 0. This leaves at most one row per person and month, which
    bounds the window partitions here and in the caller.
    """
    first_month_sql = sql(first_month_end)
    visits = (
        hiv_summary.where("is_clinical_encounter = 1")
        .selectExpr(
            "person_id",
            "encounter_id",
            "location_id",
            *STATUS_INPUT_COLUMNS,
            f"greatest(0, {_month_diff_sql(first_month_sql, 'encounter_datetime')}) AS since",
        )
        .where(f"since <= {months}")
    )
    valid_until_sql = (
        f"lead(since, 1, {months + 1}) OVER (PARTITION BY person_id ORDER BY since) - 1"
    )
    return (
        deduplicate_by_key(visits, ["person_id", "since"], VISIT_ORDER)
        .withColumn("until", F.expr(valid_until_sql))
        .withColumn("month", F.explode(F.sequence("since", "until")))
        .withColumn(
            "month_end", F.expr(f"last_day(add_months({first_month_sql}, month))")
        )
        .withColumn("status", care_status(F.col("month_end")))
    )


def care_status_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = Settings(),
    months: int = 12,
) -> DataFrame:
    """Count patients by care status transition, per site and recent month.

    The master table stores only the current status, so history is reconstructed from visits. A
    patient is attributed to the site of their latest clinical visit as of each month end. Their
    first transition is from ``none``.
    """
    sources = Sources(spark, source_dir)
    statuses = build_monthly_statuses(
        sources["hiv_summary"], month_end(settings.as_of, -months), months
    )
    previous_status_sql = (
        "lag(status, 1, 'none') OVER (PARTITION BY person_id ORDER BY month)"
    )
    transitions = statuses.withColumn(
        "previous_status", F.expr(previous_status_sql)
    ).where("month > 0")
    return (
        attach_site(transitions, sources["site_location"])
        .groupBy("month_end", "SiteCode", "previous_status", "status")
        .agg(F.count("*").alias("patients"))
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by treatment start month.

    Patients who transferred out are excluded from the denominator.
    """
    snapshot = Sources(spark, source_dir)["monthly_snapshot"]
    cohort_members = (
        snapshot.where("started_art_this_month = 1")
        .groupBy("person_id")
        .agg(F.min("end_date").alias("cohort_month"))
    )
    status_counts = (
        snapshot.join(cohort_members, "person_id")
        .groupBy("cohort_month", "end_date")
        .agg(
            F.count("*").alias("present"),
            *(
                F.expr(f"count_if({condition}) AS {status}")
                for status, condition in RETENTION_STATUS_CONDITIONS.items()
            ),
        )
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        cross_join_months(cohort_sizes, snapshot)
        .where("end_date >= cohort_month")
        .join(status_counts, ["cohort_month", "end_date"], "left")
        .fillna(0)
        .selectExpr(
            "cohort_month",
            "end_date",
            f"{_month_diff_sql('cohort_month', 'end_date')} AS months_since_start",
            "cohort_size",
            *RETENTION_STATUS_CONDITIONS,
            "cohort_size - present AS missing",
        )
        .withColumn(
            "retention_percent",
            percent(F.col("retained"), F.expr("cohort_size - transferred")),
        )
    )


def treatment_interruptions(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each appointment missed by over 28 days, with its outreach attempts and outcome.

    A gap runs from the due date to the next clinical visit, or to the start of the ``as_of`` day.
    Comparing the outcomes of gaps with and without outreach shows how effective tracing is.
    """
    sources = Sources(spark, source_dir)
    hot_keys = sources.hot("hiv_summary")
    cutoff = start_of_day(settings.as_of)
    summary = sources["hiv_summary"].where(f"encounter_datetime <= {sql(cutoff)}")
    clinical_visit_time = F.expr(
        "if(is_clinical_encounter = 1, encounter_datetime, NULL)"
    )
    gaps = (
        Timelines.of(
            deduplicate_visits(
                summary, ["is_clinical_encounter", *STATUS_INPUT_COLUMNS]
            ),
            hot_keys,
        )
        .running(
            VISIT_ORDER,
            returned_at=next_value(clinical_visit_time),
            death_so_far=forward_fill("death_date"),
            death_later=next_value("death_date"),
        )
        .rows()
        .withColumn("due_date", due_date())
        .withColumn("gap_end", F.coalesce("returned_at", literal(cutoff)))
        .withColumn("days_late", full_days_between(F.col("due_date"), F.col("gap_end")))
        .where(f"is_clinical_encounter = 1 AND days_late > {GRACE_DAYS}")
        .selectExpr(
            "person_id",
            "encounter_id",
            "due_date",
            "returned_at",
            "days_late",
            "gap_end",
            f"{INTERRUPTION_OUTCOME_SQL} AS outcome",
        )
    )
    outreach = deduplicate_visits(summary.where(f"encounter_type = {OUTREACH}"))
    gaps_with_outreach = count_events_in_intervals(
        gaps,
        "encounter_id",
        "due_date",
        "gap_end",
        outreach,
        "encounter_datetime",
        hot_keys,
    )
    return gaps_with_outreach.selectExpr(
        "person_id",
        "encounter_id",
        "due_date",
        "returned_at",
        "days_late",
        "events AS outreach_attempts",
        "first_event_at AS first_outreach_at",
        "outcome",
    )


def site_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and documented patient transfers for each origin and destination site.

    A transfer is a clinical visit at a different site from the previous one, ignoring transit visits.
    Unless its last visit records a transfer-out, the origin site will trace a patient still in care.
    """
    sources = Sources(spark, source_dir)
    non_transit_visits = sources["hiv_summary"].where(
        f"is_clinical_encounter = 1 AND (visit_type IN {sql_list(TRANSIT_VISIT_TYPES)}) IS NOT TRUE"
    )
    visits = deduplicate_visits(
        non_transit_visits, ["location_id", "transfer_out_date"]
    )
    return (
        Timelines.of(
            attach_site(visits, sources["site_location"]), sources.hot("hiv_summary")
        )
        .running(VISIT_ORDER, to_site=next_value("SiteCode"))
        .rows()
        .where("to_site <> SiteCode")
        .groupBy(F.expr("SiteCode AS from_site"), "to_site")
        .agg(
            F.count("*").alias("moves"),
            F.count("transfer_out_date").alias("documented"),
            F.count_distinct("person_id").alias("patients"),
        )
    )
