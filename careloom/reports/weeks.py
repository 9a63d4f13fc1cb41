"""The reporting calendar, with weeks starting on Sunday."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.dates import sunday_year_week
from careloom.functions.literals import sql
from careloom.operators.observations import exclude_voided
from careloom.settings import Period, start_of_day
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``day`` in the period, with its ``week``."""
    days_df = spark.sql(
        f"SELECT explode(sequence({sql(period.start)}, {sql(period.end)})) AS day"
    )
    return days_df.withColumn("week", sunday_year_week(F.col("day")))


def compute_weekly_activity(encounter_df: DataFrame, period: Period) -> DataFrame:
    """Count non-voided encounters and distinct patients per week, including the full last day."""
    return (
        exclude_voided(encounter_df)
        .where(f"encounter_datetime >= {sql(start_of_day(period.start))}")
        .where(f"encounter_datetime < {sql(start_of_day(period.end))} + INTERVAL 1 DAY")
        .groupBy(
            sunday_year_week(F.expr("CAST(encounter_datetime AS DATE)")).alias("week")
        )
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def reporting_weeks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    period: Period = Period(start=date(2021, 1, 1)),
) -> DataFrame:
    """Publish the day-to-week mapping and the weekly encounter and patient counts.

    The first and last weeks are clipped to the period. Returns the weekly table.
    """
    warehouse = Warehouse(spark, target_dir)
    days_df = warehouse.table("reporting_days").publish(build_calendar(spark, period))
    weeks_df = days_df.groupBy("week").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date")
    )
    activity_df = compute_weekly_activity(
        Sources(spark, source_dir)["encounter"], period
    )
    weekly_counts_df = weeks_df.join(activity_df, "week", "left").fillna(0)
    return warehouse.table("reporting_weeks").publish(weekly_counts_df)
