"""Monthly treatment indicators per site, aggregated from the frozen patient snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.literals import literal, sql
from careloom.functions.numbers import percent
from careloom.operators.shaping import (
    create_constant_df,
    conform_to_schema,
    cross_join_months,
    layout,
    names,
)
from careloom.operators.sites import all_sites, attach_site
from careloom.settings import Settings, month_end
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse

# These follow the programme's definitions, even where an indicator's name suggests otherwise.
INDICATOR_CONDITIONS = {
    "TX_NEW": "started_art_this_month = 1",
    "TX_CURR": "on_art_this_month = 1 AND lower(status) = 'active'",
    "TX_RTT": "on_art_this_month = 1 AND was_on_art = 0",
    "TX_ML": "on_art_this_month = 0 AND was_on_art = 1",
    "MMD": "days_since_rtc_date <= -90",
    "RETENTION_ON_ART_12_MONTHS": (
        "on_art_this_month = 1 AND datediff(end_date, enrollment_date) <= 365"
    ),
    "RETENTION_ON_ART_VL_1000_12_MONTHS": "vl_suppressed_12_month_cohort = 1",
}
INDICATORS = names("""
    TX_NEW, TX_CURR, TX_RTT, TX_ML, TX_PVLS, MMD, RETENTION_ON_ART_12_MONTHS,
    RETENTION_ON_ART_VL_1000_12_MONTHS
""")
# The snapshot has no HIV testing data, so these output columns are always 0.
TESTING_INDICATORS = names(
    "HTS_TESTED, HTS_TESTED_POS, HTS_LINKED, HTS_INDEX, HTS_INDEX_POS"
)

INDICATOR_TABLE = "facility_indicators"
INDICATOR_SCHEMA = layout("""
    MFL_CODE int, HTS_TESTED bigint, HTS_TESTED_POS bigint, HTS_LINKED bigint, HTS_INDEX bigint,
    HTS_INDEX_POS bigint, TX_NEW bigint, TX_CURR bigint, TX_RTT bigint, TX_ML bigint,
    TX_PVLS decimal(10,4), MMD bigint, RETENTION_ON_ART_12_MONTHS bigint,
    RETENTION_ON_ART_VL_1000_12_MONTHS bigint, LAST_ENCOUNTER_CREATE_DATE date, EMR_ETL_Refresh date
""")


def add_previous_art_status(
    person_months_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Add ``was_on_art`` from each person's snapshot row for ``previous_end``, regardless of site.

    Uses a join because ``lag`` would fall back to an older month when the previous one is missing.
    """
    previous_df = snapshot_df.selectExpr(
        "person_id", "end_date AS previous_end", "on_art_this_month AS was_on_art"
    )
    return person_months_df.join(previous_df, ["person_id", "previous_end"], "left")


def count_by_site(
    transitions_df: DataFrame, site_months_df: DataFrame, sources: Sources
) -> DataFrame:
    """Compute all indicators per site and month in one aggregation, filling gaps with zeros."""
    counts_df = (
        attach_site(transitions_df, sources["site_location"])
        .groupBy("end_date", "SiteCode")
        .agg(
            F.count("*").alias("patients"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in INDICATOR_CONDITIONS.items()
            ),
        )
        .withColumn(
            "TX_PVLS",
            percent(F.col("RETENTION_ON_ART_VL_1000_12_MONTHS"), F.col("patients")),
        )
    )
    filled_df = site_months_df.join(counts_df, ["end_date", "SiteCode"], "left").fillna(
        0, INDICATORS
    )
    return filled_df.selectExpr("end_date", "SiteCode AS MFL_CODE", *INDICATORS)


def compute_monthly_indicators(
    sources: Sources, month: date, previous_month: date | None = None
) -> DataFrame:
    """Compute the indicators for one month end, reading only that month and the previous one."""
    previous_month = previous_month or month_end(month, -1)
    snapshot_df = sources["monthly_snapshot"]
    transitions_df = add_previous_art_status(
        snapshot_df.where(f"end_date = {sql(month)}").withColumn(
            "previous_end", literal(previous_month)
        ),
        snapshot_df.where(f"end_date = {sql(previous_month)}"),
    )
    site_months_df = all_sites(sources["site_location"]).withColumn(
        "end_date", literal(month)
    )
    return count_by_site(transitions_df, site_months_df, sources)


def build_indicator_rows(
    sources: Sources, month: date, previous_month: date | None = None
) -> DataFrame:
    """Return one month's indicators, conformed to the warehouse schema."""
    indicators_df = compute_monthly_indicators(
        sources, month, previous_month
    ).selectExpr(
        "*",
        *(f"0 AS {name}" for name in TESTING_INDICATORS),
        "end_date AS LAST_ENCOUNTER_CREATE_DATE",
        "end_date AS EMR_ETL_Refresh",
    )
    return conform_to_schema(indicators_df, INDICATOR_SCHEMA)


def facility_indicators(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = Settings(),
    previous_month: date | None = None,
) -> DataFrame:
    """Publish the eight indicators for every site for the reporting month.

    ``previous_month`` is the month end to compare against, and defaults to the preceding one.
    """
    indicators_df = build_indicator_rows(
        Sources(spark, source_dir), settings.month_end, previous_month
    )
    published_df = (
        Warehouse(spark, target_dir)
        .table(INDICATOR_TABLE, ["MFL_CODE"])
        .publish(indicators_df)
    )
    return published_df.select("MFL_CODE", *INDICATORS, "LAST_ENCOUNTER_CREATE_DATE")


def indicator_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Publish the indicators for every month in the snapshot, or overwrite only ``month``."""
    sources = Sources(spark, source_dir)
    history_table = Warehouse(spark, target_dir).table(
        "indicator_history", ["end_date", "MFL_CODE"]
    )
    if month:
        history_table.replace(
            create_constant_df(spark, [[month]], "end_date"),
            compute_monthly_indicators(sources, month),
        )
        return history_table.read()
    snapshot_df = sources["monthly_snapshot"]
    person_months_df = snapshot_df.withColumn(
        "previous_end", F.last_day(F.add_months("end_date", -1))
    )
    site_months_df = cross_join_months(all_sites(sources["site_location"]), snapshot_df)
    return history_table.publish(
        count_by_site(
            add_previous_art_status(person_months_df, snapshot_df),
            site_months_df,
            sources,
        )
    )
