"""Pre-upload data quality checks for monthly completeness and count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.literals import sql
from careloom.operators.observations import exclude_voided
from careloom.operators.sites import attach_site
from careloom.records.care_status import patient_care_status
from careloom.reports.indicators import INDICATOR_CONDITIONS
from careloom.settings import Settings
from careloom.sources.catalog import Sources

# Buckets for the days between a visit and its form entry. Every form falls into exactly one bucket.
DELAY_BUCKETS = {
    "before_the_visit": "delay < 0",
    "same_day": "delay = 0",
    "within_a_week": "delay BETWEEN 1 AND 7",
    "within_four_weeks": "delay BETWEEN 8 AND 28",
    "later": "delay > 28",
}
RECONCILIATION_CATEGORIES = {
    "in_both": "in_master AND in_snapshot",
    "only_in_master": "NOT in_snapshot",
    "only_in_snapshot": "NOT in_master",
}


def data_entry_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count non-voided forms in each data entry delay bucket, by site and entry month.

    A patient appears overdue until the visit's form is entered, so a backlog inflates a site's
    defaulter count and triggers outreach to patients who have already attended.
    """
    sources = Sources(spark, source_dir)
    return (
        attach_site(exclude_voided(sources["encounter"]), sources["site_location"])
        .withColumn("delay", F.datediff("date_created", "encounter_datetime"))
        .groupBy("SiteCode", F.last_day("date_created").alias("entry_month"))
        .agg(
            F.count("*").alias("forms"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in DELAY_BUCKETS.items()
            ),
        )
    )


def active_count_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reconcile the master table's active patients against ``TX_CURR`` for each site.

    An upload contains both counts, but they use different sources and rules. A patient assigned
    to a different site by each source is counted once at each site.
    """
    sources = Sources(spark, source_dir)
    master_df = (
        patient_care_status(spark, source_dir, settings)
        .where("StatusAtCCC = 'active' AND SiteCode IS NOT NULL")
        .selectExpr("SiteCode", "PatientPK AS person_id", "true AS is_master")
    )
    tx_curr_df = sources["monthly_snapshot"].where(
        f"end_date = {sql(settings.month_end)} AND {INDICATOR_CONDITIONS['TX_CURR']}"
    )
    snapshot_df = attach_site(tx_curr_df, sources["site_location"]).selectExpr(
        "SiteCode", "person_id", "false AS is_master"
    )
    return (
        master_df.unionByName(snapshot_df)
        .groupBy("SiteCode", "person_id")
        .agg(
            F.expr("any(is_master) AS in_master"),
            F.expr("any(NOT is_master) AS in_snapshot"),
        )
        .groupBy("SiteCode")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in RECONCILIATION_CATEGORIES.items()
            )
        )
    )
