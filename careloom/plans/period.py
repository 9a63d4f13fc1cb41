"""Rebuild all per-patient snapshots for a reporting period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.literals import sql
from careloom.operators.cohorts import union_all
from careloom.plans.concurrent import concurrently
from careloom.reports.snapshots import SNAPSHOT_BUILDERS, publish_snapshot
from careloom.settings import Period
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse


def period_snapshot_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Overwrite the seven snapshot tables and return each person's membership flag for each one."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    sources.check(["hiv_summary", "flat_obs"])

    def publish(name: str) -> DataFrame:
        snapshot_df = publish_snapshot(name, sources, warehouse, period)
        return snapshot_df.selectExpr("person_id", f"{sql(name)} AS snapshot")

    membership_df = union_all(*concurrently(spark, publish, SNAPSHOT_BUILDERS))
    return membership_df.groupBy("person_id").agg(
        *(
            F.expr(f"bool_or(snapshot = {sql(name)}) AS in_{name}")
            for name in SNAPSHOT_BUILDERS
        )
    )
