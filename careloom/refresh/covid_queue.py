"""A persistent queue of patients whose COVID rows need to be rebuilt.

Enqueuing is cheap and can run often. Draining is a separate call with its own schedule.
The two must not run concurrently.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.codes import COVID_ASSESSMENT
from careloom.extracts.covid import COVID
from careloom.functions.literals import sql
from careloom.operators.cohorts import exclude_test_patients, union_all
from careloom.refresh.changes import ChangeFeed, Watermarks
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.table import Table
from careloom.storage.warehouse import Warehouse

QUEUE_VERSION = f"{COVID.table_version}_queue"
_IS_ASSESSMENT = f"encounter_type = {COVID_ASSESSMENT}"

# Each reason for enqueuing a patient becomes a boolean column in the queue table.
FEEDS_BY_REASON = {
    "encounter_changed": ChangeFeed("encounter", ("date_changed",), _IS_ASSESSMENT),
    "obs_added": ChangeFeed("flat_obs", ("max_date_created",), _IS_ASSESSMENT),
    "person_changed": ChangeFeed("person", ("date_changed", "date_voided")),
}
# The watermark tracks the upstream packed observations, which lag behind the raw records.
PACKED_OBS_FEEDS = (ChangeFeed("flat_obs", ("max_date_created",)),)


def get_queue_table(warehouse: Warehouse) -> Table:
    """Return the queue table, which has one row per person."""
    return warehouse.table("covid_change_queue", ["person_id"])


def enqueue_changed_patients(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Enqueue non-test patients with changes after the last watermark, and return the queue.

    If there is no watermark, all changes are included. Patients already in the queue keep their
    existing reason flags. The returned rows include the new watermark as ``new_mark``, which is
    logged after the queue is written.
    """
    queue_table = get_queue_table(warehouse)
    last_watermark = warehouse.run_log.last_mark(QUEUE_VERSION) or datetime.min
    new_watermark = Watermarks(sources, PACKED_OBS_FEEDS, since={}).of(PACKED_OBS_FEEDS)
    changes_df = union_all(
        *(
            feed.changed_since(sources, last_watermark, inclusive=False).withColumn(
                reason, F.lit(True)
            )
            for reason, feed in FEEDS_BY_REASON.items()
        )
    )
    entries_df = exclude_test_patients(
        _deduplicate_by_person(changes_df), sources["person"]
    )
    if queue_table.exists():
        entries_df = _deduplicate_by_person(entries_df.unionByName(queue_table.read()))
    with warehouse.run_log.logging(QUEUE_VERSION, new_watermark):
        queued_df = queue_table.publish(entries_df)
    return queued_df.selectExpr(
        "*", f"CAST({sql(new_watermark)} AS TIMESTAMP_NTZ) AS new_mark"
    )


def drain_queue(
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the full COVID history of every queued patient, and return the extract.

    The queue is cleared only after the extract is published, so an interrupted run loses no entries.
    """
    queue_table = get_queue_table(warehouse)
    queued_df = queue_table.read()
    cohort_df = (
        queued_df.select("person_id") if COVID.table(warehouse).exists() else None
    )
    extract_df = COVID.publish(sources, warehouse, settings, patients, cohort_df)
    queue_table.publish(queued_df.limit(0))
    return extract_df


def _deduplicate_by_person(entries_df: DataFrame) -> DataFrame:
    reason_flags = (
        F.expr(f"bool_or({reason} IS TRUE) AS {reason}") for reason in FEEDS_BY_REASON
    )
    return entries_df.groupBy("person_id").agg(*reason_flags)
