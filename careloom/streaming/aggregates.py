"""Tables maintained by streaming aggregations.

Care status keeps one row per patient in Spark's state store. Without a watermark, the state for
observation groups and daily counts would grow without bound. It is stored in sorted tables instead,
and each micro-batch reads only the key ranges it affects.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careloom.operators.cohorts import get_test_patients, union_all
from careloom.operators.differences import compute_content_digests
from careloom.operators.narrowing import build_range_predicate, compute_key_ranges
from careloom.operators.observations import pack_each_member, merge_packed_members
from careloom.operators.reduce import latest_row
from careloom.operators.shaping import create_empty_df
from careloom.operators.sizing import broadcast_if_small, stage_if_large
from careloom.operators.skew import semi_join_keys
from careloom.records.care_status import (
    CLASSIFY_INPUTS,
    STATUS_COLUMNS,
    classify_care_status,
)
from careloom.refresh.covid_queue import FEEDS_BY_REASON
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.scratch import materialize
from careloom.storage.table import Table
from careloom.storage.warehouse import Warehouse
from careloom.streaming.runner import AVAILABLE_NOW_TRIGGER, start_foreach_batch_query


def get_care_status_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``start_care_status_stream``."""
    return warehouse.table("current_care_status", ["PatientPK"])


def get_obs_group_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``start_obs_group_stream``."""
    return warehouse.table("packed_obs_groups", ["obs_group_id"])


def get_daily_queue_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``start_covid_changes_stream``."""
    return warehouse.table(
        "daily_covid_changes", ["person_id", "change_date"], ["change_date"]
    )


def start_care_status_stream(
    hiv_summary: DataFrame,
    site_location: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that updates each patient's site, status and first visit from summary rows.

    The current visit is the latest clinical visit, regardless of arrival order. A patient's row is
    deleted if their new current visit matches no site. If the reporting month or site lookup has
    changed since the last run, all patients are reclassified before the query starts.
    """
    table = get_care_status_table(warehouse)
    visits_table = warehouse.table("current_clinical_visits", ["person_id"])
    input_tags = {
        "month": str(settings.month_end),
        **compute_content_digests({"sites": site_location}),
    }
    current_visits_df = (
        hiv_summary.where("is_clinical_encounter = 1")
        .groupBy("person_id")
        .agg(
            latest_row(CLASSIFY_INPUTS).alias("latest"),
            F.min("encounter_datetime").alias("FirstVisit"),
        )
        .select("person_id", "FirstVisit", "latest.*")
    )

    def compute_statuses(df: DataFrame) -> DataFrame:
        return classify_care_status(df, site_location, settings).select(
            *STATUS_COLUMNS, "FirstVisit"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = visits_table.upsert(batch_df)
        table.replace(
            updated_df.selectExpr("person_id AS PatientPK"),
            compute_statuses(updated_df),
            input_tags,
        )

    if visits_table.exists():
        visits_table.compact_if_due()
        if table.tags() != input_tags:
            table.publish(compute_statuses(visits_table.read()), input_tags)
    columns = dict(compute_statuses(current_visits_df).dtypes)
    return start_foreach_batch_query(
        current_visits_df, table, columns, process_batch, trigger
    )


def start_obs_group_stream(
    obs: DataFrame, warehouse: Warehouse, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains packed observation groups, however late their members arrive.

    Members are keyed by id and sorted by group. Each micro-batch reads only the key ranges that
    contain its groups and repacks those groups, splitting skewed ones across tasks.
    """
    table = get_obs_group_table(warehouse)
    members_stream = pack_each_member(obs)
    members_table = warehouse.table(
        "obs_group_members", ["obs_id"], order=["obs_group_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_ids_df = members_table.upsert(batch_df).select("obs_group_id").distinct()
        pruned_df = members_table.read().where(
            build_range_predicate("obs_group_id", compute_key_ranges(group_ids_df))
        )
        table.upsert(
            merge_packed_members(
                stage_if_large(semi_join_keys(pruned_df, group_ids_df), "members")
            )
        )

    if members_table.exists():
        members_table.compact_if_due()
    columns = merge_packed_members(
        create_empty_df(obs.sparkSession, dict(members_stream.dtypes))
    ).dtypes
    return start_foreach_batch_query(
        members_stream, table, dict(columns), process_batch, trigger
    )


def start_covid_changes_stream(
    streams: Mapping[str, DataFrame],
    sources: Sources,
    warehouse: Warehouse,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that counts, per patient and day, changes that require a COVID row rebuild.

    ``streams`` holds ``encounter``, ``flat_obs`` and ``person``. Test patients are excluded using
    the static person table, because their person record may arrive after their forms.
    """
    table = get_daily_queue_table(warehouse)
    streaming_sources = sources.replacing(**streams)
    changes_df = union_all(
        *(feed.changes(streaming_sources) for feed in FEEDS_BY_REASON.values())
    ).selectExpr(
        "person_id",
        "CAST(changed_at AS DATE) AS change_date",
        "1L AS changes",
        "changed_at AS last_change_at",
    )
    test_patients_df = broadcast_if_small(
        materialize(get_test_patients(sources["person"]), "test-patients")
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        aggregates = F.sum("changes").alias("changes"), F.max("last_change_at").alias(
            "last_change_at"
        )
        return df.groupBy(*table.key).agg(*aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Incrementing counts is not idempotent, so tag the write with the batch id to skip replays.
        batch_tags = {"batch": str(batch_id)}
        if table.tags() == batch_tags:
            return
        new_df = materialize(
            aggregate_daily(batch_df).join(test_patients_df, "person_id", "left_anti"),
            "changes",
        )
        pruned_df = table.read().where(
            build_range_predicate(
                "change_date", compute_key_ranges(new_df.select("change_date"))
            )
        )
        existing_df = pruned_df.join(broadcast_if_small(new_df), table.key, "left_semi")
        table.upsert(aggregate_daily(new_df.unionByName(existing_df)), batch_tags)

    return start_foreach_batch_query(
        changes_df, table, dict(changes_df.dtypes), process_batch, trigger
    )
