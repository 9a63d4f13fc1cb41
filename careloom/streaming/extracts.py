"""Streaming updates to extracts. Each micro-batch writes a patch without reading existing rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from careloom.extracts.definition import Extract
from careloom.extracts.visits import VISITS
from careloom.operators.narrowing import (
    build_range_predicate,
    compute_key_ranges,
    prefilter,
)
from careloom.operators.sizing import stage_if_large
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.sources.schemas import PERSON_ID_COLUMNS
from careloom.storage.scratch import materialize
from careloom.storage.table import Table
from careloom.storage.warehouse import Warehouse
from careloom.streaming.runner import AVAILABLE_NOW_TRIGGER, start_foreach_batch_query


def start_visit_extract_stream(
    hiv_summary: DataFrame,
    sources: Sources,
    patients: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that updates the visit extract from a stream of summary rows.

    A visit depends only on its own summary row, so only the incoming visits are upserted rather
    than all of each affected patient's rows. The master table and other sources are static.
    """
    table = VISITS.table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_patients_df = prefilter(
            patients, batch_df.selectExpr("person_id AS PatientPK")
        )
        pruned_sources = _filter_obs_by_encounters(
            sources, batch_df.select("encounter_id")
        )
        table.upsert(
            VISITS.rows(
                pruned_sources.replacing(hiv_summary=batch_df),
                settings,
                affected_patients_df,
            )
        )

    return start_foreach_batch_query(
        hiv_summary, table, VISITS.layout, process_batch, trigger
    )


def start_extract_refresh_stream(
    changes: DataFrame,
    extract: Extract,
    source_dir: str,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    master_table: Table | None = None,
) -> StreamingQuery:
    """Start a query that refreshes any extract from a stream of ``person_id`` change events.

    Each micro-batch rebuilds the changed persons' rows from the current source data, skipping most
    of any source that is sorted by person. An unpublished extract gets a full build first.

    Args:
        master_table: The published master table. If omitted, each micro-batch derives the master
            rows for its own patients.
    """
    sources = Sources(changes.sparkSession, source_dir)
    table = extract.table(warehouse)
    person_id_cols = {
        name: key
        for name, key in PERSON_ID_COLUMNS.items()
        if name not in extract.linked
    }
    if not table.exists():
        extract.publish(
            sources, warehouse, settings, master_table and master_table.read()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        person_ids_df = materialize(batch_df.select("person_id").distinct(), "due")
        key_ranges = compute_key_ranges(person_ids_df)
        pruned_sources = sources.relisted().where(
            **{
                n: build_range_predicate(k, key_ranges)
                for n, k in person_id_cols.items()
            }
        )
        extract.publish(
            pruned_sources,
            warehouse,
            settings,
            master_table and master_table.read(),
            person_ids_df,
        )

    return start_foreach_batch_query(
        changes, table, extract.layout, process_batch, trigger
    )


def _filter_obs_by_encounters(sources: Sources, encounter_ids_df: DataFrame) -> Sources:
    """Prefilter ``obs`` and ``flat_obs`` by encounter id without shuffling them.

    Encounters entered together have adjacent ids, so pushing down a few range predicates lets
    Parquet skip most of both tables even if a batch contains some old visits.
    """
    encounter_ids_df = stage_if_large(encounter_ids_df, "encounters")
    range_predicate = build_range_predicate(
        "encounter_id", compute_key_ranges(encounter_ids_df)
    )
    return sources.replacing(
        **{
            name: prefilter(sources[name].where(range_predicate), encounter_ids_df)
            for name in ("obs", "flat_obs")
        }
    )
