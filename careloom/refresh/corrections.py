"""Upsert and update stored rows by key without replacing all of a patient's rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.codes import CLINIC_NUMBER
from careloom.extracts.definition import Extract
from careloom.operators.sizing import is_small
from careloom.operators.skew import salted_join
from careloom.records.demographics import with_identifiers
from careloom.refresh.changes import TABLE_FEEDS, ChangeFeed, find_changed_patients
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.scratch import materialize
from careloom.storage.table import Table
from careloom.storage.warehouse import Warehouse

CLINIC_NUMBER_FEED = ChangeFeed(
    "patient_identifier",
    TABLE_FEEDS["patient_identifier"].times,
    f"identifier_type = {CLINIC_NUMBER}",
)


def upsert_cohort(
    extract: Extract,
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    persons: DataFrame,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Rebuild a cohort and upsert its rows into the stored extract by key, without deleting any.

    Returns the merged table with each row's ``Action``: ``inserted``, ``replaced`` or ``kept``.
    The action is not persisted, so the upsert is idempotent.
    """
    table = extract.table(warehouse)
    stored_df = table.read()
    updates_df = table.upsert(extract.rows(sources, settings, patients, persons))
    return upsert_with_actions(stored_df, updates_df, extract.key)


def upsert_with_actions(
    stored_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``updates_df`` merged into ``stored_df`` by key, with each row's ``Action``."""
    existing_keys_df = stored_df.selectExpr(*key, "'replaced' AS Action")
    upserted_df = updates_df.join(existing_keys_df, list(key), "left").fillna(
        {"Action": "inserted"}
    )
    unchanged_df = stored_df.join(updates_df, list(key), "left_anti").withColumn(
        "Action", F.lit("kept")
    )
    return unchanged_df.unionByName(upserted_df).select(*stored_df.columns, "Action")


def apply_corrections(table: Table, corrections_df: DataFrame, on: str) -> DataFrame:
    """Overwrite the corrected columns in all matching stored rows, leaving the rest unchanged.

    ``corrections_df`` must be unique on the join key ``on``; its other columns hold the new values,
    which may be null. Returns the updated table with a ``Previous<column>`` for each corrected
    column and an ``Updated`` flag.
    """
    update_columns = [name for name in corrections_df.columns if name != on]
    alias_exprs = (f"{name} AS Corrected{name}" for name in update_columns)
    staged_df = materialize(
        corrections_df.selectExpr(on, *alias_exprs, "true AS Updated"), "corrections"
    )
    stored_df = table.read()
    if is_small(staged_df):
        joined_df = stored_df.join(F.broadcast(staged_df), on, "left")
    else:
        joined_df = salted_join(
            stored_df, staged_df, on, how="left", spread_by=table.key
        )
    previous_values = {f"Previous{name}": F.col(name) for name in update_columns}
    new_values = {
        name: F.expr(f"if(Updated, Corrected{name}, {name})") for name in update_columns
    }
    updated_df = joined_df.withColumns(previous_values).withColumns(new_values)
    table.upsert(updated_df.where("Updated").select(*stored_df.columns))
    return updated_df.select(*stored_df.columns, *previous_values, "Updated").fillna(
        {"Updated": False}
    )


def update_clinic_numbers(table: Table, sources: Sources, since: datetime) -> DataFrame:
    """Update ``PatientID`` for patients with a clinic number created or voided since a timestamp."""
    changed_patients_df = find_changed_patients(sources, {CLINIC_NUMBER_FEED: since})
    identifiers_df = with_identifiers(
        changed_patients_df.toDF("PatientPK"), sources.for_persons(changed_patients_df)
    )
    return apply_corrections(
        table, identifiers_df.select("PatientPK", "PatientID"), on="PatientPK"
    )
