"""Incremental uploads, containing only the rows changed since the previous upload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careloom.exports.definition import (
    AUDIT_TIMESTAMP_COLUMNS,
    BATCH_COLUMN,
    Export,
    UploadContext,
)
from careloom.operators.differences import compare_rows
from careloom.plans.dockets import CARE
from careloom.plans.export_pack import PACK_EXPORTS
from careloom.storage.folder import Folder
from careloom.storage.warehouse import Warehouse

EXPORTS_BY_NAME = {export.name: export for export in PACK_EXPORTS}
# Build timestamps are excluded from change detection, so a rebuild alone is not an update.
STAMPS = {name.lower() for name in ("DateCreated", *AUDIT_TIMESTAMP_COLUMNS)}


def get_changes_folder(export: Export, warehouse: Warehouse, batch: int) -> Folder:
    """Return the plain Parquet folder that holds the changes from an export's latest upload."""
    return warehouse.folder / f"export_changes/{export.name}/{BATCH_COLUMN}={batch}"


def upload_changes(
    export_name: str,
    batch: int,
    warehouse: Warehouse,
    site_location: DataFrame,
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Build an export from the published extract, write it and its changes, and return the changes.

    Each changed row has an ``Action``: ``inserted``, ``updated`` or ``deleted``. Deleted rows keep
    their last uploaded values. The first upload inserts every row. An upload is recorded only after
    both folders are written, so retrying an interrupted upload produces the same changes.

    Args:
        compare_cols: The columns used for change detection; defaults to all but build timestamps.
    """
    export = EXPORTS_BY_NAME[export_name]
    context = UploadContext(site_location, CARE.master.table(warehouse).read, [batch])
    export_df = export.rows(warehouse.table(export.source.name).read(), context).drop(
        BATCH_COLUMN
    )
    current_df = warehouse.deliver(export_df, export.folder(warehouse, batch))

    state_table = warehouse.table(f"uploads/{export_name}/batch_{batch}")
    previous_df = state_table.read() if state_table.exists() else current_df.limit(0)
    compare_cols = compare_cols or [
        column for column in current_df.columns if column.lower() not in STAMPS
    ]
    diff_df = compare_rows(
        previous_df, current_df, export.key or export.source.key, compare_cols
    )
    changes_df = warehouse.deliver(
        diff_df.where("Action IS NOT NULL"),
        get_changes_folder(export, warehouse, batch),
    )
    state_table.publish(current_df)
    return changes_df
