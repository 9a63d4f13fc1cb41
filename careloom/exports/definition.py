"""Export definitions and the logic to write an export for a batch of sites."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol, TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.exports.layouts import PLACEHOLDER_COLUMNS
from careloom.exports.scoping import build_batch_extract
from careloom.extracts.definition import Extract, ExtractInputs
from careloom.extracts.patients import PATIENTS, patient_roster
from careloom.extracts.provenance import Provenance
from careloom.operators.shaping import conform_to_schema, create_empty_df
from careloom.operators.sites import filter_to_batch_sites
from careloom.operators.skew import HotKeys, salted_join
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.folder import Folder
from careloom.storage.warehouse import Warehouse

BATCH_COLUMN = "export_batch"
DEFAULT_BATCH = 4
AUDIT_TIMESTAMP_COLUMNS = {
    "Date_Created": "DateCreated",
    "Date_Last_Modified": "DateCreated",
}


@dataclass(frozen=True)
class ExportVariants:
    """Optional overrides of the standard export behaviour, required by some uploads.

    Attributes:
        one_lab_result_per_visit: Deduplicate to the latest lab result per visit.
        one_contact_per_visit: Deduplicate to the last contact listed per visit.
        dispensed_at_current_site: Keep only dispensing records from the patient's current site.
        undecoded_covid: Leave the vaccine and status codes as numbers.
        with_audit_columns: Include audit-only columns, such as hashed IDs.
    """

    one_lab_result_per_visit: bool = False
    one_contact_per_visit: bool = False
    dispensed_at_current_site: bool = False
    undecoded_covid: bool = False
    with_audit_columns: bool = False


@dataclass(frozen=True)
class UploadContext:
    """Shared inputs for export transforms. If ``batches`` is None, no site filter is applied.

    ``patients`` loads the patient master table lazily, since few exports need it. ``hot_patients``
    returns the skewed patient keys, if they are known without counting the extract's rows.
    """

    site_location: DataFrame
    patients: Callable[[], DataFrame]
    batches: Collection[int] | None = None
    variants: ExportVariants = ExportVariants()
    hot_patients: Callable[[], HotKeys | None] = lambda: None

    def at_current_site(
        self, df: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Filter to rows whose site matches the patient's current site in the master table."""
        sites_df = self.patients().selectExpr("PatientPK", "SiteCode AS current_site")
        return salted_join(df, sites_df, "PatientPK", hot_keys).where(
            "SiteCode = current_site"
        )


class ExportSource(Protocol):
    """The input table of an export, usually an ``Extract``."""

    name: str
    layout: Mapping[str, str]

    def rows(self, sources: Sources, settings: Settings) -> DataFrame:
        """Build the table from the sources."""


@dataclass(frozen=True)
class Export:
    """The definition of one upload file.

    Published extracts have unique keys, so an export never has to deduplicate them.

    Attributes:
        name: The export's name.
        source: The input table.
        columns: All output columns, matched to source columns case-insensitively.
        core: The columns returned for display, excluding most constants and placeholders.
        key: The unique key columns, if they differ from the source's key.
        place: Optional transform that sets the ``SiteCode`` used for batch filtering.
        prepare: Optional transform that filters and decodes rows after batch filtering.
        renamed: Mapping of output column to source column, where the names differ.
        requires_id: Whether a null ``PatientID`` falls back to ``PatientPK``.
        enabled: Whether the standard pack populates this export or writes it empty.
        order: The sort columns, applied only when exporting all sites.
        audit_columns: Additional source columns that are exported on request.
    """

    name: str
    source: ExportSource
    columns: tuple[str, ...]
    core: tuple[str, ...]
    key: tuple[str, ...] = ()
    place: Callable[[DataFrame, UploadContext], DataFrame] | None = None
    prepare: Callable[[DataFrame, UploadContext], DataFrame] | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    requires_id: bool = False
    enabled: bool = True
    order: tuple[str, ...] = ()
    audit_columns: tuple[str, ...] = ()

    def folder(self, warehouse: Warehouse, batch: int | None) -> Folder:
        """Return the plain Parquet output folder for one batch, or for all sites if None."""
        if batch is None:
            return warehouse.folder / f"exports/all_sites/{self.name}"
        return self.batches_folder(warehouse) / f"{BATCH_COLUMN}={batch}"

    def batches_folder(self, warehouse: Warehouse) -> Folder:
        """Return the parent folder of the per-batch partitions."""
        return warehouse.folder / f"exports/{self.name}"

    def rows(self, extract_df: DataFrame, upload: UploadContext) -> DataFrame:
        """Transform the extract to the upload schema, plus an ``export_batch`` column."""
        df = self.place(extract_df, upload) if self.place else extract_df
        if upload.batches is None:
            df = df.withColumn(BATCH_COLUMN, F.expr("CAST(NULL AS INT)"))
        else:
            df = filter_to_batch_sites(df, upload.site_location, upload.batches)
        if self.prepare:
            df = self.prepare(df, upload)

        column_exprs = {"FacilityID": "SiteCode", **self.renamed}
        if self.requires_id:
            column_exprs["PatientID"] = "coalesce(PatientID, CAST(PatientPK AS STRING))"
        df = df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        dtypes = {
            name.lower(): dtype
            for name, dtype in [*PLACEHOLDER_COLUMNS.items(), *df.dtypes]
        }
        audit_cols = self.audit_columns if upload.variants.with_audit_columns else ()
        schema = {
            name: dtypes[name.lower()]
            for name in (*self.columns, *audit_cols, BATCH_COLUMN)
        }
        df = conform_to_schema(df, schema, PLACEHOLDER_COLUMNS)
        return df.orderBy(*self.order) if self.order and upload.batches is None else df


class ExportOptions(TypedDict, total=False):
    """The keyword arguments of every ``export_*`` function; see ``write_export``."""

    target_dir: str | None
    settings: Settings
    batch: int | None
    enabled: bool
    variants: ExportVariants


def write_export(
    export: Export,
    sources: Sources,
    target_dir: str | None = None,
    settings: Settings = Settings(),
    batch: int | None = DEFAULT_BATCH,
    enabled: bool = True,
    variants: ExportVariants = ExportVariants(),
) -> DataFrame:
    """Write one export, overwriting any previous output, and return its core columns.

    Reuses the extract in the warehouse if it was published from the same source files.
    Otherwise, computes the subset of the extract that the batch needs from the sources.

    Args:
        target_dir: The warehouse folder. Defaults to a new scratch directory.
        batch: The batch of sites to export, or None for all sites.
        enabled: If false, write an empty dataset with the export's schema.
    """
    source = export.source
    warehouse = Warehouse(sources.spark, target_dir)
    is_extract = isinstance(source, Extract)
    provenance = Provenance(sources, settings, source.all_reads if is_extract else ())

    def is_up_to_date(extract: Extract) -> bool:
        return provenance.is_current(extract, extract.table(warehouse))

    def load_patients() -> DataFrame:
        if is_up_to_date(PATIENTS):
            return PATIENTS.table(warehouse).read()
        return patient_roster(ExtractInputs(sources, settings))

    if not enabled:
        df = create_empty_df(sources.spark, source.layout)
    elif is_extract and is_up_to_date(source):
        df = source.table(warehouse).read()
    elif is_extract and batch is not None:
        df = build_batch_extract(
            source, sources, settings, batch, by_patient=bool(export.place)
        )
    else:
        df = source.rows(sources, settings)
    batches = None if batch is None else [batch]
    upload = UploadContext(
        sources["site_location"],
        load_patients,
        batches,
        variants,
        lambda: sources.hot(source.sited_by),
    )
    export_df = export.rows(df, upload).drop(BATCH_COLUMN)
    return warehouse.deliver(export_df, export.folder(warehouse, batch)).select(
        *export.core
    )
