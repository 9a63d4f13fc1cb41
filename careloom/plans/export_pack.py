"""Prepare an upload by writing every export for each batch of sites, plus a manifest."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.exports import screenings, support, treatment
from careloom.exports.definition import (
    BATCH_COLUMN,
    Export,
    UploadContext,
    ExportVariants,
)
from careloom.functions.literals import sql
from careloom.operators.cohorts import union_all
from careloom.operators.shaping import create_constant_df, create_empty_df
from careloom.plans.concurrent import concurrently
from careloom.plans.dockets import CARE, build_docket
from careloom.reports.indicators import facility_indicators
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.folder import Folder
from careloom.storage.warehouse import Warehouse

ALL_BATCHES = (1, 2, 3, 4)
MANIFEST_TABLE = "exports/manifest"

PACK_EXPORTS = (
    treatment.PATIENTS,
    treatment.VISITS,
    treatment.TREATMENT,
    treatment.EXITS,
    treatment.PHARMACY,
    treatment.LABS,
    treatment.BASELINES,
    treatment.ADVERSE_EVENTS,
    treatment.INDICATORS,
    screenings.TB_PREVENTION,
    screenings.COVID,
    screenings.DEPRESSION,
    screenings.VIOLENCE,
    screenings.ALCOHOL,
    screenings.ALLERGIES,
    support.TRACING,
    support.ADHERENCE,
    support.CONTACTS,
    support.VULNERABLE_CHILDREN,
)


def apply_export_switches(switches: Mapping[str, bool]) -> list[Export]:
    """Return the pack's exports, with those named in ``switches`` enabled or disabled."""
    if unknown_names := switches.keys() - {export.name for export in PACK_EXPORTS}:
        raise ValueError(f"No such export: {', '.join(sorted(unknown_names))}")
    return [
        replace(export, enabled=switches.get(export.name, export.enabled))
        for export in PACK_EXPORTS
    ]


def write_pack(
    warehouse: Warehouse,
    site_location: DataFrame,
    exports: Collection[Export] = PACK_EXPORTS,
    batches: Collection[int] = ALL_BATCHES,
    variants: ExportVariants = ExportVariants(),
) -> DataFrame:
    """Write the exports from the published warehouse tables, then publish and return the manifest.

    Each table is read once, regardless of the number of batches. The manifest lists each export's
    plain Parquet ``folder`` and is written last, so an upload can use it as a completion marker.
    """
    spark = site_location.sparkSession
    context = UploadContext(
        site_location, CARE.master.table(warehouse).read, batches, variants
    )

    def write_export(export: Export) -> list[tuple[int, Export, Folder]]:
        source_table = warehouse.table(export.source.name)
        extract_df = (
            source_table.read()
            if export.enabled
            else create_empty_df(spark, export.source.layout)
        )
        export_df = export.rows(extract_df, context)
        warehouse.deliver_split(
            export_df, export.batches_folder(warehouse), BATCH_COLUMN, batches
        )
        return [(batch, export, export.folder(warehouse, batch)) for batch in batches]

    outputs = [
        entry
        for entries in concurrently(spark, write_export, exports)
        for entry in entries
    ]
    return warehouse.table(MANIFEST_TABLE).publish(_build_manifest(spark, outputs))


def export_pack(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = Settings(),
    batches: Collection[int] = ALL_BATCHES,
    switches: Mapping[str, bool] | None = None,
    variants: ExportVariants = ExportVariants(),
) -> DataFrame:
    """Write every export for each batch of sites, and return the manifest.

    The tables required by enabled exports are published first, unless they are already up to date
    with the sources. ``switches`` enables or disables exports by name.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    exports = apply_export_switches(switches or {})
    required_tables = {export.source.name for export in exports if export.enabled}
    extracts = tuple(
        extract for extract in CARE.others if extract.name in required_tables
    )
    build_docket(
        replace(CARE, others=extracts), sources, warehouse, settings, keep_current=True
    )
    if treatment.INDICATORS.source.name in required_tables:
        facility_indicators(spark, source_dir, warehouse.folder.path, settings)
    manifest = write_pack(
        warehouse, sources["site_location"], exports, batches, variants
    )
    return manifest.drop("folder")


def _build_manifest(
    spark: SparkSession, outputs: list[tuple[int, Export, Folder]]
) -> DataFrame:
    """Build the manifest, reading the files back so that counts reflect what was really written."""
    entries_df = create_constant_df(
        spark,
        [
            (batch, export.name, export.enabled, folder.path)
            for batch, export, folder in outputs
        ],
        f"{BATCH_COLUMN}, export_name, enabled, folder",
    )
    site_dfs = (
        folder.read_parquet("SiteCode int").selectExpr(
            f"{sql(folder.path)} AS folder", "SiteCode"
        )
        for *_, folder in outputs
    )
    counts_df = (
        union_all(*site_dfs)
        .groupBy("folder")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("SiteCode").alias("site_count"),
        )
    )
    manifest = entries_df.join(counts_df, "folder", "left").fillna(0)
    return manifest.select(
        BATCH_COLUMN, "export_name", "enabled", "row_count", "site_count", "folder"
    )
