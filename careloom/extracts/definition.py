"""Extract definitions and the logic to build and publish them."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.extracts.provenance import Provenance
from careloom.functions.literals import literal
from careloom.operators.cohorts import restrict_to_cohort, union_keys
from careloom.operators.observations import (
    filter_by_obs,
    filter_by_encounter_type,
    parse_packed_obs,
)
from careloom.operators.shaping import Layout, conform_to_schema, names
from careloom.operators.sites import attach_site
from careloom.operators.skew import HotKeys, salted_join
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.scratch import materialize
from careloom.storage.table import Table, Tags
from careloom.storage.warehouse import Warehouse

WAREHOUSE_COLUMN_MAPPING = {
    "person_id": "PatientPK",
    "encounter_id": "VisitID",
    "encounter_datetime": "VisitDate",
}
VISIT_HEADER_COLUMNS = names(
    "PatientPK, SiteCode, PatientID, FacilityName, VisitID, VisitDate"
)


@dataclass(frozen=True)
class ExtractInputs:
    """Inputs for building an extract. ``patients`` is its master table, if it depends on one."""

    sources: Sources
    settings: Settings
    patients: DataFrame | None = None

    def forms(
        self, encounter_types: Collection[int], concept_ids: Collection[int] = ()
    ) -> DataFrame:
        """Return parsed ``flat_obs`` forms of the given encounter types that map to a site.

        If ``concept_ids`` is given, keep only forms with an observation for one of those concepts.
        """
        forms_df = filter_by_encounter_type(self.sources["flat_obs"], *encounter_types)
        parsed_df = (
            filter_by_obs(forms_df, concept_ids)
            if concept_ids
            else parse_packed_obs(forms_df)
        )
        return attach_site(parsed_df, self.sources["site_location"])

    def attach_patient(self, visits_df: DataFrame, source_table: str) -> DataFrame:
        """Inner join visits to the master table to add ``PatientID``.

        The person, encounter ID and timestamp columns are renamed to their warehouse names.
        ``source_table`` is the table the visits come from; its hot keys are salted for the join.
        """
        patient_ids_df = self.patients.selectExpr("PatientPK AS person_id", "PatientID")
        hot_keys = self.sources.hot(source_table)
        joined_df = salted_join(
            visits_df, patient_ids_df, "person_id", hot_keys, spread_by=["encounter_id"]
        )
        return joined_df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)


@dataclass(frozen=True)
class Extract:
    """The definition of one warehouse table.

    Attributes:
        name: The table name.
        build: Computes the non-placeholder columns, using their warehouse names.
        layout: The full warehouse schema.
        key: The primary key columns.
        core: The columns to display, excluding most constants and placeholders.
        reads: The source tables that ``build`` reads.
        master: The master table that the extract depends on, if any.
        derive_patients: Computes the master table columns that ``build`` needs when that table
            has not been published.
        linked: Source tables that are joined by encounter or mother rather than by person, and so
            are not filtered when only a cohort is rebuilt.
        sited_by: The source table whose ``location_id`` determines a row's site. None if the
            patient's site is used.
        crosses_sites: Whether a row depends on the patient's ``sited_by`` rows at other sites.
        person: The person ID column.
        version: Increment when the business rules change, so the next refresh is a full rebuild.
    """

    name: str
    build: Callable[[ExtractInputs], DataFrame]
    layout: Layout
    key: tuple[str, ...]
    core: tuple[str, ...]
    reads: tuple[str, ...]
    master: "Extract | None" = None
    derive_patients: Callable[[ExtractInputs], DataFrame] | None = None
    linked: tuple[str, ...] = ()
    sited_by: str | None = None
    crosses_sites: bool = False
    person: str = "PatientPK"
    version: int = 1

    @property
    def table_version(self) -> str:
        """The versioned name under which the run log stores this extract's watermarks."""
        return f"{self.name}_v{self.version}"

    @property
    def lineage(self) -> tuple["Extract", ...]:
        """The master extract, if any, followed by this extract."""
        return (self.master, self) if self.master else (self,)

    @property
    def all_reads(self) -> list[str]:
        """All source tables the extract depends on, directly or through the master table."""
        return sorted({table for extract in self.lineage for table in extract.reads})

    def table(self, warehouse: Warehouse) -> Table:
        """Return the extract's table in the given warehouse."""
        return warehouse.table(self.name, self.key)

    def rows(
        self,
        sources: Sources,
        settings: Settings = Settings(),
        patients_df: DataFrame | None = None,
        persons: DataFrame | None = None,
    ) -> DataFrame:
        """Build the extract with its full schema, optionally limited to the ``persons`` cohort."""
        if persons is not None:
            sources = sources.for_persons(persons, keep_whole=self.linked)
            if patients_df is not None:
                patients_df = restrict_to_cohort(
                    patients_df, persons, "PatientPK", HotKeys()
                )
        if patients_df is None and self.derive_patients:
            patients_df = self.derive_patients(ExtractInputs(sources, settings))
        metadata_columns = {
            "FacilityID": F.col("SiteCode"),
            "Emr": F.lit(settings.emr),
            "Project": F.lit(settings.project),
            "DateCreated": literal(settings.stamp),
        }
        extract_df = self.build(ExtractInputs(sources, settings, patients_df))
        return conform_to_schema(
            extract_df.withColumns(metadata_columns),
            self.layout,
            self.layout.placeholders,
        )

    def publish(
        self,
        sources: Sources,
        warehouse: Warehouse,
        settings: Settings = Settings(),
        patients_df: DataFrame | None = None,
        persons: DataFrame | None = None,
        tags: Tags | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the rows for ``persons``, and return the full table."""
        table = self.table(warehouse)
        extract_df = self.rows(sources, settings, patients_df, persons)
        if persons is None:
            return table.publish(extract_df, tags)
        table.replace(
            persons.selectExpr(f"person_id AS {self.person}"), extract_df, tags
        )
        return table.read()


class ExtractOptions(TypedDict, total=False):
    """Keyword arguments accepted by every ``*_extract`` function; see ``run_extract``."""

    target_dir: str | None
    settings: Settings
    persons: DataFrame | None


def run_extract(
    extract: Extract,
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = Settings(),
    persons: DataFrame | None = None,
) -> DataFrame:
    """Build one extract directly from the sources, publish it, and return its core columns.

    Args:
        target_dir: The warehouse directory. Defaults to a new scratch directory.
        persons: An optional cohort. Only its rows are rebuilt; other stored rows are unchanged.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    tags = None
    if persons is not None:
        persons = materialize(union_keys(persons), "cohort")
    elif target_dir:
        tags = Provenance(sources, settings, extract.all_reads).tags(extract)
    published_df = extract.publish(
        sources, warehouse, settings, persons=persons, tags=tags
    )
    return published_df.select(*extract.core)
