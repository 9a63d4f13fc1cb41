"""Filter pushdown for building only the subset of an extract that a batch of sites needs."""

from pyspark.sql import DataFrame

from careloom.extracts.definition import Extract, ExtractInputs
from careloom.functions.literals import sql_list
from careloom.operators.sites import filter_to_batch_sites
from careloom.operators.sizing import is_small
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.sources.schemas import PERSON_ID_COLUMNS
from careloom.storage.scratch import materialize


def build_batch_extract(
    extract: Extract,
    sources: Sources,
    settings: Settings,
    batch: int,
    by_patient: bool = False,
) -> DataFrame:
    """Build the extract for an upload batch. The result may include rows from other sites.

    The location filter is pushed down to the scan of the table that determines each row's site,
    unless rows depend on visits at other sites. If that table is large and the IDs of the patients
    seen at those locations are small enough to broadcast, all tables are filtered to those
    patients before any shuffle.

    Args:
        by_patient: Whether to select rows by the patient's site rather than the row's own site.
    """
    sites_df = sources["site_location"]
    if not is_small(sites_df):
        return extract.rows(sources, settings)
    site_codes_df = sites_df.selectExpr("location_id", "mfl_code AS SiteCode")
    batch_sites_df = filter_to_batch_sites(site_codes_df, sites_df, [batch])
    location_ids = sql_list(
        [None, *(row.location_id for row in batch_sites_df.collect())]
    )

    table = extract.sited_by
    predicate = f"location_id IN {location_ids}"
    filtered_sources = sources
    if by_patient or table is None:
        table = "hiv_summary"
        predicate += f" OR last_non_transit_location_id IN {location_ids}"
    elif not extract.crosses_sites:
        filtered_sources = sources.where(**{table: predicate})

    ids_df = (
        sources[table]
        .where(predicate)
        .selectExpr(f"{PERSON_ID_COLUMNS[table]} AS person_id")
    )
    if not is_small(ids_df) and is_small(
        persons_df := materialize(ids_df.distinct(), "exported-persons")
    ):
        sources = sources.for_persons(persons_df, extract.linked)
        filtered_sources = filtered_sources.for_persons(persons_df, extract.linked)
    # A patient's current visit can be at any site, so don't filter the master table by location.
    patients_df = extract.derive_patients and extract.derive_patients(
        ExtractInputs(sources, settings)
    )
    return extract.rows(filtered_sources, settings, patients_df)
