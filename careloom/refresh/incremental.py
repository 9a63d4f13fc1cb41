"""Incremental refresh of a single extract, with the same result as a full build.

Persons with changes in the extract's primary change feeds are always replaced. Persons with any
other change that could affect the extract, such as being added to the master table or moving to
another site, are also rebuilt, but are replaced only if their rows differ from the stored ones.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom import codes
from careloom.codebooks import LAB_TESTS
from careloom.extracts.definition import Extract
from careloom.extracts.provenance import Provenance
from careloom.functions.literals import sql, sql_list
from careloom.operators.cohorts import restrict_to_cohort, union_all, union_keys
from careloom.operators.differences import compare_rows
from careloom.operators.sizing import stage_if_large
from careloom.records.care_status import get_current_visits
from careloom.refresh.changes import (
    TABLE_FEEDS,
    ChangeFeed,
    Watermarks,
    find_affected_patients,
    find_changed_patients,
    get_change_feeds,
    build_stale_predicate,
    find_stale_patients,
)
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.run_log import SourceWatermarks
from careloom.storage.scratch import materialize
from careloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshPolicy:
    """Rules that determine when a person's rows in an extract must be rebuilt.

    Attributes:
        feeds: The primary change feeds, which trigger a rebuild.
        current_visit_only: Trigger only on a new current visit, not on a late-arriving older one.
        monthly: The rows depend on the reporting month, so also rebuild those of earlier months.
        always_whole: Always run a full refresh, because persons can enter the table as time
            passes, which no change feed captures.
    """

    feeds: tuple[ChangeFeed, ...]
    current_visit_only: bool = False
    monthly: bool = False
    always_whole: bool = False


def _encounter_type_feed(table: str, *encounter_types: int) -> ChangeFeed:
    return ChangeFeed(
        table,
        TABLE_FEEDS[table].times,
        f"encounter_type IN {sql_list(encounter_types)}",
    )


def _tables(*tables: str) -> tuple[ChangeFeed, ...]:
    return tuple(TABLE_FEEDS[table] for table in tables)


_CURRENT_VISIT_POLICY = RefreshPolicy(
    _tables("hiv_summary"), current_visit_only=True, monthly=True
)
_RAW_LABS_FEED = ChangeFeed(
    "obs", TABLE_FEEDS["obs"].times, f"concept_id IN {sql_list(LAB_TESTS)}"
)
_PACKED_LABS_FEED = ChangeFeed("flat_lab_obs", ("max_date_created",))

REFRESH_POLICIES = {
    "patient_extract": _CURRENT_VISIT_POLICY,
    "art_extract": _CURRENT_VISIT_POLICY,
    "status_extract": RefreshPolicy(_tables("hiv_summary"), always_whole=True),
    "adverse_event_extract": _CURRENT_VISIT_POLICY,
    "visit_extract": RefreshPolicy(_tables("hiv_summary")),
    "pharmacy_extract": RefreshPolicy(_tables("hiv_summary")),
    "ipt_extract": RefreshPolicy(_tables("hiv_summary"), monthly=True),
    "lab_extract": RefreshPolicy((_RAW_LABS_FEED, _PACKED_LABS_FEED)),
    "baseline_extract": RefreshPolicy(_tables("hiv_summary", "flat_lab_obs")),
    "covid_extract": RefreshPolicy(
        (
            _encounter_type_feed("encounter", codes.COVID_ASSESSMENT),
            _encounter_type_feed("flat_obs", codes.COVID_ASSESSMENT),
        )
    ),
    "defaulter_tracing_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", codes.OUTREACH),)
    ),
    "depression_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", *codes.DEPRESSION_ENCOUNTER_TYPES),)
    ),
    "adherence_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", *codes.ADHERENCE_ENCOUNTER_TYPES),)
    ),
    "gbv_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", *codes.ADULT_ENCOUNTER_TYPES),)
    ),
    "alcohol_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", codes.ADULT_INITIAL),)
    ),
    "allergy_chronic_extract": RefreshPolicy(
        (_encounter_type_feed("flat_obs", *codes.ALLERGY_ENCOUNTER_TYPES),)
    ),
    "contact_extract": RefreshPolicy(
        (_encounter_type_feed("encounter", codes.CONTACT_LISTING),)
    ),
    "ovc_extract": RefreshPolicy(_tables("flat_obs", "patient_program")),
    "mnch_patient_extract": RefreshPolicy(_tables("encounter", "patient_program")),
    "mnch_art_extract": RefreshPolicy(
        _tables("encounter", "patient_program", "hiv_summary"), monthly=True
    ),
    "infant_extract": RefreshPolicy(_tables("infant_summary")),
    "mother_baby_extract": RefreshPolicy(_tables("infant_summary")),
}


def refresh_extract(
    extract: Extract,
    sources: Sources,
    warehouse: Warehouse,
    settings: Settings,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the rows that are out of date since the last watermarks, and return the full table.

    Each source has its own watermark. A full refresh runs if there are no watermarks or a lookup
    has changed. New watermarks are logged only after the table is published, so an interrupted run
    is safe to retry. Pass ``patients`` to avoid recomputing the master table; it must be up to date.
    """
    policy = REFRESH_POLICIES[extract.name]
    table = extract.table(warehouse)
    feeds = get_extract_feeds(extract, sources)
    tags = {
        "lookups": Provenance(sources, settings, extract.all_reads).lookups(extract)
    }
    last_watermarks = {}
    stored_lookup_tags = {version.tags.get("lookups") for version in table.versions()}
    if stored_lookup_tags and stored_lookup_tags <= {None, tags["lookups"]}:
        source_tables = [feed.table for feed in feeds]
        last_watermarks = warehouse.run_log.last_source_marks(
            extract.table_version, source_tables
        )

    watermarks = Watermarks(sources, feeds, since=last_watermarks)
    run_log_args = (
        extract.table_version,
        watermarks.of(policy.feeds),
        watermarks.by_source(feeds),
    )
    with warehouse.run_log.logging(*run_log_args):
        if not last_watermarks or _needs_full_refresh(policy, table.read(), settings):
            return extract.publish(sources, warehouse, settings, patients, tags=tags)
        candidates_df = materialize(
            _find_refresh_candidates(
                extract, sources, table.read(), last_watermarks, settings
            ),
            "due",
        )
        rebuilt_df = materialize(
            extract.rows(sources, settings, patients, candidates_df), "fresh"
        )
        persons_df = materialize(
            _find_persons_to_replace(extract, candidates_df, table.read(), rebuilt_df),
            "replaced",
        )
        replacement_df = restrict_to_cohort(rebuilt_df, persons_df, extract.person)
        table.replace(persons_df.toDF(extract.person), replacement_df, tags)
        table.compact_if_due()
        return table.read()


def get_extract_feeds(extract: Extract, sources: Sources) -> list[ChangeFeed]:
    """Return the extract's primary change feeds and all other feeds that can affect its rows."""
    return [
        *REFRESH_POLICIES[extract.name].feeds,
        *get_change_feeds(sources, extract.all_reads),
    ]


def _needs_full_refresh(
    policy: RefreshPolicy, stored_df: DataFrame, settings: Settings
) -> bool:
    current_month_df = stored_df.where(f"NOT {build_stale_predicate(settings)}")
    return policy.always_whole or (policy.monthly and current_month_df.isEmpty())


def _find_refresh_candidates(
    extract: Extract,
    sources: Sources,
    stored_df: DataFrame,
    watermarks: SourceWatermarks,
    settings: Settings,
) -> DataFrame:
    """Return persons whose rows may have changed; ``due`` flags those to replace unconditionally."""
    policy = REFRESH_POLICIES[extract.name]
    due_df = find_changed_patients(
        sources, {feed: watermarks[feed.table] for feed in policy.feeds}
    )
    if policy.current_visit_only:
        cohort_sources = sources.for_persons(stage_if_large(due_df, "changed"))
        current_visits_df = get_current_visits(
            cohort_sources, settings, ["date_created"]
        )
        due_df = current_visits_df.where(
            f"date_created >= {sql(watermarks['hiv_summary'] or datetime.min)}"
        )
    if policy.monthly:
        due_df = union_keys(due_df, find_stale_patients(stored_df, settings))
    feed_watermarks = {
        feed: watermarks[feed.table]
        for feed in get_change_feeds(sources, extract.all_reads)
    }
    candidates_df = union_all(
        due_df.selectExpr("person_id", "true AS due"),
        find_affected_patients(sources, feed_watermarks),
    )
    return candidates_df.groupBy("person_id").agg(F.bool_or("due").alias("due"))


def _find_persons_to_replace(
    extract: Extract,
    candidates_df: DataFrame,
    stored_df: DataFrame,
    rebuilt_df: DataFrame,
) -> DataFrame:
    previous_df = restrict_to_cohort(stored_df, candidates_df, extract.person)
    key_cols = list(dict.fromkeys([extract.person, *extract.key]))
    compare_cols = [name for name in extract.layout if name != "DateCreated"]
    diff_df = compare_rows(previous_df, rebuilt_df, key_cols, compare_cols).where(
        "Action IS NOT NULL"
    )
    return union_keys(
        candidates_df.where("due"), diff_df.select(extract.person).toDF("person_id")
    )
