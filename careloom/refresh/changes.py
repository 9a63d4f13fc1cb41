"""Watermark-based change detection for patient records.

Changes are detected from a record's created, changed or voided timestamp rather than the visit
date, so late-arriving forms are picked up like any other.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from careloom.functions.literals import sql
from careloom.operators.cohorts import restrict_to_cohort, union_all, union_keys
from careloom.operators.sizing import stage_if_large
from careloom.operators.skew import HotKeys, semi_join_keys
from careloom.settings import Settings, start_of_day
from careloom.sources.catalog import Sources
from careloom.sources.schemas import PERSON_ID_COLUMNS


@dataclass(frozen=True)
class ChangeFeed:
    """A source table, a row filter and the timestamp columns used to detect changes."""

    table: str
    times: tuple[str, ...] = ("date_created",)
    condition: str = "true"

    def changes(self, sources: Sources) -> DataFrame:
        """Return ``person_id`` and ``changed_at`` for each non-null timestamp. Supports streaming."""
        return (
            sources[self.table]
            .where(self.condition)
            .selectExpr(
                self._person, f"explode(array({', '.join(self.times)})) AS changed_at"
            )
            .where("changed_at IS NOT NULL")
        )

    def changed_since(
        self, sources: Sources, watermark: datetime, inclusive: bool = True
    ) -> DataFrame:
        """Return the ``person_id`` of each row that has changed since the watermark."""
        return (
            sources[self.table]
            .where(self.is_recent(watermark, inclusive))
            .selectExpr(self._person)
        )

    def is_recent(self, watermark: datetime, inclusive: bool = True) -> str:
        """Build a SQL predicate for rows changed since the watermark.

        Columns are compared directly to allow predicate pushdown. The bound is inclusive by
        default because more rows may have been written with the same timestamp.
        """
        comparison = f"{'>=' if inclusive else '>'} {sql(watermark)}"
        time_predicate = " OR ".join(
            f"{timestamp_col} {comparison}" for timestamp_col in self.times
        )
        return f"({self.condition}) AND ({time_predicate})"

    @property
    def newest_change(self) -> str:
        """SQL aggregate expression for the feed's latest change timestamp."""
        return f"max(greatest({', '.join(self.times)}, NULL)) FILTER (WHERE {self.condition})"

    @property
    def _person(self) -> str:
        return f"{PERSON_ID_COLUMNS[self.table]} AS person_id"


# Feeds for all timestamped source changes. Lookup tables and the snapshot have no change timestamps.
TABLE_FEEDS = {
    feed.table: feed
    for feed in (
        ChangeFeed("person", ("date_created", "date_changed", "date_voided")),
        ChangeFeed("patient_identifier", ("date_created", "date_voided")),
        ChangeFeed("patient_program"),
        ChangeFeed("program_voiding", ("date_voided",)),
        ChangeFeed("encounter", ("date_created", "date_changed")),
        ChangeFeed("obs", ("date_created", "date_voided")),
        ChangeFeed("flat_obs", ("date_created", "max_date_created")),
        ChangeFeed("flat_lab_obs", ("date_created", "max_date_created")),
        ChangeFeed("hiv_summary"),
        ChangeFeed("infant_summary"),
    )
}

# Tables joined to observations by encounter, regardless of the observation's own ``person_id``.
ENCOUNTER_TABLES = ("encounter", "flat_obs", "hiv_summary")


def get_change_feeds(sources: Sources, tables: Collection[str]) -> list[ChangeFeed]:
    """Return the given tables' change feeds, including voided enrolments if that source exists."""
    if "patient_program" in tables and "program_voiding" in sources:
        tables = [*tables, "program_voiding"]
    return [TABLE_FEEDS[name] for name in tables if name in TABLE_FEEDS]


class Watermarks:
    """The latest change timestamp of each feed, computed with one scan per table.

    Capture watermarks before a build so that rows arriving during it are picked up by the next run.
    ``since`` maps tables to their previous watermark, which allows older rows to be skipped.
    """

    def __init__(
        self,
        sources: Sources,
        feeds: Iterable[ChangeFeed],
        since: Mapping[str, datetime | None],
    ) -> None:
        unique_feeds = list(dict.fromkeys(feeds))
        watermark_dfs = []
        for table in dict.fromkeys(feed.table for feed in unique_feeds):
            feeds_by_index = {
                index: feed
                for index, feed in enumerate(unique_feeds)
                if feed.table == table
            }
            df = sources[table]
            if previous_watermark := since.get(table):
                df = df.where(
                    " OR ".join(
                        feed.is_recent(previous_watermark)
                        for feed in feeds_by_index.values()
                    )
                )
            map_entries = ", ".join(
                f"{index}, {feed.newest_change}"
                for index, feed in feeds_by_index.items()
            )
            watermark_dfs.append(df.selectExpr(f"explode(map({map_entries}))"))
        self._newest = {
            unique_feeds[index]: watermark or since.get(unique_feeds[index].table)
            for index, watermark in union_all(*watermark_dfs).collect()
        }

    def of(self, feeds: Iterable[ChangeFeed]) -> datetime | None:
        """Return the latest watermark across the feeds, or ``None`` if they are all empty."""
        return max(filter(None, (self._newest[feed] for feed in feeds)), default=None)

    def by_source(self, feeds: Collection[ChangeFeed]) -> dict[str, datetime | None]:
        """Return the latest watermark per source table for the given feeds."""
        tables = sorted({feed.table for feed in feeds})
        return {
            name: self.of(feed for feed in feeds if feed.table == name)
            for name in tables
        }


def find_changed_patients(
    sources: Sources, watermarks: Mapping[ChangeFeed, datetime | None]
) -> DataFrame:
    """Return patients changed since each feed's watermark. Feeds without one are read in full."""
    return union_keys(
        *(
            feed.changed_since(sources, watermark or datetime.min)
            for feed, watermark in watermarks.items()
        )
    )


def find_affected_patients(
    sources: Sources, watermarks: Mapping[ChangeFeed, datetime | None]
) -> DataFrame:
    """Return the result of ``find_changed_patients`` plus patients who depend on the changed data.

    An observation appears in its encounter's visit, and a mother's identifiers in her infant's row.
    """
    feeds_by_table = {feed.table: feed for feed in watermarks}
    cohort_dfs = [find_changed_patients(sources, watermarks)]
    if "infant_summary" in feeds_by_table:
        infants_df = restrict_to_cohort(
            sources["infant_summary"], cohort_dfs[0], "mother_person_id"
        )
        cohort_dfs.append(infants_df)
    if obs_feed := feeds_by_table.get("obs"):
        changed_obs_df = sources["obs"].where(
            obs_feed.is_recent(watermarks[obs_feed] or datetime.min)
        )
        encounter_ids_df = stage_if_large(
            changed_obs_df.select("encounter_id").distinct(), "encounters"
        )
        for name in feeds_by_table.keys() & ENCOUNTER_TABLES:
            source_df = sources[name].withColumnRenamed(
                PERSON_ID_COLUMNS[name], "person_id"
            )
            cohort_dfs.append(semi_join_keys(source_df, encounter_ids_df, HotKeys()))
    return union_keys(*cohort_dfs)


def build_stale_predicate(settings: Settings) -> str:
    """Build a SQL predicate for stored rows created before the reporting month."""
    return f"DateCreated < {sql(start_of_day(settings.month_start))}"


def find_stale_patients(stored_df: DataFrame, settings: Settings) -> DataFrame:
    """Return patients with stale rows, since a status can change over time without new records."""
    return stored_df.where(build_stale_predicate(settings)).selectExpr(
        "PatientPK AS person_id"
    )
