"""Log of completed builds, which provides the watermarks for incremental refreshes."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.storage.folder import Folder

ENTRY_SCHEMA = """
    table_version string, started timestamp_ntz, mark timestamp_ntz,
    source_marks map<string, timestamp_ntz>, seconds double
"""

# The latest known change timestamp of each source table, or None if the table was empty.
SourceWatermarks = Mapping[str, datetime | None]


class RunLog:
    """A log with one entry per completed build or refresh of a table.

    An entry's ``mark`` is its watermark: the latest source change the table is known to include.
    ``source_marks`` holds a watermark per source, so changes in a late source are not missed.
    ``started`` is in UTC. Each entry is a separate file, so jobs can log concurrently.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @contextmanager
    def logging(
        self,
        table_version: str,
        watermark: datetime | None,
        source_watermarks: SourceWatermarks | None = None,
    ) -> Iterator[None]:
        """Time a block and log it on success. A failure does not advance any watermark."""
        started_at, timer_start = _utc_now(), monotonic()
        yield
        self.record(
            table_version,
            watermark,
            source_watermarks,
            started_at,
            monotonic() - timer_start,
        )

    def record(
        self,
        table_version: str,
        watermark: datetime | None,
        source_watermarks: SourceWatermarks | None = None,
        started_at: datetime | None = None,
        duration_seconds: float = 0.0,
    ) -> None:
        """Append an entry, for example to register a table that was built elsewhere."""
        iso_watermarks = {
            name: ts and ts.isoformat()
            for name, ts in (source_watermarks or {}).items()
        }
        entry = {
            "table_version": table_version,
            "started": (started_at or _utc_now()).isoformat(),
            "mark": watermark and watermark.isoformat(),
            "source_marks": iso_watermarks,
            "seconds": duration_seconds,
        }
        (self.folder / table_version).write_note(f"{uuid4().hex}.json", entry)

    def count(self, table_version: str) -> int:
        """Return the number of runs logged for a table version."""
        return sum(
            name.endswith(".json") for name in (self.folder / table_version).names()
        )

    def last_mark(self, table_version: str) -> datetime | None:
        """Return the highest watermark of a table version, or None if it has none."""
        if not self.count(table_version):
            return None
        return _read_entries(self.folder / table_version).agg(F.max("mark")).first()[0]

    def last_source_marks(
        self, table_version: str, sources: Iterable[str]
    ) -> SourceWatermarks:
        """Return the last run's watermark per source; empty if there is no run or no watermark.

        An entry without per-source watermarks, such as a manual one, uses ``mark`` for all sources.
        """
        if not self.count(table_version):
            return {}
        last_run = (
            _read_entries(self.folder / table_version)
            .orderBy(F.desc("started"))
            .first()
        )
        if last_run.source_marks:
            return {name: last_run.source_marks.get(name) for name in sources}
        return dict.fromkeys(sources, last_run.mark) if last_run.mark else {}

    def entries(self) -> DataFrame:
        """Return all log entries."""
        if not self.folder.exists():
            return self.folder.spark.createDataFrame([], ENTRY_SCHEMA)
        return _read_entries(self.folder)


def _read_entries(folder: Folder) -> DataFrame:
    return folder.spark.read.json(folder.path, ENTRY_SCHEMA, recursiveFileLookup=True)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
