"""Digests of a published extract's inputs, used by later jobs to detect stale tables."""

from collections.abc import Iterable
from dataclasses import replace
from functools import cached_property
from hashlib import sha256
from typing import TYPE_CHECKING

from careloom.functions.literals import sql
from careloom.operators.differences import compute_content_digests
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.sources.schemas import TABLES_WITHOUT_TIMESTAMPS
from careloom.storage.table import Table, Tags

if TYPE_CHECKING:
    from careloom.extracts.definition import Extract


class Provenance:
    """File fingerprints and content digests of source tables, each computed lazily and cached."""

    def __init__(
        self, sources: Sources, settings: Settings, tables: Iterable[str]
    ) -> None:
        self._sources = sources
        self._settings = settings
        self._tables = sorted(tables)

    def tags(self, extract: "Extract") -> Tags:
        """Return digests of the extract's current rules, source files and lookup tables."""
        fingerprints = [self._files[name] for name in extract.all_reads]
        return {
            "rules": compute_rules_digest(self._settings, extract.lineage),
            "files": _compute_digest(fingerprints) if all(fingerprints) else None,
            "lookups": self.lookups(extract),
        }

    def lookups(self, extract: "Extract") -> str:
        """Return a content digest of the extract's source tables that have no change timestamps."""
        return _compute_digest(
            [
                self._contents[name]
                for name in extract.all_reads
                if name in TABLES_WITHOUT_TIMESTAMPS
            ]
        )

    def is_current(self, extract: "Extract", table: Table) -> bool:
        """Return whether the table was last built or refreshed with the current files and rules."""
        stored_tags = table.tags()
        return (
            bool(stored_tags.get("files"))
            and self.tags(extract).items() <= stored_tags.items()
        )

    @cached_property
    def _files(self) -> dict[str, str | None]:
        return self._sources.fingerprints(self._tables)

    @cached_property
    def _contents(self) -> dict[str, str]:
        snapshot_filter = f"end_date = {sql(self._settings.snapshot_month)}"
        sources = self._sources.where(monthly_snapshot=snapshot_filter)
        return compute_content_digests(
            {
                name: sources[name]
                for name in self._tables
                if name in TABLES_WITHOUT_TIMESTAMPS
            }
        )


def compute_rules_digest(settings: Settings, extracts: Iterable["Extract"]) -> str:
    """Hash the settings and extract versions that determine the output, ignoring the run timestamp."""
    normalized_settings = replace(settings, as_of=settings.month_end, run_at=None)
    return _compute_digest(
        normalized_settings, [extract.table_version for extract in extracts]
    )


def _compute_digest(*parts: object) -> str:
    return sha256(repr(parts).encode()).hexdigest()[:16]
