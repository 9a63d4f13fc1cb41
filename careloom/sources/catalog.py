"""Access to the source tables by name."""

import os
from collections.abc import Callable, Collection, Iterable
from copy import copy
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careloom.operators.cohorts import restrict_to_cohort
from careloom.operators.differences import compute_content_digests
from careloom.operators.sizing import is_small
from careloom.operators.skew import HotKeys, find_hot_keys
from careloom.sources.schemas import PERSON_ID_COLUMNS, SCHEMAS
from careloom.storage.folder import Folder
from careloom.storage.scratch import materialize

Value = TypeVar("Value")


class SourceError(ValueError):
    """A source table is missing or does not match the expected schema."""


class Once:
    """Thread-safe memoization cache. Concurrent jobs block only on the keys they request."""

    def __init__(self) -> None:
        self._values: dict[str, object] = {}
        self._locks: dict[str, Lock] = {}

    def __call__(self, name: str, compute: Callable[[], Value]) -> Value:
        with self._locks.setdefault(name, Lock()):
            if name not in self._values:
                self._values[name] = compute()
        return self._values[name]


class Sources:
    """Catalog of source tables, each stored as a ``<name>.parquet`` file or directory.

    Use ``replacing`` to override a table with any DataFrame, such as a catalog table or a JDBC
    read. ``once`` caches values derived from the tables so that jobs can share them.
    """

    def __init__(self, spark: SparkSession, source_dir: str | os.PathLike) -> None:
        self.spark = spark
        self.folder = Folder(spark, source_dir)
        self._scanned: dict[str, DataFrame] = {}
        self._supplied: dict[str, DataFrame] = {}
        self._cohorts: dict[str, DataFrame] = {}
        self._conditions: dict[str, str] = {}
        self._hot_keys: dict[str, Once] = {name: Once() for name in SCHEMAS}
        self.once = Once()

    def __getitem__(self, name: str) -> DataFrame:
        df = self._whole(name)
        cohort_df = self._cohorts.get(name)
        if name in self._conditions:
            df = df.where(self._conditions[name])
        if cohort_df is None:
            return df
        hot_keys = HotKeys() if is_small(cohort_df) else self.hot(name)
        return restrict_to_cohort(df, cohort_df, PERSON_ID_COLUMNS[name], hot_keys)

    def __contains__(self, name: str) -> bool:
        return name in self._supplied or self._files(name).exists()

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden by caller-supplied DataFrames."""
        overridden = self._variant()
        overridden._supplied = {**self._supplied, **tables}
        overridden._hot_keys = {**self._hot_keys, **{name: Once() for name in tables}}
        return overridden

    def for_persons(
        self, cohort_df: DataFrame, keep_whole: Collection[str] = ()
    ) -> "Sources":
        """Return a copy filtered to a cohort, leaving the tables in ``keep_whole`` unfiltered."""
        filtered = self._variant()
        filtered._cohorts = {
            name: cohort_df for name in PERSON_ID_COLUMNS if name not in keep_whole
        }
        return filtered

    def staged_for(self, cohort_df: DataFrame, names: Iterable[str]) -> "Sources":
        """Return a copy staged for several jobs on one cohort, to avoid repeated table scans.

        Each large table in ``names`` is replaced by a materialized copy of the cohort's rows.
        """
        filtered = self.for_persons(cohort_df)
        large_tables = (name for name in names if not is_small(self[name]))
        return self.replacing(
            **{name: materialize(filtered[name], name) for name in large_tables}
        )

    def where(self, **conditions: str) -> "Sources":
        """Return a copy with the given tables filtered by SQL predicates."""
        filtered = self._variant()
        filtered._conditions = {**self._conditions, **conditions}
        return filtered

    def relisted(self) -> "Sources":
        """Return a copy with refreshed file listings. Cached hot keys are not recomputed."""
        refreshed = self._variant()
        refreshed._scanned = {}
        return refreshed

    def hot(self, name: str, column: str | None = None) -> HotKeys:
        """Return a table's hot keys: values of ``column`` with too many rows for a single task.

        ``column`` defaults to the person ID. The result is computed once on the unfiltered table
        and shared by every job that reads any part of it.
        """
        column = column or PERSON_ID_COLUMNS[name]
        return self._hot_keys[name](
            column, lambda: find_hot_keys(self._whole(name), column)
        )

    def check(self, names: Iterable[str]) -> None:
        """Raise ``SourceError`` listing any missing tables, missing columns and type mismatches."""
        errors = [error for name in sorted(set(names)) for error in self._faults(name)]
        if errors:
            raise SourceError("; ".join(errors))

    def fingerprints(self, names: Collection[str]) -> dict[str, str | None]:
        """Return a digest of each table's file paths, sizes and modification times.

        Overridden or filtered tables map to ``None``. Cached file listings are invalidated
        afterwards, so later reads include at least the data that a digest describes.
        """
        altered_tables = (
            self._supplied.keys() | self._cohorts.keys() | self._conditions.keys()
        )
        listings = {
            name: self._files(name).files()
            for name in names
            if name not in altered_tables
        }
        digests = compute_content_digests(listings)
        self._scanned.clear()
        self.once = Once()
        return {name: digests.get(name) for name in names}

    def _variant(self) -> "Sources":
        clone = copy(self)
        clone.once = Once()
        return clone

    def _files(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def _whole(self, name: str) -> DataFrame:
        if name in self._supplied:
            return self._supplied[name]
        if name not in self._scanned:
            self._scanned[name] = self._files(name).read_parquet(SCHEMAS[name])
        return self._scanned[name]

    def _faults(self, name: str) -> Iterable[str]:
        if name in self._supplied:
            actual_types = dict(self._supplied[name].dtypes)
        elif self._files(name).exists():
            actual_types = dict(self.spark.read.parquet(self._files(name).path).dtypes)
        else:
            yield f"{name} is missing"
            return
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                yield f"{name}.{field.name} is missing"
            elif actual_types[field.name] != expected_type:
                yield f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
