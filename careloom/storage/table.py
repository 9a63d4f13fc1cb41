"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes the old data before writing. Here each write goes to a new version
folder, which becomes visible only once its manifest has been written::

    visit_extract/v00000001/rows/...      a full snapshot
    visit_extract/v00000002/rows/...      a patch: upserted rows that supersede earlier ones
    visit_extract/v00000002/removed/...   tombstones for patients whose earlier rows are deleted

Patches are merged on read, so writing one neither reads nor rewrites the base table. A table
supports only one writer at a time.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careloom.operators.cohorts import union_all
from careloom.operators.shaping import conform_to_schema
from careloom.operators.sizing import broadcast_if_small
from careloom.storage.folder import Folder
from careloom.tuning import MAX_PATCHES, SMALL_TABLE_BYTES

MANIFEST_FILE = "_published.json"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})")
# Compaction is worthwhile once the patches exceed this fraction of the base snapshot's size.
COMPACTION_RATIO = 0.25

# Arbitrary commit metadata that lets a writer identify its write later.
Tags = dict[str, str | None]


class KeyConstraintError(ValueError):
    """Raised when a write is rejected because of a null or duplicate key."""


@dataclass(frozen=True)
class TableVersion:
    """A single write to a table: either a full snapshot or a patch.

    Attributes:
        follows: The parent version number of a patch; 0 for a full snapshot.
        removes: The sets of join keys that match the tombstones in ``removed`` to earlier rows.
        tier: The compaction level, i.e. how many rounds of merging produced this patch.
        location: The path of the data files, relative to the version folder.
    """

    folder: Folder
    schema: StructType
    number: int
    key: list[str]
    tags: Tags
    follows: int = 0
    removes: Sequence[Sequence[str]] = ()
    tier: int = 0
    location: str = "rows"

    @property
    def files(self) -> Folder:
        """The folder that holds this version's Parquet data files."""
        return self.folder / self.location

    @property
    def removed(self) -> Folder:
        """The folder that holds this patch's tombstones, if it has any."""
        return self.folder / "removed"

    def rows(self) -> DataFrame:
        """Read only the rows written in this version."""
        return self.files.read_parquet(self.schema)

    def outdated(self) -> list[DataFrame]:
        """Return the upserted keys and tombstones with which this patch supersedes earlier rows."""
        schemas = (
            StructType([self.schema[name] for name in key_cols])
            for key_cols in self.removes
        )
        return [self.rows().select(*self.key), *map(self.removed.read_parquet, schemas)]

    def commit(self) -> None:
        """Validate the key constraint, reading only the key columns, then write the manifest."""
        if self.key:
            is_invalid_key = " OR ".join(
                ["count > 1", *(f"`{name}` IS NULL" for name in self.key)]
            )
            if (
                violation := self.rows()
                .groupBy(*self.key)
                .count()
                .where(is_invalid_key)
                .first()
            ):
                raise KeyConstraintError(
                    f"Null or repeated key in {self.files.path}: {violation.asDict()}"
                )
        manifest = {field.name: getattr(self, field.name) for field in fields(self)[2:]}
        self.folder.write_note(
            MANIFEST_FILE, {**manifest, "schema": self.schema.jsonValue()}
        )


class Table:
    """A published table. If it has a ``key``, writes with null or duplicate keys are rejected.

    Data files are sorted by the ``order`` columns, so filters on them benefit from data skipping.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> None:
        self.folder = folder
        self.key = list(key)
        self.order = list(order)
        self._seen = 0

    def versions(self) -> list[TableVersion]:
        """Return the active versions in order: the latest full snapshot and its patches."""
        versions, number = [], self._newest_number()
        while number:
            folder = self._version_folder(number)
            if manifest := folder.read_note(MANIFEST_FILE):
                versions.insert(
                    0,
                    TableVersion(
                        folder, StructType.fromJson(manifest.pop("schema")), **manifest
                    ),
                )
            number = manifest["follows"] if manifest else number - 1
        return versions

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def tags(self) -> Tags:
        """Return the tags of the latest commit."""
        versions = self.versions()
        return versions[-1].tags if versions else {}

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}"
            )
        return _merge_versions(versions)

    def publish(self, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Replace the whole table and return it as read from the new files."""
        return self._write(self._next_version(df.schema, tags), df).rows()

    def adopt(self, data_folder: Folder, schema: StructType) -> None:
        """Commit newly written Parquet files as a full snapshot, without moving them."""
        version = self._next_version(schema)
        replace(
            version, location=posixpath.relpath(data_folder.path, version.folder.path)
        ).commit()

    def upsert(self, df: DataFrame, tags: Tags | None = None) -> DataFrame:
        """Upsert rows by key, replacing matched rows entirely, and return the written rows."""
        return self._patch(df, tags=tags)

    def replace(
        self, delete_keys_df: DataFrame, df: DataFrame, tags: Tags | None = None
    ) -> None:
        """Delete all rows that match the single-column ``delete_keys_df``, then upsert ``df``.

        For example, with patient ids as the keys, a patient with no rows in ``df`` is deleted.
        """
        self._patch(df, delete_keys_df, tags)

    def compact(self) -> None:
        """Compact the base snapshot and its patches into a new full snapshot."""
        if len(self.versions()) > 1:
            self.publish(self._clustered(self.read()), self.tags())

    def compact_if_due(self) -> None:
        """Compact only if the patches are large, so the cost scales with the volume of changes."""
        base, *patches = self.versions()
        patch_bytes = sum(patch.folder.size() for patch in patches)
        is_large = patch_bytes > SMALL_TABLE_BYTES.of(self.folder.spark)
        if is_large and patch_bytes > COMPACTION_RATIO * base.files.size():
            self.compact()

    def superseded(self) -> list[str]:
        """Return the paths that no new reader needs. Deleting them is left to the table's owner."""
        active_numbers = {version.number for version in self.versions()}
        stale_numbers = (
            n
            for n in self._numbers()
            if n not in active_numbers and n < max(active_numbers, default=0)
        )
        paths = []
        for folder in map(self._version_folder, stale_numbers):
            location = (folder.read_note(MANIFEST_FILE) or {}).get(
                "location", TableVersion.location
            )
            if location != TableVersion.location:
                paths.append((folder / location).path)
            paths.append(folder.path)
        return paths

    def _patch(
        self,
        df: DataFrame,
        delete_keys_df: DataFrame | None = None,
        tags: Tags | None = None,
    ) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"The table at {self.folder.path} needs a key to be changed in part"
            )
        versions = self.versions()
        if not versions:
            return self.publish(df, tags)
        if _get_column_types(df.schema) != _get_column_types(versions[0].schema):
            raise ValueError(
                f"The new rows do not have the columns of {self.folder.path}"
            )

        patch = self._next_version(df.schema, tags, follows=versions[-1].number)
        tombstones = (
            []
            if delete_keys_df is None
            else [
                conform_to_schema(
                    delete_keys_df, dict(df[delete_keys_df.columns].dtypes)
                )
            ]
        )
        patch = self._write(patch, df, tombstones)
        self._merge_patches([*versions[1:], patch])
        return patch.rows()

    def _merge_patches(self, patches: list[TableVersion]) -> None:
        """Merge a full tier of patches into one of the next tier, to limit read amplification."""
        tier_patches = [patch for patch in patches if patch.tier == patches[-1].tier]
        if len(tier_patches) >= max(MAX_PATCHES.of(self.folder.spark), 2):
            latest = tier_patches[-1]
            merged = self._next_version(
                latest.schema, latest.tags, tier_patches[0].follows, latest.tier + 1
            )
            tombstones = [
                keys_df for patch in tier_patches for keys_df in patch.outdated()
            ]
            merged = self._write(
                merged, self._clustered(_merge_versions(tier_patches)), tombstones
            )
            self._merge_patches([*patches[: -len(tier_patches)], merged])

    def _write(
        self, version: TableVersion, df: DataFrame, tombstones: Sequence[DataFrame] = ()
    ) -> TableVersion:
        sorted_df = df.sortWithinPartitions(*self.order) if self.order else df
        sorted_df.write.parquet(version.files.path)
        if tombstones:
            union_all(*tombstones).write.parquet(version.removed.path)
            version = replace(
                version,
                removes=sorted({tuple(keys_df.columns) for keys_df in tombstones}),
            )
        version.commit()
        return version

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.order) if self.order else df

    def _numbers(self) -> list[int]:
        matches = map(VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        return [int(match[1]) for match in matches if match]

    def _newest_number(self) -> int:
        """Return the latest version number, committed or not.

        Probes forward from the cached number, so a stream avoids listing every batch's folder.
        """
        if not self._version_folder(self._seen).exists():
            self._seen = max(self._numbers(), default=0)
        while self._version_folder(self._seen + 1).exists():
            self._seen += 1
        return self._seen

    def _version_folder(self, number: int) -> Folder:
        return self.folder / f"v{number:08d}"

    def _next_version(
        self,
        schema: StructType,
        tags: Tags | None = None,
        follows: int = 0,
        tier: int = 0,
    ) -> TableVersion:
        """Allocate the next version, skipping uncommitted folders left by interrupted writes."""
        number = self._newest_number() + 1
        folder = self._version_folder(number)
        schema = schema.toNullable()
        return TableVersion(
            folder, schema, number, self.key, tags or {}, follows, tier=tier
        )


def publish_partitioned(
    df: DataFrame,
    partition_col: str,
    tables: Mapping[int | str, Table],
    base_folder: Folder,
    columns: Mapping[int | str, Sequence[str]] | None = None,
) -> None:
    """Publish several tables in one pass over ``df``, routing rows by ``partition_col``.

    A table that receives no rows is published empty, with its schema. The data files stay in
    ``base_folder``, which must be on the same file system as the tables. ``columns`` optionally
    selects a subset of columns per table.
    """
    output_folder = base_folder / f"split_writes/{uuid4().hex}"
    df.write.partitionBy(partition_col).parquet(output_folder.path)
    for value, table in tables.items():
        projected_df = df.drop(partition_col).select(*(columns or {}).get(value, ["*"]))
        partition_folder = output_folder / f"{partition_col}={value}"
        if partition_folder.exists():
            table.adopt(partition_folder, projected_df.schema)
        else:
            table.publish(projected_df.limit(0))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _merge_versions(versions: list[TableVersion]) -> DataFrame:
    """Union the versions, dropping rows that a later version has upserted or deleted."""
    *earlier, latest = versions
    if not earlier:
        return latest.rows()
    df = union_all(
        *(v.rows().withColumn("_written_in", F.lit(v.number)) for v in earlier)
    )
    changes_by_join_keys = defaultdict(list)
    for patch in versions[1:]:
        for keys_df in patch.outdated():
            changes_by_join_keys[tuple(keys_df.columns)].append(
                keys_df.withColumn("_touched_in", F.lit(patch.number))
            )
    # Group tombstones are fewer than row keys, so apply them before the join that may shuffle.
    for join_keys, change_dfs in reversed(changes_by_join_keys.items()):
        key_conditions = [f"stored.`{name}` = changed.`{name}`" for name in join_keys]
        is_superseded = F.expr(
            " AND ".join([*key_conditions, "_touched_in > _written_in"])
        )
        changes_df = broadcast_if_small(union_all(*change_dfs)).alias("changed")
        df = df.alias("stored").join(changes_df, is_superseded, "left_anti")
    return union_all(df.drop("_written_in"), latest.rows())
