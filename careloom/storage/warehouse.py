"""A job's output directory."""

import os
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from careloom.storage.folder import Folder
from careloom.storage.run_log import RunLog
from careloom.storage.scratch import create_scratch_folder
from careloom.storage.table import Table

# The directory where Spark stages output files until the write is committed.
UNCOMMITTED_DIR = "_temporary"


class Warehouse:
    """Published tables and their run log, stored in ``target_dir`` or a new scratch folder."""

    def __init__(
        self, spark: SparkSession, target_dir: str | os.PathLike | None = None
    ) -> None:
        self.folder = (
            Folder(spark, target_dir)
            if target_dir
            else create_scratch_folder(spark, "tables")
        )
        self.run_log = RunLog(self.folder / "run_log")

    def table(
        self, name: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> Table:
        """Return the named table, whether or not it has been published yet."""
        return Table(self.folder / name, key, order)

    def deliver(self, df: DataFrame, folder: Folder) -> DataFrame:
        """Export ``df`` to ``folder`` as plain Parquet for external consumers.

        The data is written in place. Any previous export is first archived under ``superseded``.
        """
        self._set_aside(folder)
        df.write.parquet(folder.path)
        return folder.read_parquet(df.schema)

    def deliver_split(
        self, df: DataFrame, parent: Folder, partition_col: str, values: Iterable[int]
    ) -> None:
        """Like ``deliver``, but write a ``<partition_col>=<value>`` folder per value in one pass."""
        partition_folders = [parent / f"{partition_col}={value}" for value in values]
        for folder in (parent / UNCOMMITTED_DIR, *partition_folders):
            self._set_aside(folder)
        df.write.partitionBy(partition_col).parquet(parent.path, mode="append")
        for folder in partition_folders:
            if not folder.exists():
                df.drop(partition_col).limit(0).write.parquet(folder.path)

    def _set_aside(self, folder: Folder) -> None:
        if folder.exists():
            relative_path = folder.path.removeprefix(self.folder.path)
            folder.move_to(self.folder / f"superseded/{uuid4().hex}{relative_path}")
