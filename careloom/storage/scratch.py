"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from careloom.storage.folder import Folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under the shared one that the cluster names in ``spark.checkpoint.dir``."""
    return Folder(spark, _get_shared_root(spark)) / f"careloom/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates the lineage, gives later readers a stable snapshot and gives Spark accurate size
    statistics.
    """
    folder = create_scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder.path)
    return folder.read_parquet(df.schema)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="careloom-", ignore_cleanup_errors=True)
