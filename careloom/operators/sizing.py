"""Size checks that guard every broadcast in the library."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.storage.scratch import materialize
from careloom.tuning import SMALL_TABLE_BYTES


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's inputs. An input of unknown size counts as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the small-table threshold."""
    return estimate_input_bytes(df) <= SMALL_TABLE_BYTES.of(df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small; otherwise the join shuffles as usual."""
    return F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def stage_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df, label)


def materialize_lookup(lookup_df: DataFrame, label: str) -> DataFrame:
    """Prepare a lookup that is derived from large tables and is likely, but not always, small.

    Spark would only learn its size after shuffling the other side of the join, so it is
    materialized first to get the size up front. If it turns out to be large, both sides of the
    join are plain shuffles, whose skewed partitions adaptive query execution (AQE) can split.
    """
    return broadcast_if_small(stage_if_large(lookup_df, label))
