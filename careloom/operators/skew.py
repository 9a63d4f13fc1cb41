"""Skew handling for hot keys, such as a training patient or a placeholder identifier.

Aggregates need no special handling, because Spark partially aggregates before the shuffle. Joins
and windows do: AQE cannot split a window, or a join where one side is aggregated by the join key.
Hot key detection only affects partitioning, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.operators.sizing import is_small
from careloom.storage.scratch import materialize
from careloom.tuning import HOT_KEY_ROWS

# Hot keys are broadcast. Keys with less than a millionth of all hot-key rows are ignored, which
# caps their number at this value.
MAX_HOT_KEYS = 1_000_000
# Using more salt buckets than tasks evens out collisions when buckets are hashed to tasks.
SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Key values with very high row counts. A null key can also be hot.

    Attributes:
        keys: Each hot key and its number of salt buckets, or None if there are no hot keys.
        pieces: The number of buckets for the rows of all hot keys combined.
    """

    keys: DataFrame | None = None
    pieces: int = 1

    def __bool__(self) -> bool:
        return self.keys is not None

    def __or__(self, other: "HotKeys") -> "HotKeys":
        if not (self and other):
            return self or other
        combined_df = self.keys.union(other.keys).toDF("key", "pieces")
        return HotKeys(
            combined_df.groupBy("key").max("pieces"), max(self.pieces, other.pieces)
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        return self._join(df, key, "left_anti"), self._join(df, key, "left_semi")

    def with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_pieces``, the salt bucket count for each row's key (1 for a regular key)."""
        return self._join(df, key, "left").drop("_hot_key").fillna({"_pieces": 1})

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        keys_df = F.broadcast(self.keys.toDF("_hot_key", "_pieces"))
        return df.join(keys_df, F.expr(f"`{key}` <=> _hot_key"), how)


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find hot keys by counting rows on the key column only. Small inputs skip the Spark job."""
    if is_small(df):
        return HotKeys()
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialize(
        df.groupBy(key).count().where(f"count > {threshold}"), "hot-keys"
    )
    num_buckets_sql = f"int(least(ceil({{}} / {threshold}), {num_partitions}) * {SALT_BUCKETS_PER_TASK})".format
    total_rows, total_buckets = counts_df.selectExpr(
        "sum(count)", num_buckets_sql("sum(count)")
    ).first()
    if not total_rows:
        return HotKeys()
    hot_keys_df = counts_df.where(F.col("count") >= total_rows / MAX_HOT_KEYS)
    return HotKeys(
        hot_keys_df.select(key, F.expr(num_buckets_sql("count"))), total_buckets
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys so that none is handled by a single task.

    A hot key's rows are salted with a hash of ``spread_by``, or of all columns by default, and its
    row in ``lookup_df`` is replicated for each salt bucket. Unlike a random salt, a hash assigns a
    row to the same bucket when a task is retried.

    Args:
        hot_keys: The hot keys of ``df`` or of its source table; computed if not provided.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, key, how)
    salt = F.pmod(F.hash(*(spread_by or df.columns)), "_pieces")
    all_salts = F.expr("explode(sequence(0, _pieces - 1))")
    salted_df = hot_keys.with_pieces(df, key).withColumn("_piece", salt).drop("_pieces")
    replicated_df = (
        hot_keys.with_pieces(lookup_df, key)
        .withColumn("_piece", all_salts)
        .drop("_pieces")
    )
    return salted_df.join(replicated_df, [key, "_piece"], how).drop("_piece")


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Semi-join to the single-column ``keys_df``, broadcasting it if small to avoid a shuffle."""
    (key,) = keys_df.columns
    if is_small(keys_df):
        matched_df = df.join(F.broadcast(keys_df), key, "left_semi")
    else:
        # IDs and creation time distinguish a key's rows; hashing all columns blocks column pruning.
        salt_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "bigint" or name == "date_created"
        ]
        matched_df = salted_join(df, keys_df, key, hot_keys, "left_semi", salt_cols)
    return matched_df.select(*df.columns)
