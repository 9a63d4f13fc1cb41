"""Prefilter a large table to the keys a job needs, before it is scanned or shuffled.

Both approaches allow false positives, so the downstream join still determines the result.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.literals import sql
from careloom.operators.sizing import is_small, stage_if_large
from careloom.tuning import BLOOM_FILTER_WORDS

RANGE_BUCKETS, MAX_RANGES = 4096, 32
# Three 6-bit segments of a key's hash select the bits to set within one Bloom filter word.
BIT_SHIFTS = (46, 52, 58)


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that may match the single-column ``keys_df``, without shuffling ``df``.

    A small key set is broadcast. Otherwise a fixed-size Bloom filter is used, whose false positive
    rate grows with the number of keys. A small ``df`` is not worth filtering and is returned as is.
    """
    if is_small(df):
        return df
    (key,) = keys_df.columns
    keys_df = stage_if_large(keys_df, "wanted")
    if is_small(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi").select(*df.columns)
    word_index = f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS.of(df.sparkSession)})"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}) >>> {shift}))" for shift in BIT_SHIFTS
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def compute_key_ranges(keys_df: DataFrame) -> list[tuple]:
    """Return a few ranges covering a single integer or date column, excluding the widest gaps."""
    ((key, dtype),) = keys_df.dtypes
    numeric_key = f"unix_date({key})" if dtype == "date" else key
    width = keys_df.selectExpr(
        f"(max({numeric_key}) - min({numeric_key})) DIV {RANGE_BUCKETS} + 1"
    ).first()[0]
    if width is None:
        return []
    buckets = keys_df.dropna().groupBy(F.expr(f"{numeric_key} DIV {width}"))
    bucket_bounds = sorted(
        buckets.agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    )
    gaps = [
        (prev.high, curr.low) for prev, curr in zip(bucket_bounds, bucket_bounds[1:])
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    boundaries = [bucket_bounds[0].low, *chain(*widest_gaps), bucket_bounds[-1].high]
    return list(zip(boundaries[::2], boundaries[1::2]))


def build_range_predicate(column: str, ranges: Iterable[tuple]) -> str:
    """Build a SQL range predicate that enables Parquet data skipping on a sorted column."""
    predicates = (
        f"{column} BETWEEN {sql(low)} AND {sql(high)}" for low, high in ranges
    )
    return " OR ".join(predicates) or "false"
