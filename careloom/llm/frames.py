"""DataFrame helpers that keep an operator's internal columns from colliding with the caller's."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.operators.sizing import is_small
from careloom.operators.skew import salted_join
from careloom.storage.scratch import materialize


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def alias_passthrough_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Rename the caller's columns to positional aliases and append the operator's ``inputs``."""
    return df.select("*", *inputs.values()).toDF(*_get_passthrough_aliases(df), *inputs)


def restore_passthrough_columns(
    aliased_df: DataFrame,
    original_df: DataFrame,
    result_cols: Sequence[str] = (),
    changes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select the passthrough columns under their original names, followed by ``result_cols``.

    ``changes`` maps passthrough column names to new values. Those columns keep their positions.
    """
    result_names = {name.lower() for name in result_cols}
    overrides = {name.lower(): value for name, value in (changes or {}).items()}
    passthrough_cols = [
        overrides.get(name.lower(), F.col(alias)).alias(name)
        for alias, name in zip(
            _get_passthrough_aliases(original_df), original_df.columns
        )
        if name.lower() not in result_names
    ]
    return aliased_df.select(*passthrough_cols, *result_cols)


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    Spark inlines an ordinary column's expression into every filter on it, but not a generator's.
    """
    return F.inline(F.array(struct_col))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of an expensive struct as columns, replacing any with the same names."""
    expanded_df = df.select("*", expand_struct(struct_col))
    field_names = expanded_df.columns[len(df.columns) :]
    return restore_passthrough_columns(
        expanded_df.toDF(*_get_passthrough_aliases(df), *field_names), df, field_names
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key: broadcast it if small, else salt hot keys."""
    lookup_df = materialize(lookup_df, "lookup")
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return salted_join(df, lookup_df, key, how=how, spread_by=hashable_cols)


def sample_by_hash(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct rows, using a hash of ``key``."""
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(1 << 53)) / (1 << 53)
    # Pre-filter so that each task does not contribute ``size`` rows of its own.
    candidates_df = df.where(hash_fraction < 2 * size / max(df.count(), 1))
    return candidates_df.distinct().orderBy(hash_fraction).limit(size)


def _get_passthrough_aliases(df: DataFrame) -> list[str]:
    return [f"_aside_{i}" for i in range(len(df.columns))]
