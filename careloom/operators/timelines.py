"""Skew-tolerant running values over each person's timeline.

Regular keys use a plain window. Rows with hot keys are range-partitioned into slices instead: a
window runs within each slice, each slice is aggregated to a one-row summary, a second window over
the summaries computes each slice's carry-over from the others, and the two results are merged.
Both paths produce the same values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.operators.reduce import earliest_non_null, latest_non_null
from careloom.operators.sizing import materialize_lookup
from careloom.operators.skew import HotKeys, find_hot_keys
from careloom.storage.scratch import materialize

_THROUGH_CURRENT_ROW = "OVER ({window} ROWS UNBOUNDED PRECEDING)"
_BEFORE_CURRENT_ROW = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class _Fold:
    """A window computation that can be evaluated per slice and then merged."""

    within: str
    summary: Callable[[str, Sequence[str]], Column]
    inherited: str
    merged: str = "coalesce({own}, {inherited})"


_LAST = _Fold(
    within="last({value}) IGNORE NULLS " + _THROUGH_CURRENT_ROW,
    summary=latest_non_null,
    inherited="last({value}) IGNORE NULLS " + _BEFORE_CURRENT_ROW,
)
_FIRST = _Fold(
    within="first({value}) IGNORE NULLS " + _THROUGH_CURRENT_ROW,
    summary=earliest_non_null,
    inherited="first({value}) IGNORE NULLS " + _BEFORE_CURRENT_ROW,
    merged="coalesce({inherited}, {own})",
)
_PREVIOUS = replace(_LAST, within=_LAST.inherited)
_NEXT = _Fold(
    within="lead({value}) IGNORE NULLS OVER ({window})",
    summary=earliest_non_null,
    inherited="lead({value}) IGNORE NULLS OVER ({window})",
)
_TOTAL = _Fold(
    within="sum({value}) " + _THROUGH_CURRENT_ROW,
    summary=lambda value, order: F.sum(value),
    inherited="sum({value}) " + _BEFORE_CURRENT_ROW,
    merged="{own} + coalesce({inherited}, 0)",
)


@dataclass(frozen=True)
class RunningColumn:
    """A column computed over a timeline, defined by its folds and a function that combines them."""

    folds: Sequence[tuple[_Fold, Column | str]]
    combine: Callable[..., Column] = F.coalesce


def forward_fill(value: Column | str) -> RunningColumn:
    """Return the last non-null value up to and including the current row."""
    return RunningColumn([(_LAST, value)])


def running_first(value: Column | str) -> RunningColumn:
    """Return the first non-null value up to and including the current row."""
    return RunningColumn([(_FIRST, value)])


def running_first_with_override(value: Column, override: object) -> RunningColumn:
    """Like ``running_first``, but return ``override`` from its first occurrence onward."""
    return RunningColumn([(_FIRST, F.when(value == override, value)), (_FIRST, value)])


def cumulative_flag(flag: Column) -> RunningColumn:
    """Return 1 from the first row where the flag is 1 onward, and the row's own flag until then."""
    return RunningColumn(
        [(_FIRST, F.when(flag == 1, 1))], lambda ever_set: F.coalesce(ever_set, flag)
    )


def previous_value(value: Column | str) -> RunningColumn:
    """Return the last non-null value before the current row."""
    return RunningColumn([(_PREVIOUS, value)])


def next_value(value: Column | str) -> RunningColumn:
    """Return the first non-null value after the current row."""
    return RunningColumn([(_NEXT, value)])


def running_count(condition: Column) -> RunningColumn:
    """Count the rows that meet the condition, up to and including the current row."""
    return RunningColumn([(_TOTAL, F.when(condition, 1).otherwise(0))])


@dataclass(frozen=True)
class Timelines:
    """Rows grouped into one timeline per key.

    Regular and hot timelines are kept separate until ``rows`` is called, so that chained steps
    shuffle the regular ones only once::

        Timelines.of(visits).running(VISIT_ORDER, stage=forward_fill("stage")).rows()
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 1
    sliced_by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hot_keys: HotKeys | None = None,
        key: str = "person_id",
        materialize_input: bool = False,
    ) -> "Timelines":
        """Group rows by ``key``. Hot keys are computed if not provided.

        With hot keys, ``df`` is read more than once; set ``materialize_input`` if it is expensive.
        """
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(key, df)
        df = materialize(df, "timelines") if materialize_input else df
        return cls(key, *hot_keys.split(df, key), hot_keys.pieces)

    def rows(self) -> DataFrame:
        """Return the rows of all timelines as a single DataFrame."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop("_slice"))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timelines":
        """Apply a transformation, which must not mix keys or reorder rows within a timeline."""
        hot_df = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot_df)

    def running(self, order: Sequence[str], /, **columns: RunningColumn) -> "Timelines":
        """Add or replace running columns. ``order`` should break any ties that affect results."""
        folds: dict[str, _Fold] = {}
        input_exprs, output_exprs = {}, {}
        for name, column in columns.items():
            temp_cols = [f"_{name}_{index}" for index in range(len(column.folds))]
            for temp_col, (fold, value) in zip(temp_cols, column.folds):
                folds[temp_col] = fold
                input_exprs[temp_col] = (
                    F.col(value) if isinstance(value, str) else value
                )
            output_exprs[name] = column.combine(*temp_cols)

        prepared = self._sliced(tuple(order)).transform(
            lambda df: df.withColumns(input_exprs)
        )
        folded = replace(
            prepared,
            ordinary=_fold_within_partitions(
                prepared.ordinary, [self.key], order, folds
            ),
            hot=(
                None
                if self.hot is None
                else _fold_across_slices(prepared.hot, self.key, order, folds)
            ),
        )
        return folded.transform(lambda df: df.withColumns(output_exprs).drop(*folds))

    def _sliced(self, order: tuple[str, ...]) -> "Timelines":
        """Assign a ``_slice`` ID to each hot row, unless they are already sliced in this order."""
        if self.hot is None or (
            order == self.sliced_by and "_slice" in self.hot.columns
        ):
            return self
        # Range boundaries are resampled on every evaluation, so materialize the slices before use.
        partitioned_df = self.hot.repartitionByRange(
            self.slices, self.key, *map(F.expr, order)
        )
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id()),
            "timeline-slices",
        )
        return replace(self, hot=sliced_df, sliced_by=order)


def _window_spec_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"


def _fold_within_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    folds: dict[str, _Fold],
) -> DataFrame:
    window = _window_spec_sql(partition_cols, order)
    window_exprs = {
        name: fold.within.format(value=name, window=window)
        for name, fold in folds.items()
    }
    return df.withColumns({name: F.expr(expr) for name, expr in window_exprs.items()})


def _fold_across_slices(
    sliced_df: DataFrame, key: str, order: Sequence[str], folds: dict[str, _Fold]
) -> DataFrame:
    slice_key = [key, "_slice"]
    cross_slice_window = _window_spec_sql([key], ["_slice"])
    carry_exprs, merge_exprs = {}, {}
    for temp_col, fold in folds.items():
        carry_col = f"{temp_col}_inherited"
        carry_exprs[carry_col] = F.expr(
            fold.inherited.format(value=temp_col, window=cross_slice_window)
        )
        merge_exprs[temp_col] = F.expr(
            fold.merged.format(own=temp_col, inherited=carry_col)
        )

    summaries_df = sliced_df.groupBy(*slice_key).agg(
        *(
            fold.summary(temp_col, order).alias(temp_col)
            for temp_col, fold in folds.items()
        )
    )
    carry_df = materialize_lookup(
        summaries_df.withColumns(carry_exprs).drop(*folds), "timeline-summaries"
    )
    partial_df = _fold_within_partitions(sliced_df, slice_key, order, folds).alias(
        "own"
    )
    join_condition = " AND ".join(f"own.{name} <=> other.{name}" for name in slice_key)
    joined_df = partial_df.join(carry_df.alias("other"), F.expr(join_condition)).select(
        "own.*", *carry_exprs
    )
    return joined_df.withColumns(merge_exprs).select(*sliced_df.columns)
