"""Deduplication and aggregation to one row per key.

These use aggregates rather than ranking windows, so partial aggregation reduces each key's rows
before the shuffle, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIT_ORDER = ("encounter_datetime", "encounter_id")


def latest_non_null(value: str, order: Sequence[str] = VISIT_ORDER) -> Column:
    """Aggregate a column to its latest non-null value."""
    return F.max_by(value, F.when(F.isnotnull(value), F.struct(*order)))


def earliest_non_null(value: str, order: Sequence[str] = VISIT_ORDER) -> Column:
    """Aggregate a column to its earliest non-null value."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(*order)))


def latest_row(columns: Sequence[str], order: Sequence[str] = VISIT_ORDER) -> Column:
    """Aggregate to the latest row, as a struct of ``order`` and ``columns`` (the tiebreakers)."""
    return F.max(F.struct(*dict.fromkeys([*order, *columns])))


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, with all its columns."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(latest_row(value_cols, order).alias("latest"))
    return latest_df.selectExpr(
        *(
            f"`{name}`" if name in key_cols else f"latest.`{name}`"
            for name in df.columns
        )
    )


def select_visit_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the person ID, encounter time, encounter ID and given columns from a summary."""
    return summary.select(*dict.fromkeys(["person_id", *VISIT_ORDER, *columns]))


def get_latest_visit(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest summary row for each person."""
    return deduplicate_by_key(
        select_visit_columns(summary, columns), ["person_id"], VISIT_ORDER
    )


def get_latest_clinical_visit(
    summary: DataFrame, columns: Sequence[str], trust_pointer: bool = True
) -> DataFrame:
    """Return the current clinical summary row for each person.

    Upstream marks it with a null pointer to the next clinical visit, but may mark several rows
    (the latest is used) or none. If ``trust_pointer`` is false, the latest clinical row is used.
    """
    candidates = summary.where("is_clinical_encounter = 1")
    if trust_pointer:
        candidates = candidates.where("next_clinical_datetime_hiv IS NULL")
    return get_latest_visit(candidates, columns)


def deduplicate_visits(summary: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one summary row per encounter. Upstream duplicates are always exact copies."""
    return select_visit_columns(summary, columns).distinct()
