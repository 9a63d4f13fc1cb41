"""Range joins and as-of joins between two tables on ``person_id``.

Joining on the person with a time predicate would compare every pair of that person's rows. Instead,
both tables are unioned into a single timeline, which only requires a sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.operators.cohorts import union_all
from careloom.operators.skew import HotKeys
from careloom.operators.timelines import (
    Timelines,
    forward_fill,
    next_value,
    running_count,
)

# On equal timestamps, event and history rows sort before the probe rows that look them up.
_MERGED_ORDER = ("_at", "_is_probe")


def count_events_in_intervals(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    events_df: DataFrame,
    event_time_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the count of the person's ``events`` in each interval, and ``first_event_at``.

    ``key`` identifies a row in either table. Intervals exclude ``start_col`` and include ``end_col``.
    They may overlap, since each count is the difference of a running count at the two endpoints.
    """
    endpoints_df = intervals_df.selectExpr(
        "person_id",
        key,
        "true AS _is_probe",
        f"stack(2, {start_col}, struct(*), {end_col}, NULL) AS (_at, _interval)",
    )
    event_times_df = events_df.selectExpr(
        "person_id", key, f"{event_time_col} AS _at", "false AS _is_probe"
    )
    running_counts = Timelines.of(union_all(endpoints_df, event_times_df), hot).running(
        [*_MERGED_ORDER, key],
        _so_far=running_count(F.expr("NOT _is_probe")),
        _next_at=next_value(F.expr("if(_is_probe, NULL, _at)")),
    )
    return (
        running_counts.rows()
        .where("_is_probe")
        .groupBy("person_id", key)
        .agg(
            F.expr("any_value(_interval, true) AS _interval"),
            F.expr("max(_so_far) - min(_so_far) AS events"),
            F.expr("min(_next_at) AS _next_at"),
        )
        .selectExpr(
            "_interval.*", "events", "if(events > 0, _next_at, NULL) AS first_event_at"
        )
    )


def join_as_of(
    df: DataFrame,
    key: str,
    as_of: str,
    history_df: DataFrame,
    known_at: str,
    tiebreak: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a ``latest`` struct with the person's last history row known at or before ``as_of``.

    ``key`` identifies a row. ``as_of`` and ``known_at`` are SQL expressions, and ``tiebreak`` orders
    history rows with the same ``known_at``. ``latest`` is null when ``as_of`` is null.
    """
    probes_df = df.selectExpr("*", f"{as_of} AS _at", "true AS _is_probe")
    lookup_df = history_df.selectExpr(
        "person_id", f"{known_at} AS _at", "false AS _is_probe", "struct(*) AS latest"
    ).where("person_id IS NOT NULL AND _at IS NOT NULL")
    order_cols = [*_MERGED_ORDER, *(f"latest.{name}" for name in tiebreak), key]
    timelines = Timelines.of(union_all(probes_df, lookup_df), hot)
    filled_timelines = timelines.running(order_cols, latest=forward_fill("latest"))
    return filled_timelines.rows().where("_is_probe").select(*df.columns, "latest")
