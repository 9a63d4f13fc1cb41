"""Table-level and row-level change detection between two snapshots of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.operators.cohorts import union_all


def compute_content_digests(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Compute an order-independent digest of each table's rows, reading all tables in one job."""
    if not tables:
        return {}
    digest = F.expr(
        "string(zeroifnull(sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)))))"
    )
    digest_dfs = (
        df.select(F.lit(name), digest).toDF("name", "sum")
        for name, df in tables.items()
    )
    return dict(union_all(*digest_dfs).collect())


def compare_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key with its ``Action``: ``inserted``, ``updated`` or ``deleted``.

    A row is updated if any of ``compare_cols`` differs under null-safe equality. ``Action`` is null
    for unchanged rows.
    """

    def pack_row(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key_cols, F.struct(*new_df.columns).alias(name))

    is_unchanged = " AND ".join(
        f"old.`{name}` <=> new.`{name}`" for name in compare_cols
    )
    action = f"""
        CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            WHEN NOT ({is_unchanged}) THEN 'updated'
        END
    """
    joined_df = pack_row(old_df, "old").join(
        pack_row(new_df, "new"), list(key_cols), "full"
    )
    latest_df = joined_df.selectExpr(
        "coalesce(new, old) AS latest", f"{action} AS Action"
    )
    return latest_df.select("latest.*", "Action")
