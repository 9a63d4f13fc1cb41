"""Schema and reshaping helpers for producing the output that consumers expect."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.literals import sql_list


def names(column_list: str) -> tuple[str, ...]:
    """Split a comma-separated string into column names."""
    return tuple(re.split(r",\s+", column_list.strip()))


class Layout(dict[str, str]):
    """A mapping of column names to types. Columns in ``placeholders`` may be left unpopulated."""

    placeholders: frozenset[str] = frozenset()


def layout(schema_str: str) -> Layout:
    """Parse a schema string such as ``PatientPK bigint, Village string?``.

    A question mark after the type marks the column as a placeholder.
    """
    declared_types = dict(column.split() for column in names(schema_str))
    schema = Layout((name, dtype.rstrip("?")) for name, dtype in declared_types.items())
    schema.placeholders = frozenset(
        name for name, dtype in declared_types.items() if dtype.endswith("?")
    )
    return schema


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], placeholders: Collection[str] = ()
) -> DataFrame:
    """Select exactly the schema's columns, using its order, casing and types.

    Names are matched case-insensitively. A missing placeholder is filled with nulls. Any other
    missing column raises an error, so that a misspelled column is not published empty.
    """
    input_cols = {name.lower(): f"`{name}`" for name in df.columns}
    known_cols = input_cols.keys() | {name.lower() for name in placeholders}
    if missing_cols := [name for name in schema if name.lower() not in known_cols]:
        raise ValueError(f"No values were computed for {', '.join(missing_cols)}")
    return df.selectExpr(
        *(
            f"CAST({input_cols.get(name.lower(), 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(1).limit(0), schema, placeholders=schema)


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per metric, casting to string so counts are not widened to decimals."""
    string_df = df.withColumns(
        {metric: F.expr(f"CAST({metric} AS STRING)") for metric in metrics}
    )
    return string_df.unpivot(list(id_cols), list(metrics), name_col, value_col)


def cross_join_months(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Repeat each row for every ``end_date`` in the snapshot, so that empty months can be reported.

    The number of distinct months stays small regardless of the snapshot's size.
    """
    months = snapshot.agg(F.collect_set("end_date")).scalar()
    with_months_df = df.withColumn("end_date", months)
    return with_months_df.withColumn("end_date", F.explode_outer("end_date")).where(
        "end_date IS NOT NULL"
    )


def create_constant_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of literals to join counts onto, so a report has no missing rows."""
    return spark.sql(f"VALUES {', '.join(map(sql_list, rows))}").toDF(*names(columns))
