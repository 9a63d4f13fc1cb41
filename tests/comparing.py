"""Helpers for comparing a job's output with its reference SQL query."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, source_dir: str) -> int:
    """Assert that the schema and rows, including duplicates, match. Return the row count."""
    with connect_duckdb(source_dir) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual = connection.view("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
        extra = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        assert not (missing or extra), (
            f"{len(missing)} missing, such as {missing[:2]}; "
            f"{len(extra)} surplus, such as {extra[:2]}"
        )
        return len(expected)
