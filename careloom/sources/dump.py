"""Read and write text dumps of source tables in the clinic database's export format.

Files are tab-separated and start with a header. Null is ``\\N``; backslashes, tabs, line breaks and
NULs in strings are backslash-escaped. Each row is therefore a single line, so Spark can split a
large file across tasks, which it cannot do with quoted multi-line CSV.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import PROGRAMME_START_DATE
from careloom.functions.literals import sql
from careloom.operators.shaping import layout
from careloom.settings import start_of_day
from careloom.sources.schemas import SCHEMAS
from careloom.storage.table import Table, publish_partitioned
from careloom.storage.warehouse import Warehouse

NULL = "\\N"
ZERO_DAY = "0000-00-00"
ZERO_TIME = f"{ZERO_DAY} 00:00:00"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
DIALECT = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

OBS_COLUMNS = layout(SCHEMAS["obs"])
OBS_REQUIRED = (
    "obs_id",
    "person_id",
    "concept_id",
    "obs_datetime",
    "voided",
    "date_created",
)
# Rules for quarantining observations that parsed successfully; the first match sets the reason.
OBS_QUARANTINE_RULES = {
    "implausible_date": f"obs_datetime < {sql(start_of_day(PROGRAMME_START_DATE))}",
    "future_date": "datediff(obs_datetime, date_created) > 0",
    "bad_flag": "voided NOT IN (0, 1)",
}


def write_dump(df: DataFrame, dump_dir: str, zero_dates: Collection[str] = ()) -> None:
    """Write a flat table as a dump, encoding nulls in the ``zero_dates`` columns as zero dates."""
    encoded_cols = {}
    for name, dtype in df.dtypes:
        text = (
            _escape(F.col(name))
            if dtype == "string"
            else F.expr(f"CAST(`{name}` AS STRING)")
        )
        encoded_cols[name] = F.coalesce(
            text, F.lit(ZERO_TIME if name in zero_dates else NULL)
        )
    df.withColumns(encoded_cols).write.options(**DIALECT, emptyValue="").csv(dump_dir)


def read_dump(spark: SparkSession, dump_dir: str, columns: dict[str, str]) -> DataFrame:
    """Read a dump with an explicit schema, converting zero dates to null.

    Malformed lines (wrong field count or a failed cast) are preserved in ``unreadable_line``.
    A file whose header does not match the schema fails the job that reads it.
    """
    raw_schema = ", ".join(f"`{name}` string" for name in (*columns, "ragged_line"))
    raw_df = spark.read.options(**DIALECT).csv(
        dump_dir,
        raw_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord="ragged_line",
    )
    typed_df = raw_df.withColumns(
        {f"{name}_typed": _parse_column(name, dtype) for name, dtype in columns.items()}
    )
    cast_failed = " OR ".join(
        f"{name}_typed IS NULL AND NOT ({_is_null_sql(name, dtype)})"
        for name, dtype in columns.items()
        if dtype != "string"
    )
    raw_line = f"array_join(array({', '.join(columns)}), '\\t', '')"
    return typed_df.selectExpr(
        *(f"{name}_typed AS {name}" for name in columns),
        f"coalesce(ragged_line, if({cast_failed}, {raw_line}, NULL)) AS unreadable_line",
    )


def load_obs_dump(
    spark: SparkSession, dump_dir: str, warehouse: Warehouse
) -> tuple[Table, Table]:
    """Load a full observation dump and return the typed table and the quarantine table.

    The dump is parsed once. Quarantined rows include a ``reason``. Both tables are replaced, so the
    load is idempotent. A header mismatch or duplicate id leaves both tables unchanged.
    """
    null_checks = (f"{name} IS NULL" for name in OBS_REQUIRED)
    rules = {
        "unreadable": " OR ".join(["unreadable_line IS NOT NULL", *null_checks]),
        **OBS_QUARANTINE_RULES,
    }
    reason = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    classified_df = (
        read_dump(spark, dump_dir, OBS_COLUMNS)
        .withColumn("reason", reason)
        .selectExpr("*", "if(reason IS NULL, 'valid', 'invalid') AS verdict")
    )
    obs_table = warehouse.table("obs", ["obs_id"])
    quarantine_table = warehouse.table("obs_quarantine")
    publish_partitioned(
        classified_df,
        "verdict",
        {"valid": obs_table, "invalid": quarantine_table},
        warehouse.folder,
        columns={"valid": list(OBS_COLUMNS)},
    )
    return obs_table, quarantine_table


def _is_null_sql(name: str, dtype: str) -> str:
    is_null_marker = f"{name} <=> {sql(NULL)}"
    is_temporal = dtype in ("timestamp_ntz", "date")
    return (
        f"{is_null_marker} OR left({name}, 10) <=> {sql(ZERO_DAY)}"
        if is_temporal
        else is_null_marker
    )


def _parse_column(name: str, dtype: str) -> Column:
    if dtype != "string":
        return F.expr(
            f"try_cast(if({_is_null_sql(name, dtype)}, NULL, {name}) AS {dtype})"
        )
    # The CSV reader returns null for an empty field, but in a dump it means an empty string.
    return _unescape(
        F.expr(f"if({_is_null_sql(name, dtype)}, NULL, coalesce({name}, ''))")
    )


def _escape(text: Column) -> Column:
    for character, escape in {"\\": "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first, so they cannot start another escape.
    placeholder = "\\/"
    replacements = {
        "\\\\": placeholder,
        **{escape: raw for raw, escape in ESCAPES.items()},
        placeholder: "\\",
    }
    for escape, replacement in replacements.items():
        text = F.replace(text, F.lit(escape), F.lit(replacement))
    return text
