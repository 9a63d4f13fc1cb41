"""Helpers for building small source tables. All persons and records in the tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.sources.schemas import SCHEMAS

at = datetime.fromisoformat

# Locations 1 and 2 share a site, 3 is a site in another export batch, and 4 has no site.
SITES = [
    {"location_id": 1, "mfl_code": 100, "facility": "Hill", "export_batch": 4},
    {"location_id": 2, "mfl_code": 100, "facility": "Hill", "export_batch": 4},
    {"location_id": 3, "mfl_code": 300, "facility": "Lake", "export_batch": 1},
    {"location_id": 4},
]


@cache
def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def create_df(spark: SparkSession, rows: Sequence[Sequence], columns: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = arrow_schema(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), columns)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file with the source table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables to a directory and return its path."""
    tables = {"site_location": SITES, **tables}
    for table_name in SCHEMAS:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` sorted by them or by ``by``, as tuples or as scalars for one column."""
    rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_sorted(df: DataFrame) -> list:
    """Collect all rows, sorted by all columns."""
    return values(df, *df.columns)


def visit(
    encounter_id: int, person_id: int, time: str = "2023-04-01", **overrides
) -> dict:
    """Build a current clinical summary row at location 1, created at the encounter time."""
    return {
        "encounter_id": encounter_id,
        "person_id": person_id,
        "encounter_datetime": at(time),
        "encounter_type": 2,
        "location_id": 1,
        "last_non_transit_location_id": 1,
        "is_clinical_encounter": 1,
        "date_created": at(time),
        **overrides,
    }


def make_outreach(encounter_id: int, person_id: int, time: str, **overrides) -> dict:
    """Build a summary row for a patient outreach attempt."""
    return visit(
        encounter_id,
        person_id,
        time,
        encounter_type=21,
        is_clinical_encounter=0,
        **overrides,
    )


def encounter(
    encounter_id: int, person_id: int, type_id: int, time: str, **overrides
) -> dict:
    """Build a non-voided raw encounter row."""
    defaults = {
        "patient_id": person_id,
        "encounter_type": type_id,
        "voided": 0,
        "is_clinical": 1,
    }
    return visit(encounter_id, person_id, time, **{**defaults, **overrides})


def form(
    encounter_id: int,
    person_id: int,
    type_id: int,
    time: str,
    *entries: str,
    **overrides,
) -> dict:
    """Build a form row whose ``obs`` column packs entries such as ``5088=36.6``."""
    packed_obs = " ## ".join(f"!!{entry}!!" for entry in entries)
    defaults = {
        "encounter_type": type_id,
        "obs": packed_obs,
        "max_date_created": at(time),
    }
    return visit(encounter_id, person_id, time, **{**defaults, **overrides})


def make_observation(
    obs_id: int, person_id: int, concept: int, time: str = "2023-04-01", **overrides
) -> dict:
    """Build a non-voided raw observation row."""
    return {
        "obs_id": obs_id,
        "person_id": person_id,
        "concept_id": concept,
        "obs_datetime": at(time),
        "location_id": 1,
        "voided": 0,
        "date_created": at(time),
        **overrides,
    }


def make_lab_result(person_id: int, time: str, entry: str) -> dict:
    """Build a lab result row with a single packed entry."""
    return {"person_id": person_id, "test_datetime": at(time), "obs": f"!!{entry}!!"}


def identifier(
    person_id: int, type_id: int, value: str, time: str = "2021-01-01", **overrides
) -> dict:
    """Build a non-voided patient identifier row."""
    return {
        "patient_id": person_id,
        "identifier_type": type_id,
        "identifier": value,
        "voided": 0,
        "date_created": at(time),
        **overrides,
    }


def person(person_id: int, **overrides) -> dict:
    """Build a non-voided person row."""
    return {
        "person_id": person_id,
        "voided": 0,
        "date_created": at("2021-01-01"),
        **overrides,
    }
