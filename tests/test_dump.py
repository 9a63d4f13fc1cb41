"""Tests for lossless text dump round trips and quarantining of invalid lines."""

import pytest

from careloom.sources.catalog import Sources
from careloom.sources.dump import OBS_COLUMNS, load_obs_dump, write_dump
from tests.clinic import at, make_observation, values

# Synthetic edge-case strings chosen to stress escaping and parsing.
TEXTS = [
    None,
    "",
    " ",
    "\\N",
    "\\",
    "\\/",
    "\\\\n\\\n",
    "tab\there",
    "\r\n\r",
    '"',
    '""',
    'say "hi", then',
    "\0",
    "\ufeff#",
    "\x1a\x85\u2028 🙂 ",
    "0000-00-00 00:00:00",
    "\t".join(OBS_COLUMNS),
    "long " * 100_000,
]
NUMBERS = [None, 0.1, -0.0, 1e-320, 2e23, float("inf")]


def line(**overrides) -> str:
    timestamp = "2023-04-01 00:00:00"
    defaults = {
        "person_id": 1,
        "concept_id": 1,
        "obs_datetime": timestamp,
        "voided": 0,
        "date_created": timestamp,
    }
    return "\t".join(
        str({**defaults, **overrides}.get(name, "\\N")) for name in OBS_COLUMNS
    )


def write_raw_dump(dump_dir, *lines, header=OBS_COLUMNS) -> str:
    dump_dir.mkdir()
    (dump_dir / "obs.txt").write_text("\n".join(["\t".join(header), *lines]) + "\n")
    return str(dump_dir)


def test_round_trip_is_lossless_and_load_is_idempotent(
    spark, clinic, warehouse, tmp_path
):
    rows = [
        make_observation(
            obs_id,
            1,
            1,
            "2022-09-11 00:00:00.000001",
            value_text=text,
            value_numeric=NUMBERS[obs_id % len(NUMBERS)],
            value_datetime=at("0999-01-01 00:00:00.5") if text else None,
        )
        for obs_id, text in enumerate(TEXTS)
    ]
    obs_df = Sources(spark, clinic(obs=rows))["obs"]
    dump_dir = str(tmp_path / "dump")
    write_dump(obs_df, dump_dir, zero_dates=["value_datetime", "date_voided"])
    load_obs_dump(spark, dump_dir, warehouse)
    obs_table, quarantine_table = load_obs_dump(spark, dump_dir, warehouse)
    assert (
        obs_table.read().orderBy("obs_id").collect()
        == obs_df.orderBy("obs_id").collect()
    )
    assert quarantine_table.read().isEmpty()


def test_quarantines_invalid_lines_with_first_failure_reason(
    spark, warehouse, tmp_path
):
    lines = [
        line(obs_id=1, obs_datetime="2023-04-01 23:59:59", value_datetime="0000-00-00"),
        line(obs_id=2, obs_datetime="1996-12-31 23:59:59", voided=7),
        line(obs_id=3, obs_datetime="2023-04-02 00:00:00"),
        line(obs_id=4, voided=7),
        line(obs_id=5, value_numeric="high"),
        line(obs_id=6, obs_datetime="0000-00-00 00:00:00"),
        "7\tcut off",
        line(obs_id=8) + "\tone too many",
    ]
    obs_table, quarantine_table = load_obs_dump(
        spark, write_raw_dump(tmp_path / "dump", *lines), warehouse
    )
    assert values(obs_table.read(), "obs_id", "value_datetime") == [(1, None)]
    assert values(quarantine_table.read(), "obs_id", "reason", "unreadable_line") == [
        (2, "implausible_date", None),
        (3, "future_date", None),
        (4, "bad_flag", None),
        (5, "unreadable", lines[4]),
        (6, "unreadable", None),
        (7, "unreadable", lines[6]),
        (8, "unreadable", lines[7]),
    ]


def test_load_fails_on_header_mismatch(spark, warehouse, tmp_path):
    swapped_header = ["person_id", "obs_id", *list(OBS_COLUMNS)[2:]]
    with pytest.raises(Exception, match="header"):
        load_obs_dump(
            spark,
            write_raw_dump(tmp_path / "dump", line(obs_id=1), header=swapped_header),
            warehouse,
        )
    assert not warehouse.table("obs").exists()
