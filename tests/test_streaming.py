"""Tests that streaming output matches batch output despite reordering, restarts and replays."""

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from careloom.extracts.mother_child import INFANTS
from careloom.extracts.visits import VISITS
from careloom.operators.skew import HotKeys
from careloom.records.care_status import patient_care_status
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.table import Table
from careloom.streaming import aggregates
from careloom.streaming.extracts import start_extract_refresh_stream
from careloom.streaming.runner import read_table_stream
from tests.awkward import generate_edge_case_tables
from tests.clinic import (
    at,
    encounter,
    form,
    make_observation,
    person,
    values,
    visit,
    write_table,
)
from tests.comparing import assert_matches_sql


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per batch and streams all files written so far."""

    def write_batches(table_name, *batches):
        input_dir = tmp_path / "inbox" / table_name
        for rows in batches:
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                table_name,
                rows,
            )
        return read_table_stream(spark, table_name, str(input_dir), files_per_batch=1)

    return write_batches


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a helper that crashes a query and then restarts it.

    The crash occurs after a micro-batch is written but before Spark commits it to the checkpoint.
    """

    def inject_crash(write):
        def wrapper(table, *args):
            result = write(table, *args)
            if (table.folder / "stream_progress").exists():
                raise RuntimeError("crash")
            return result

        return wrapper

    def crash_and_restart(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Table, "upsert", inject_crash(Table.upsert))
            patch.setattr(Table, "replace", inject_crash(Table.replace))
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def shuffle_and_split(table_name):
    rows = generate_edge_case_tables(seed=1)[table_name]
    Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


def test_obs_groups_match_batch(
    awkward_dir, statements, warehouse, deliver, run_with_a_crash
):
    obs_stream = deliver("obs", *shuffle_and_split("obs"))
    run_with_a_crash(lambda: aggregates.start_obs_group_stream(obs_stream, warehouse))
    actual_df = aggregates.get_obs_group_table(warehouse).read()
    assert_matches_sql(
        actual_df, statements.statement("pack_observations"), awkward_dir
    )


def test_skewed_obs_group_is_packed_in_chunks(
    warehouse, deliver, as_if_large, monkeypatch
):
    original_split, split_keys = HotKeys.split, []

    def spy_split(hot_keys, rows, key):
        split_keys.extend(row[0] for row in hot_keys.keys.collect())
        return original_split(hot_keys, rows, key)

    monkeypatch.setattr(HotKeys, "split", spy_split)
    members = [
        make_observation(n, 1, n, obs_group_id=500, value_coded=7) for n in range(1, 13)
    ]
    obs_stream = deliver("obs", members[::2], members[1::2])
    aggregates.start_obs_group_stream(obs_stream, warehouse).awaitTermination()
    expected = " ## ".join(f"!!{concept_id}=7!!" for concept_id in range(1, 13))
    actual_df = aggregates.get_obs_group_table(warehouse).read()
    assert values(actual_df, "members", "obs") == [(12, expected)]
    assert split_keys == [500]


def test_new_month_recomputes_status_for_all_patients(
    spark, clinic, warehouse, deliver
):
    sites = Sources(spark, clinic())["site_location"]
    for person_id, month in [(1, 4), (2, 12)]:
        summary = deliver("hiv_summary", [visit(person_id, person_id)])
        settings = Settings(as_of=date(2023, month, 1))
        aggregates.start_care_status_stream(
            summary, sites, warehouse, settings
        ).awaitTermination()
    assert (
        values(aggregates.get_care_status_table(warehouse).read(), "StatusAtCCC")
        == ["ltfu"] * 2
    )


def test_care_status_matches_batch(
    spark, awkward_dir, warehouse, deliver, run_with_a_crash
):
    batches = shuffle_and_split("hiv_summary")
    summary = deliver("hiv_summary", *batches)
    sites = Sources(spark, awkward_dir)["site_location"]
    run_with_a_crash(
        lambda: aggregates.start_care_status_stream(summary, sites, warehouse)
    )
    actual_df = aggregates.get_care_status_table(warehouse).read()
    expected_df = patient_care_status(
        spark, awkward_dir, Settings(trust_visit_pointer=False)
    )
    assert Counter(actual_df.drop("FirstVisit").collect()) == Counter(
        expected_df.collect()
    )
    clinical_rows = [
        row for batch in batches for row in batch if row["is_clinical_encounter"] == 1
    ]
    for person_id, first_visit in values(actual_df, "PatientPK", "FirstVisit"):
        visit_times = [
            row["encounter_datetime"]
            for row in clinical_rows
            if row["person_id"] == person_id
        ]
        assert first_visit == min(visit_times)


def test_changes_are_counted_exactly_once(
    spark, clinic, warehouse, deliver, run_with_a_crash
):
    noon = at("2023-04-05 12:00")
    test_patient_attribute = {
        "person_attribute_type_id": 28,
        "value": "True",
        "voided": 0,
    }
    sources = Sources(
        spark, clinic(person=[person(2, attributes=[test_patient_attribute])])
    )
    updated_encounters = [
        encounter(n, n, 208, "2021-01-01", date_changed=noon) for n in (1, 2)
    ]
    streams = {
        "encounter": deliver("encounter", updated_encounters),
        "flat_obs": deliver(
            "flat_obs",
            [form(type_id, 1, type_id, "2023-04-06") for type_id in (208, 2)],
        ),
        "person": deliver("person", []),
    }

    def start_query():
        return aggregates.start_covid_changes_stream(streams, sources, warehouse)

    run_with_a_crash(start_query)
    deliver(
        "person",
        [person(1, date_changed=at("2023-04-05"), date_voided=at("2023-04-05"))],
    )
    start_query().awaitTermination()
    actual_df = aggregates.get_daily_queue_table(warehouse).read()
    assert values(
        actual_df, "person_id", "changes", "last_change_at", by="change_date"
    ) == [
        (1, 3, noon),
        (1, 1, at("2023-04-06")),
    ]


def test_change_event_refreshes_only_that_person_from_current_sources(
    clinic, warehouse, deliver
):
    source_dir = clinic(infant_summary=[visit(1, 1), visit(2, 2)])
    start_extract_refresh_stream(
        deliver("person", []), INFANTS, source_dir, warehouse
    ).awaitTermination()
    updated_rows = [
        visit(person_id, person_id, hiv_dna_pcr_1=664) for person_id in (1, 2)
    ]
    write_table(
        Path(source_dir) / "infant_summary.parquet", "infant_summary", updated_rows
    )
    change_stream = deliver("person", [person(1)])
    start_extract_refresh_stream(
        change_stream, INFANTS, source_dir, warehouse
    ).awaitTermination()
    actual_df = INFANTS.table(warehouse).read()
    assert values(actual_df, "PatientPK", "1stDNAPCR") == [(1, "664"), (2, None)]
