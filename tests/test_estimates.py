"""Tests for approximate jobs: sketches against exact results, and the model on held-out data."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from careloom.analytics.appointment_risk import appointments, missed_appointment_model
from careloom.analytics.estimates import (
    QUANTILES,
    approx_lab_percentiles,
    approx_patients_seen,
)
from careloom.codebooks import LAB_TESTS
from careloom.sources.catalog import Sources
from tests.clinic import at, make_observation, values, visit
from tests.comparing import connect_duckdb


@pytest.fixture
def large_sample_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(source_dir, query):
    with connect_duckdb(source_dir) as connection:
        return connection.sql(query).fetchall()


def fetch_non_voided_site_rows(source_dir, table, columns):
    site_join = (
        f"{table} JOIN site_location USING (location_id) WHERE mfl_code IS NOT NULL"
    )
    return fetch_rows(
        source_dir, f"SELECT mfl_code::TEXT, {columns} FROM {site_join} AND voided = 0"
    )


def test_approx_distinct_patients_are_within_five_percent(spark, source_dir):
    patients_by_group = defaultdict(list)
    encounters = fetch_non_voided_site_rows(
        source_dir, "encounter", "encounter_datetime, patient_id"
    )
    for site, time, patient_id in encounters:
        for period in (f"{time:%Y-%m}", f"{time:%Y}", "all"):
            patients_by_group[site, period].append(patient_id)
            patients_by_group["all", period].append(patient_id)
    rows = approx_patients_seen(spark, source_dir).collect()
    assert sorted((row.site, row.period) for row in rows) == sorted(patients_by_group)
    for site, period, encounters, estimate in rows:
        exact = len(set(patients_by_group[site, period]))
        assert encounters == len(patients_by_group[site, period])
        assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_quantile_rank_error_is_within_one_percent(spark, source_dir):
    results_by_group = defaultdict(list)
    for site, concept_id, value in fetch_non_voided_site_rows(
        source_dir, "obs", "concept_id, value_numeric"
    ):
        if concept_id in LAB_TESTS and value is not None:
            results_by_group[site, LAB_TESTS[concept_id]].append(value)
            results_by_group["all", LAB_TESTS[concept_id]].append(value)
    rows = approx_lab_percentiles(spark, source_dir).collect()
    assert sorted((row.site, row.TestName) for row in rows) == sorted(results_by_group)
    for row in rows:
        results = np.array(results_by_group[row.site, row.TestName])
        assert row.results == len(results)
        for name, quantile in QUANTILES.items():
            assert row[name] in results
            assert (results < row[name]).mean() <= quantile + 0.01
            assert (results <= row[name]).mean() >= quantile - 0.01


def test_quantiles_ignore_null_and_non_finite_results(spark, clinic):
    numbers = [0.0, math.inf, -math.inf, math.nan, None]
    obs = [
        make_observation(n, 1, 856, value_numeric=number)
        for n, number in enumerate(numbers)
    ]
    result = approx_lab_percentiles(spark, clinic(obs=obs))
    assert values(result, "site", "results", "p95") == [
        ("100", 1, 0.0),
        ("all", 1, 0.0),
    ]


def test_missed_appointment_labels_match_brute_force(spark, awkward_dir):
    visits = fetch_rows(
        awkward_dir,
        "SELECT DISTINCT encounter_id, person_id, encounter_datetime, rtc_date"
        " FROM hiv_summary WHERE is_clinical_encounter = 1",
    )
    expected = []
    for encounter_id, person_id, visited_at, due_at in visits:
        if due_at and at("2022-10-01") <= visited_at < due_at < at("2023-04-01"):
            return_times = [
                time
                for _, other_id, time, _ in visits
                if other_id == person_id and time > visited_at
            ]
            attended = any(
                (time - due_at).total_seconds() <= 28 * 86400 for time in return_times
            )
            expected.append((encounter_id, int(not attended)))
    scored_df = missed_appointment_model(spark, awkward_dir)
    assert values(scored_df, "encounter_id", "missed") == sorted(expected)
    assert all(0 < risk < 1 for risk in values(scored_df, "risk"))


def test_features_do_not_leak_future_data(spark, awkward_dir):
    sources = Sources(spark, awkward_dir)
    before_cutoff = "encounter_datetime < '2022-10-01'"
    past_sources = sources.replacing(
        hiv_summary=sources["hiv_summary"].where(before_cutoff)
    )
    assert values(appointments(past_sources), "encounter_id", "features") == values(
        appointments(sources).where(before_cutoff), "encounter_id", "features"
    )


def test_model_is_accurate_on_held_out_appointments(spark, large_sample_dir, warehouse):
    scored_df = missed_appointment_model(spark, large_sample_dir, warehouse.folder.path)
    missed, risk = np.array(values(scored_df, "missed", "risk")).T
    margins = np.subtract.outer(risk[missed == 1], risk[missed == 0])
    auc = (margins > 0).mean() + (margins == 0).mean() / 2
    assert auc >= 0.6
    assert abs(risk.mean() - missed.mean()) < 0.03
    report = warehouse.table("appointment_model").read().first()
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)


def test_model_returns_default_risk_without_training_data(spark, clinic):
    source_dir = clinic(
        hiv_summary=[visit(1, 1, "2023-01-01", rtc_date=at("2023-02-01"))]
    )
    assert values(missed_appointment_model(spark, source_dir), "missed", "risk") == [
        (1, 0.5)
    ]
