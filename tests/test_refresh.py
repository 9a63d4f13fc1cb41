"""Tests that incremental refreshes match a full build, recover from failure and preserve other rows."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from careloom.extracts.mother_child import INFANTS, MOTHER_BABY_PAIRS
from careloom.extracts.patients import EXITS, PATIENTS
from careloom.extracts.visits import PHARMACY, VISITS
from careloom.functions.literals import sql
from careloom.refresh.cohorts import (
    read_cohort,
    rebuild_cohorts,
    remaining_runbook_cohorts,
)
from careloom.refresh.corrections import upsert_cohort, update_clinic_numbers
from careloom.refresh.covid_queue import enqueue_changed_patients
from careloom.refresh.incremental import refresh_extract
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from tests.clinic import (
    at,
    encounter,
    collect_sorted,
    create_df,
    identifier,
    make_observation,
    person,
    values,
    visit,
)

FIRST_RUN_SETTINGS = Settings(run_at=at("2023-04-10"))
SECOND_RUN_SETTINGS = Settings(run_at=at("2023-04-20"))


def stop(inputs):
    raise RuntimeError("stopped")


@pytest.fixture
def records(spark, clinic):
    return lambda **tables: Sources(spark, clinic(**tables))


def make_dispensing_visit(encounter_id, person_id, visit_date, **overrides):
    return visit(
        encounter_id, person_id, visit_date, **{"cur_arv_meds": "1", **overrides}
    )


def test_remaining_runbook_cohorts_have_expected_members(spark, clinic, warehouse):
    source_dir = clinic(
        hiv_summary=[visit(1, 1), visit(2, 2, "2022-01-01")],
        encounter=[
            encounter(11, 1, 243, "2020-01-01"),
            encounter(13, 3, 106, "2021-04-01", voided=1),
            encounter(14, 4, 1, "2021-03-31"),
            encounter(15, 5, 32, "2022-01-19", program_id=4),
            encounter(16, 6, 32, "2022-01-20", program_id=4),
        ],
        obs=[
            make_observation(n, n, 6011, encounter_id=10 + n, obs_group_id=9)
            for n in (1, 3, 4)
        ],
        patient_program=[{"patient_id": 6, "program_id": 29, "voided": 0}],
    )
    assert collect_sorted(
        remaining_runbook_cohorts(spark, source_dir, warehouse.folder.path)
    ) == [
        ("adverse_events", 1),
        ("adverse_events", 2),
        ("allergies", 3),
        ("art", 1),
        ("art", 2),
        ("gbv", 1),
        ("mnch_art", 5),
        ("mnch_patients", 6),
        ("status", 2),
    ]
    assert values(read_cohort(warehouse, "status"), "person_id") == [2]


def test_late_arriving_visit_is_loaded_after_failed_run(records, warehouse):
    existing_visits = [make_dispensing_visit(n, n, f"2023-0{n}-01") for n in (1, 2, 3)]
    late_visit = make_dispensing_visit(
        4, 1, "2021-01-01", date_created=at("2023-04-15")
    )
    refresh_extract(
        PHARMACY, records(hiv_summary=existing_visits), warehouse, FIRST_RUN_SETTINGS
    )
    sources = records(hiv_summary=[*existing_visits, late_visit])
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_extract(
            replace(PHARMACY, build=stop), sources, warehouse, SECOND_RUN_SETTINGS
        )

    refreshed_df = refresh_extract(PHARMACY, sources, warehouse, SECOND_RUN_SETTINGS)
    assert values(
        refreshed_df.where(f"DateCreated = {sql(FIRST_RUN_SETTINGS.stamp)}"), "VisitID"
    ) == [2]
    assert values(refreshed_df, "VisitID") == [1, 2, 3, 4]
    rerun_df = refresh_extract(PHARMACY, sources, warehouse, SECOND_RUN_SETTINGS)
    assert Counter(rerun_df.collect()) == Counter(refreshed_df.collect())


def test_status_is_recomputed_in_new_month_without_new_records(records, warehouse):
    sources = records(
        hiv_summary=[visit(1, 1, "2023-02-20"), visit(2, 2, "2023-03-15")]
    )
    march_df = refresh_extract(
        PATIENTS, sources, warehouse, Settings(as_of=date(2023, 3, 20))
    )
    april_df = refresh_extract(
        PATIENTS, sources, warehouse, Settings(as_of=date(2023, 4, 10))
    )
    assert values(march_df, "StatusAtCCC", by="PatientPK") == ["active", "active"]
    assert values(april_df, "StatusAtCCC", by="PatientPK") == ["defaulter", "active"]


def test_stale_rows_are_rebuilt_when_table_has_current_month_rows(
    spark, records, warehouse
):
    sources = records(
        hiv_summary=[visit(1, 1, "2023-02-20"), visit(2, 2, "2023-03-15")]
    )
    refresh_extract(PATIENTS, sources, warehouse, Settings(as_of=date(2023, 3, 20)))
    PATIENTS.publish(
        sources,
        warehouse,
        FIRST_RUN_SETTINGS,
        persons=create_df(spark, [(2,)], "person_id long"),
    )
    april_df = refresh_extract(PATIENTS, sources, warehouse, SECOND_RUN_SETTINGS)
    assert values(april_df, "StatusAtCCC", by="PatientPK") == ["defaulter", "active"]


def test_patient_lost_to_follow_up_is_added_to_exits_without_new_records(
    records, warehouse
):
    sources = records(
        hiv_summary=[visit(1, 1, "2022-12-20"), visit(2, 2, "2023-03-15")]
    )
    assert refresh_extract(
        EXITS, sources, warehouse, Settings(as_of=date(2023, 3, 20))
    ).isEmpty()
    assert values(
        refresh_extract(EXITS, sources, warehouse, FIRST_RUN_SETTINGS), "PatientPK"
    ) == [1]


def test_all_changes_are_enqueued_without_watermark(records, warehouse):
    sources = records(person=[person(1, date_changed=at("1990-01-01")), person(2)])
    assert values(
        enqueue_changed_patients(sources, warehouse), "person_id", "new_mark"
    ) == [(1, None)]


def test_cohort_upsert_reports_actions_and_is_idempotent(spark, records, warehouse):
    existing_visits = [
        make_dispensing_visit(1, 1, "2022-01-01"),
        make_dispensing_visit(2, 2, "2022-01-01"),
    ]
    PHARMACY.publish(
        records(hiv_summary=existing_visits), warehouse, FIRST_RUN_SETTINGS
    )
    sources = records(
        hiv_summary=[*existing_visits, make_dispensing_visit(3, 1, "2023-01-01")]
    )
    rebuild_cohorts(spark, sources.folder.path, warehouse.folder.path)
    cohort_df = read_cohort(warehouse, "pharmacy")

    merged_df = upsert_cohort(
        PHARMACY, sources, warehouse, SECOND_RUN_SETTINGS, cohort_df
    )
    assert values(merged_df, "Action", by="VisitID") == ["replaced", "kept", "inserted"]
    upsert_cohort(PHARMACY, sources, warehouse, SECOND_RUN_SETTINGS, cohort_df)
    stored_df = PHARMACY.table(warehouse).read()
    assert Counter(stored_df.collect()) == Counter(merged_df.drop("Action").collect())


def test_voided_clinic_number_is_overwritten_with_null(spark, records, warehouse):
    table = warehouse.table("visits", ["VisitID"])
    rows = [(1, 1, "11", "kept"), (2, 2, "stale", "kept")]
    table.publish(
        create_df(
            spark, rows, "VisitID long, PatientPK long, PatientID string, Note string"
        )
    )
    voided_identifier = identifier(1, 28, "1-1", voided=1, date_voided=at("2023-04-15"))
    sources = records(patient_identifier=[voided_identifier, identifier(2, 28, "2-2")])
    report_df = update_clinic_numbers(table, sources, at("2023-04-10"))
    assert values(report_df, "PreviousPatientID", "Updated") == [
        ("11", True),
        ("stale", False),
    ]
    assert values(table.read(), "PatientID", "Note") == [
        (None, "kept"),
        ("stale", "kept"),
    ]
