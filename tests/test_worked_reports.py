"""Boundary tests for caseload, quality and snapshot reports, with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from careloom.quality import reconciliation, reporting
from careloom.quality.summary_faults import source_quality_report
from careloom.quality.visit_pointers import visit_pointer_faults
from careloom.reports import caseload, snapshots
from tests.clinic import (
    at,
    encounter,
    collect_sorted,
    form,
    make_lab_result,
    make_observation,
    make_outreach,
    person,
    values,
    visit,
)

TEST_PATIENT_ATTRIBUTES = [
    {"person_attribute_type_id": 28, "value": "TRUE", "voided": 0}
]


def test_tracing_worklist_includes_only_living_patients_not_transferred_out(
    spark, clinic
):
    overdue = [
        visit(n, n, "2023-02-01", rtc_date=at("2023-03-01")) for n in range(1, 10)
    ]
    overdue.append(visit(10, 10, "2023-02-01", rtc_date=at("2023-04-29 00:01")))
    outreach_rows = [
        make_outreach(22, 2, "2023-02-10", death_date=at("2023-02-05")),
        make_outreach(23, 3, "2023-01-10", patient_care_status=159),
        make_outreach(24, 4, "2023-02-10", transfer_out_date=at("2023-02-05")),
        make_outreach(25, 5, "2023-01-10", transfer_out_date=at("2023-01-05")),
        make_outreach(28, 8, "2023-03-01"),
        make_outreach(29, 9, "2023-03-01 00:01"),
    ]
    persons = [person(6, voided=1), person(7, attributes=TEST_PATIENT_ATTRIBUTES)]
    source_dir = clinic(hiv_summary=overdue + outreach_rows, person=persons)
    result = caseload.tracing_worklist(spark, source_dir)
    assert values(result, "PatientPK", "DaysLate", "LastOutreach") == [
        (1, 60, None),
        (5, 60, at("2023-01-10")),
        (8, 60, at("2023-03-01")),
    ]


def test_age_band_changes_on_birthday(spark, clinic):
    birthdates = [
        "2022-05-01",
        "2022-04-30",
        "2018-05-01",
        "2018-04-30",
        "1958-04-30",
        "2024-01-01",
    ]
    persons = [
        person(n, gender=" f", birthdate=at(day).date())
        for n, day in enumerate(birthdates)
    ]
    visits = [visit(person_id, person_id) for person_id in range(7)] + [
        visit(9, 9, "2022-01-01")
    ]
    result = caseload.active_patients_by_age(
        spark, clinic(hiv_summary=visits, person=persons)
    )
    assert values(result, "sex", "age_band", "patients") == [
        ("F", "1-4", 2),
        ("F", "5-9", 1),
        ("F", "65+", 1),
        ("F", "<1", 1),
        ("F", "unknown", 1),
        ("unknown", "unknown", 1),
    ]


def test_viral_load_is_due_after_six_months_and_valid_for_twelve(spark, clinic):
    art_starts = ["2022-10-31"] * 3 + ["2022-11-01"]
    visits = [
        visit(n, n, arv_first_regimen_start_date=at(day))
        for n, day in enumerate(art_starts)
    ]
    labs = [
        make_lab_result(0, "2022-05-01", "856=999"),
        make_lab_result(1, "2022-06-01", "856=0"),
        make_lab_result(1, "2023-04-30 09:00", "856=1000"),
        make_lab_result(2, "2022-04-30 09:00", "856=0"),
        make_lab_result(3, "2023-01-01", "856=0"),
    ]
    result = caseload.viral_load_coverage(
        spark, clinic(hiv_summary=visits, flat_lab_obs=labs)
    )
    assert collect_sorted(result) == [(100, 3, 2, 1, Decimal("66.6667"), Decimal(50))]


@pytest.fixture
def badly_packed(clinic) -> str:
    """Return a source directory in which flat_obs is inconsistent with obs.

    Encounter 1 has a stale value, 2 is correct, 3 has different answers, 4 is missing from
    flat_obs and 5 is voided.
    """
    day = "2023-04-01"
    return clinic(
        encounter=[encounter(n, 7, 2, day, voided=int(n >= 5)) for n in range(1, 7)],
        obs=[
            make_observation(n, 7, 5088, encounter_id=n, value_numeric=35.9)
            for n in range(1, 5)
        ],
        flat_obs=[
            form(1, 7, 2, day, "5088=36.9"),
            form(2, 7, 2, day, "5088=35.9"),
            form(3, 7, 2, day, "12=1", "12=2"),
            form(5, 7, 2, day),
        ],
    )


def test_reconciliation_compares_answer_counts(spark, badly_packed):
    assert collect_sorted(
        reconciliation.packed_obs_reconciliation(spark, badly_packed)
    ) == [
        (3, 7, "answers_differ", 1, 2),
        (4, 7, "not_packed", 1, 0),
        (5, 7, "not_live", 0, 0),
    ]


def test_repack_rebuilds_stale_and_missing_rows(spark, badly_packed):
    result = reconciliation.repack_encounters(spark, badly_packed)
    assert values(result, "encounter_id", "obs") == [
        (n, "!!5088=35.9!!") for n in (1, 3, 4)
    ]


def test_repack_skips_correct_row_with_delimiter_in_text(spark, clinic):
    source_dir = clinic(
        encounter=[encounter(1, 7, 2, "2023-04-01")],
        obs=[make_observation(1, 7, 7222, encounter_id=1, value_text="urgent!! call")],
        flat_obs=[form(1, 7, 2, "2023-04-01", "7222=urgent!! call")],
    )
    assert reconciliation.repack_encounters(spark, source_dir).isEmpty()


def test_detects_each_visit_pointer_fault_type(spark, clinic):
    pointers = [at("2023-02-01"), None, at("2023-04-02"), at("2023-05-01")]
    visits = [
        visit(n, 1, f"2023-0{n}-01", next_clinical_datetime_hiv=pointer)
        for n, pointer in enumerate(pointers, 1)
    ]
    source_dir = clinic(
        hiv_summary=[*visits, visits[1], make_outreach(9, 1, "2023-01-15")]
    )
    faults_df = visit_pointer_faults(spark, source_dir)
    assert values(faults_df, "encounter_id", "actual_next", "fault") == [
        (2, at("2023-03-01"), "not_set"),
        (3, at("2023-04-01"), "wrong_time"),
        (4, None, "dangling"),
    ]


def test_data_entry_delays_use_calendar_days(spark, clinic):
    entry_dates = ["02-28", "03-01 23:59", "03-02", "03-08", "03-09", "03-29", "03-30"]
    encounters = [
        encounter(n, 1, 2, "2023-03-01 12:00", date_created=at(f"2023-{entry_date}"))
        for n, entry_date in enumerate(entry_dates)
    ]
    encounters.append(encounter(9, 1, 2, "2023-03-01", voided=1))
    assert collect_sorted(
        reporting.data_entry_delays(spark, clinic(encounter=encounters))
    ) == [
        (100, date(2023, 2, 28), 1, 1, 0, 0, 0, 0),
        (100, date(2023, 3, 31), 6, 0, 1, 2, 2, 1),
    ]


def test_active_count_reconciliation_reports_site_mismatch_at_both_sites(spark, clinic):
    active = {"end_date": date(2023, 4, 30), "on_art_this_month": 1, "status": "Active"}
    snapshot = [{**active, "person_id": n, "location_id": n} for n in (1, 3)]
    source_dir = clinic(
        hiv_summary=[visit(n, n) for n in (1, 2, 3)], monthly_snapshot=snapshot
    )
    result = reporting.active_count_reconciliation(spark, source_dir)
    assert collect_sorted(result) == [(100, 1, 2, 0), (300, 0, 0, 1)]


def test_source_quality_report_flags_each_failed_check(spark, clinic):
    def make_row(encounter_id, person_id, timestamp="2023-04-01 10:00", **overrides):
        return visit(
            encounter_id,
            person_id,
            timestamp,
            **{"enrollment_date": at("2000-01-01"), **overrides},
        )

    rows = [
        *[make_row(1, 1, death_date=at("2023-04-01"))] * 2,
        make_row(2, 2, location_id=4, last_non_transit_location_id=4),
        make_row(
            3,
            3,
            last_non_transit_location_id=99,
            enrollment_date=at("1900-01-01 08:00"),
        ),
        make_row(4, 4, enrollment_date=at("1999-12-31"), death_date=at("2023-03-31")),
        make_row(5, 4, "1996-12-31"),
        make_row(
            6,
            5,
            next_clinical_datetime_hiv=at("2023-05-01"),
            date_created=at("2023-03-31"),
        ),
    ]
    persons = [
        person(n, birthdate=date(2000, 1, 1), voided=int(n == 5)) for n in range(1, 6)
    ]
    assert collect_sorted(
        source_quality_report(spark, clinic(hiv_summary=rows, person=persons))
    ) == [
        ("enrolled_before_birth", 1, 1),
        ("implausible_visit_date", 2, 2),
        ("no_current_row", 1, 1),
        ("no_home_location", 1, 1),
        ("no_live_person", 1, 1),
        ("repeated_row", 1, 1),
        ("several_current_rows", 2, 1),
        ("unknown_enrolment", 1, 1),
        ("unmapped_location", 1, 1),
        ("visit_after_death", 1, 1),
    ]


@pytest.mark.parametrize(
    ("job", "column", "taken"),
    [
        (snapshots.art_cohort_snapshot, "arv_first_regimen_start_date", [1, 2]),
        (snapshots.current_care_snapshot, "rtc_date", [1, 2, 3]),
    ],
)
def test_snapshot_selects_latest_non_null_value_per_column(
    spark, clinic, job, column, taken
):
    rows = []
    for person_id, day in enumerate(
        ["2022-04-30 23:59", "2022-05-01", "2023-04-30", "2023-04-30 00:01"]
    ):
        date_field = {column: at(day)}
        rows += [
            visit(
                10 * person_id,
                person_id,
                "2022-06-01",
                vl_1=900,
                cd4_1=350.0,
                cur_arv_meds="1",
                **date_field,
            ),
            visit(
                10 * person_id + 1,
                person_id,
                "2024-01-01",
                vl_1=0,
                cur_arv_meds="",
                location_id=3,
                **date_field,
            ),
            visit(10 * person_id + 2, person_id, "2025-01-01", vl_1=77),
        ]
    result = job(spark, clinic(hiv_summary=rows))
    columns = (
        "person_id",
        "last_vl_1",
        "cd4_1_latest",
        "cur_arv_meds",
        "last_location",
    )
    assert values(result, *columns) == [
        (person_id, 0, 350.0, "", 3) for person_id in taken
    ]


def test_initial_snapshot_selects_earliest_values_in_period(spark, clinic):
    rows = [
        visit(1, 1, "2022-04-30", cd4_1=100.0),
        visit(2, 1, "2022-05-01", location_id=3),
        visit(3, 1, "2022-05-01", cd4_1=0.0, cur_arv_meds="1"),
        visit(4, 1, "2022-06-01", cd4_1=300.0, cur_arv_meds="2"),
        visit(5, 2, "2022-06-01"),
        visit(6, 2, "2023-04-30", arv_first_regimen_start_date=at("1900-01-01")),
    ]
    assert collect_sorted(
        snapshots.initial_snapshot(spark, clinic(hiv_summary=rows))
    ) == [
        (1, 0.0, None, "1", 3),
        (2, None, None, None, None),
    ]


def test_last_outreach_carries_forward_earlier_status(spark, clinic):
    rows = [
        make_outreach(1, 1, "2022-06-01", patient_care_status=9887),
        make_outreach(2, 1, "2023-04-30"),
        make_outreach(3, 1, "2023-04-30 00:01", patient_care_status=159),
        make_outreach(4, 2, "2022-05-01"),
        visit(5, 3, patient_care_status=159),
    ]
    assert collect_sorted(snapshots.last_outreach(spark, clinic(hiv_summary=rows))) == [
        (1, 9887, at("2023-04-30")),
        (2, None, at("2022-05-01")),
    ]


def test_unknown_answer_does_not_overwrite_social_demographics(spark, clinic):
    forms = [
        form(1, 1, 2, "2022-06-01", "1054=5555", "1605=1600", "5573=3"),
        form(2, 1, 2, "2022-07-01", "1054=1067", "5573=0", "1972=8", "1972=9"),
        form(3, 2, 2, "2022-07-01", "1605=1600", "1054=1175"),
    ]
    result = snapshots.social_demographics(spark, clinic(flat_obs=forms))
    assert collect_sorted(result) == [(1, 0, 5555, 8, None, None, None, 1600)]
