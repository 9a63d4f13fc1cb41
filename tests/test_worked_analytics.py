"""Boundary tests for retention, treatment and linkage, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from careloom.analytics import linkage, retention, treatment
from tests.clinic import (
    at,
    encounter,
    collect_sorted,
    identifier,
    make_lab_result,
    make_observation,
    make_outreach,
    person,
    values,
    visit,
)


def test_status_history_updates_between_visits_and_tracks_site_changes(spark, clinic):
    rows = [
        visit(1, 1, "2022-11-30 09:00", rtc_date=at("2022-12-03")),
        visit(2, 1, "2023-04-10", location_id=3),
    ]
    assert collect_sorted(
        retention.care_status_history(spark, clinic(hiv_summary=rows))
    ) == [
        (date(2022, 11, 30), 100, "none", "active", 1),
        (date(2022, 12, 31), 100, "active", "active", 1),
        (date(2023, 1, 31), 100, "active", "defaulter", 1),
        (date(2023, 2, 28), 100, "defaulter", "defaulter", 1),
        (date(2023, 3, 31), 100, "defaulter", "ltfu", 1),
        (date(2023, 4, 30), 300, "ltfu", "active", 1),
    ]


def test_retention_denominator_excludes_transfers(spark, clinic):
    january = date(2023, 1, 31)
    march = date(2023, 3, 31)
    on_art = {"on_art_this_month": 1, "started_art_this_month": 1}
    rows = [
        {"person_id": n, "end_date": january, "status": "active", **on_art}
        for n in range(4)
    ]
    for person_id, status in enumerate(["ACTIVE", "Dead", "transfer_out"]):
        rows.append(
            {"person_id": person_id, "end_date": march, "status": status, **on_art}
        )
    assert collect_sorted(
        retention.cohort_retention(spark, clinic(monthly_snapshot=rows))
    ) == [
        (january, january, 0, 4, 4, 0, 0, 0, Decimal(100)),
        (january, march, 2, 4, 1, 1, 1, 1, Decimal("33.3333")),
    ]


def test_interruption_requires_more_than_28_calendar_days_late(spark, clinic):
    appointment = {"rtc_date": at("2023-02-01")}
    rows = [
        visit(1, 1, "2023-01-01", **appointment),
        visit(2, 1, "2023-03-01 23:59", rtc_date=at("2023-04-01")),
        visit(3, 2, "2023-01-01", **appointment),
        visit(4, 2, "2023-03-02", rtc_date=at("2023-06-01")),
        *(
            make_outreach(10 + n, 2, f"2023-{day}")
            for n, day in enumerate(["02-01", "02-09", "03-02"])
        ),
        visit(5, 3, "2023-01-01", transfer_out_date=at("2023-01-02"), **appointment),
        make_outreach(6, 3, "2023-01-15", death_date=at("2023-01-10")),
        visit(7, 4, "2023-01-01", transfer_out_date=at("2023-01-02"), **appointment),
        visit(8, 5, "2023-01-01"),
    ]
    result = retention.treatment_interruptions(spark, clinic(hiv_summary=rows))
    columns = (
        "encounter_id",
        "days_late",
        "outreach_attempts",
        "first_outreach_at",
        "outcome",
    )
    assert values(result, *columns) == [
        (2, 29, 0, None, "missing"),
        (3, 29, 2, at("2023-02-09"), "returned"),
        (5, 88, 0, None, "dead"),
        (7, 88, 0, None, "transfer_out"),
        (8, 91, 0, None, "missing"),
    ]


def test_transfer_is_documented_by_last_visit_at_origin_site(spark, clinic):
    rows = [
        visit(1, 1, "2023-01-01", transfer_out_date=at("2023-01-01")),
        visit(2, 1, "2023-02-01", location_id=3),
        visit(3, 1, "2023-03-01", location_id=2),
        visit(4, 1, "2023-04-01", location_id=3),
        visit(5, 2, "2023-01-01"),
        visit(6, 2, "2023-02-01", location_id=3, visit_type=23),
        visit(7, 2, "2023-03-01", location_id=2),
    ]
    result = retention.site_transfers(spark, clinic(hiv_summary=rows))
    assert collect_sorted(result) == [(100, 300, 2, 1, 1), (300, 100, 1, 0, 1)]


def test_regimen_episodes_ignore_drug_order_whitespace_and_empty_values(spark, clinic):
    regimens = [("1 ## 2", None), ("", 3), ("2##1##1", 1), ("3", 2), ("1##2", 2)]
    rows = [
        visit(n, 1, f"2023-0{n}-01", cur_arv_meds=drugs, cur_arv_line=line)
        for n, (drugs, line) in enumerate(regimens, 1)
    ]
    concept_names = [
        {"concept_id": 1, "name": "ABC", "locale_preferred": 1, "voided": 0}
    ]
    result = treatment.regimen_episodes(
        spark, clinic(hiv_summary=rows, concept_name=concept_names)
    )
    january, march, april, may = (at(f"2023-0{month}-01") for month in (1, 3, 4, 5))
    assert collect_sorted(result) == [
        (1, 1, "ABC+2", january, march, april, 2, 1, "start"),
        (1, 2, "3", april, april, may, 1, 2, "line_switch"),
        (1, 3, "ABC+2", may, may, None, 1, 2, "substitution"),
    ]


def test_repeat_viral_load_requires_at_least_90_days(spark, clinic):
    labs = [
        make_lab_result(1, "2023-01-01 15:00", "856=1000"),
        make_lab_result(1, "2023-03-31", "856=5000"),
        make_lab_result(1, "2023-04-01 08:00", "856=0"),
        make_lab_result(2, "2023-01-01", "856=2000"),
        make_lab_result(2, "2023-06-01", "856=LDL"),
        make_lab_result(3, "2023-01-01", "856=999"),
    ]
    days = [
        "2022-12-31",
        "2023-01-01 08:00",
        "2023-01-01 16:00",
        "2023-04-01 18:00",
        "2023-04-02",
    ]
    sessions = [encounter(n, 1, 110, day) for n, day in enumerate(days)]
    result = treatment.viral_load_cascade(
        spark, clinic(flat_lab_obs=labs, encounter=sessions)
    )
    assert collect_sorted(result) == [
        (1, at("2023-01-01 15:00"), 1000, 2, at("2023-04-01 08:00"), 0, "suppressed"),
        (2, at("2023-01-01"), 2000, 0, None, None, "no_repeat"),
    ]


def test_maternal_viral_load_uses_latest_result_in_year_before_birth(spark, clinic):
    infants = [
        visit(1, 1, mother_person_id=11, hiv_dna_pcr_1=664, hiv_dna_pcr_4=703),
        visit(2, 2, mother_person_id=11, hiv_dna_pcr_1=664),
        visit(3, 3, mother_person_id=12, hiv_dna_pcr_1=1138),
        visit(4, 4, mother_person_id=13),
        visit(5, 5),
    ]
    labs = [
        make_lab_result(11, "2023-01-01 18:00", "856=1000"),
        make_lab_result(11, "2023-01-02", "856=0"),
        make_lab_result(12, "2022-01-01", "856=999"),
        make_lab_result(13, "2021-12-31", "856=999"),
    ]
    persons = [
        person(person_id, birthdate=date(2023, 1, 1)) for person_id in range(1, 6)
    ]
    source_dir = clinic(infant_summary=infants, flat_lab_obs=labs, person=persons)
    assert collect_sorted(treatment.infant_outcomes(spark, source_dir)) == [
        (100, "high", 2, 2, 1, Decimal(50)),
        (100, "no_mother", 1, 0, 0, None),
        (100, "suppressed", 1, 0, 0, None),
        (100, "unknown", 1, 0, 0, None),
    ]


def test_records_link_by_match_key_or_identifier_of_same_type(spark, clinic):
    def make_named_person(person_id, given_name, family_name):
        names = [{"given_name": given_name, "family_name": family_name, "voided": 0}]
        return person(
            person_id, gender="F", birthdate=date(1990, person_id, 1), names=names
        )

    persons = [
        make_named_person(1, "Ann", "Smith"),
        make_named_person(2, "ANN", "Smyth"),
    ]
    persons += [
        person(person_id, voided=int(person_id == 7)) for person_id in range(3, 8)
    ]
    identifiers = [
        identifier(2, 8, "ab-1"),
        identifier(3, 8, "AB 1"),
        identifier(4, 28, "AB1"),
        identifier(5, 8, "AB1", voided=1),
        identifier(7, 8, "AB1"),
        *(identifier(person_id, 28, "00-0") for person_id in (4, 5, 6)),
    ]
    source_dir = clinic(person=persons, patient_identifier=identifiers)
    result = linkage.duplicate_patient_clusters(spark, source_dir)
    assert collect_sorted(result) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_contact_identifier_links_only_when_it_matches_exactly_one_other_person(
    spark, clinic
):
    identifiers = {1: "1-1", 2: "2-2", 3: "3-3", 4: "9-9", 5: "99", 6: "6-6"}
    contacts = [(1, "2 2", 1), (2, "11", 1), (2, "33", 1), (3, "33", 1), (3, "99", 1)]
    contacts.append((3, "66", None))
    source_dir = clinic(
        patient_identifier=[
            identifier(person_id, 28, value) for person_id, value in identifiers.items()
        ],
        encounter=[
            encounter(person_id, person_id, 243, "2023-01-01")
            for person_id in (1, 2, 3)
        ],
        obs=[
            make_observation(
                n,
                person_id,
                9775,
                encounter_id=person_id,
                value_text=text,
                obs_group_id=group_id,
            )
            for n, (person_id, text, group_id) in enumerate(contacts)
        ],
    )
    result = linkage.contact_networks(spark, source_dir)
    assert collect_sorted(result) == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]
