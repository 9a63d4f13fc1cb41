"""Patient scenarios with hand-computed results, covering the extract rules easiest to misread."""

from datetime import date

import pytest

from careloom.extracts import mother_child, patients, visits
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from tests.clinic import (
    at,
    form,
    create_df,
    identifier,
    person,
    values,
    visit,
)

DRUG_CONCEPT_NAMES = [
    {"concept_id": concept_id, "name": name, "locale_preferred": 1, "voided": 0}
    for concept_id, name in [(1, "TDF"), (2, "3TC"), (7, "Teacher")]
]


def get_non_null_fields(df) -> dict:
    """Return the non-null fields of a single-row DataFrame."""
    (row,) = df.collect()
    return {name: value for name, value in row.asDict().items() if value is not None}


@pytest.fixture
def traveller(spark, clinic):
    """Return sources for a patient whose home site is Lake and who last visited Hill in transit."""
    person_row = person(
        1,
        gender="F",
        birthdate=date(1999, 1, 1),
        names=[{"given_name": "Ashcraft", "family_name": "Pfister", "voided": 0}],
        addresses=[{"address1": "North", "address2": "East", "voided": 0}],
        attributes=[
            {"person_attribute_type_id": type_id, "value": "7", "voided": 0}
            for type_id in (42, 73)
        ],
    )
    transit_visit = visit(
        5,
        1,
        "2023-04-03 09:00",
        visit_type=23,
        last_non_transit_location_id=3,
        enrollment_date=at("2020-01-01 08:00"),
        arv_first_regimen_start_date=at("2019-06-01"),
        cur_arv_meds="2 ## 1##99",
        cur_arv_line=2,
        is_mother_breastfeeding=1,
        edd=at("2023-10-08"),
        on_tb_tx=1,
    )
    form_row = form(
        5, 1, 2, "2023-04-03 09:00", "5085=120", "5088=36.6", "2061=5990", "6042=1"
    )
    source_dir = clinic(
        person=[person_row],
        hiv_summary=[transit_visit, transit_visit],
        flat_obs=[form_row],
        patient_identifier=[identifier(1, 28, "12-34")],
        concept_name=DRUG_CONCEPT_NAMES,
    )
    return Sources(spark, source_dir)


def test_patient_row_has_expected_fields(traveller):
    settings = Settings(emr="Records", project="Care", run_at=at("2023-05-02 06:00"))
    assert get_non_null_fields(patients.PATIENTS.rows(traveller, settings)) == {
        "Pkv": "FAshcraftA261P2361999",
        "PatientPK": 1,
        "SiteCode": 300,
        "PatientID": "1234",
        "FacilityID": 300,
        "Emr": "Records",
        "Project": "Care",
        "FacilityName": "Lake",
        "Gender": "F",
        "DOB": at("1999-01-01"),
        "RegistrationDate": at("2020-01-01 08:00"),
        "RegistrationAtCCC": at("2020-01-01 08:00"),
        "LastVisit": at("2023-04-03"),
        "DateConfirmedHIVPositive": at("2020-01-01 08:00"),
        "StatusAtCCC": "active",
        "arv_first_regimen_start_date": date(2019, 6, 1),
        "arv_first_regimen": "unknown",
        "arv_start_date": date(2019, 6, 1),
        "cur_arv_meds": "3TC+TDF+99",
        "cur_arv_line": 2,
        "PopulationType": "GeneralPopulation",
        "Occupation": "Teacher",
        "DateCreated": at("2023-05-02 06:00"),
    }


def test_visit_row_has_expected_fields_and_uses_visited_site(traveller):
    assert get_non_null_fields(visits.VISITS.rows(traveller)) == {
        "PatientPK": 1,
        "SiteCode": 100,
        "PatientID": "1234",
        "FacilityID": 100,
        "Emr": "EMR",
        "Project": "HIV Programme",
        "FacilityName": "Hill",
        "VisitID": 5,
        "VisitDate": at("2023-04-03 09:00"),
        "Service": "ART",
        "VisitType": "Unknown",
        "VisitBy": "Self",
        "Temp": 37,
        "LMP": at("2023-01-01"),
        "Breastfeeding": 1,
        "EDD": at("2023-10-08"),
        "Menopausal": 1,
        "OIDate": at("2023-04-03 09:00"),
        "CurrentRegimen": "3TC+TDF+99",
        "NextAppointmentDate": at("2023-04-24 09:00"),
        "DateCreated": at("2023-04-30"),
    }


@pytest.mark.parametrize(
    "adult_age, category", [(25, "Child SecondLine"), (15, "Adult SecondLine")]
)
def test_treatment_never_starts_before_registration(traveller, adult_age, category):
    row = get_non_null_fields(
        patients.TREATMENT.rows(traveller, Settings(adult_age=adult_age))
    )
    assert row["StartARTDate"] == row["PreviousARTStartDate"] == at("2020-01-31 08:00")
    assert row["StartARTAtThisFacility"] == "2019-06-01"
    assert (row["StartRegimenLine"], row["StartRegimenLineCategory"]) == ("2", category)


def test_tb_treatment_flag_populates_three_columns(traveller):
    row = get_non_null_fields(visits.TB_PREVENTION.rows(traveller))
    assert (row["OnTBDrugs"], row["StartAntiTBs"], row["TPTDiscontinuation"]) == (
        1,
        1,
        "1",
    )


def test_ever_on_ipt_is_partitioned_by_patient(spark, clinic):
    flags = [(1, 0), (1, None), (1, 1), (1, 0), (2, 0)]
    rows = [
        visit(visit_id, person_id, on_ipt=flag)
        for visit_id, (person_id, flag) in enumerate(flags)
    ]
    result = visits.ipt_extract(spark, clinic(hiv_summary=rows))
    assert values(result, "EverOnIPT", by="VisitID") == [0, None, 1, 1, 0]


def test_cohort_rebuild_only_affects_cohort_members(spark, clinic, target_dir):
    old_source_dir = clinic(
        hiv_summary=[visit(n, n, cur_arv_meds="old") for n in (1, 2, 3)]
    )
    new_source_dir = clinic(
        hiv_summary=[visit(n, n, cur_arv_meds="new") for n in (1, 3)]
    )
    visits.pharmacy_extract(spark, old_source_dir, target_dir=target_dir)
    cohort_df = create_df(spark, [(1,), (1,), (2,)], "person_id long")
    result = visits.pharmacy_extract(
        spark, new_source_dir, target_dir=target_dir, persons=cohort_df
    )
    assert values(result, "PatientPK", "Drug") == [(1, "new"), (3, "old")]


def test_infant_cohort_joins_mothers_outside_cohort(spark, clinic):
    source_dir = clinic(
        infant_summary=[
            visit(1, 1, mother_person_id=9),
            visit(2, 2, mother_person_id=9),
        ],
        patient_identifier=[identifier(9, 28, "9-9")],
    )
    cohort_df = create_df(spark, [(1,)], "person_id long")
    result = mother_child.mother_baby_extract(spark, source_dir, persons=cohort_df)
    assert values(result, "BabyPatientPK", "PatientIDCCC") == [(1, "99")]
