"""The HIV patient master table and the patient-level extracts derived from it."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.extracts import layouts
from careloom.extracts.definition import (
    Extract,
    ExtractOptions,
    ExtractInputs,
    run_extract,
)
from careloom.functions import clinical
from careloom.functions.dates import (
    to_midnight_timestamp,
    replace_sentinel_date,
    add_days,
)
from careloom.functions.literals import sql, sql_list
from careloom.functions.numbers import round_to_int
from careloom.operators.shaping import names
from careloom.operators.sites import HOME_SITE_INPUTS, attribute_home_site
from careloom.records.care_status import (
    CLASSIFY_INPUTS,
    classify_care_status,
    get_current_visits,
)
from careloom.records.demographics import with_demographics, with_identifiers
from careloom.records.regimens import with_regimen_names

POPULATION_TYPE = "GeneralPopulation"
PROVIDER = "Government"
EXIT_STATUS_FILTER = f"StatusAtCCC IN {sql_list(clinical.EXIT_STATUSES)}"
DEMOGRAPHIC_COLUMNS = names("Pkv, PatientID, Gender, DOB, Occupation")
ART_INPUT_COLUMNS = names("""
    enrollment_date, arv_first_regimen, arv_first_regimen_start_date, cur_arv_meds, cur_arv_line,
    cur_arv_line_strict
""")


def patient_roster(inputs: ExtractInputs) -> DataFrame:
    """Return the key, home site and identifier of each patient in the master table.

    Most extracts need only these columns, which are much cheaper to compute than the full table.
    """
    current_visits_df = get_current_visits(
        inputs.sources, inputs.settings, HOME_SITE_INPUTS
    )
    with_site_df = attribute_home_site(
        current_visits_df, inputs.sources["site_location"]
    )
    roster_df = with_site_df.selectExpr(
        "person_id AS PatientPK", "SiteCode", "FacilityName"
    )
    return with_identifiers(roster_df, inputs.sources).select(
        *roster_df.columns, "PatientID"
    )


def _build_patients(inputs: ExtractInputs) -> DataFrame:
    """Build one row per patient as of their current visit.

    The summary has no diagnosis date, so the repaired registration date is used as a proxy. A
    missing ART start date falls back to the raw enrolment date.
    """
    sources = inputs.sources
    current_visits_df = get_current_visits(
        sources, inputs.settings, [*CLASSIFY_INPUTS, *ART_INPUT_COLUMNS]
    )
    classified_df = classify_care_status(
        current_visits_df, sources["site_location"], inputs.settings
    )
    enriched_df = with_regimen_names(
        with_demographics(classified_df, sources).select(
            *classified_df.columns, *DEMOGRAPHIC_COLUMNS
        ),
        sources,
        {"first_drugs": "arv_first_regimen", "current_drugs": "cur_arv_meds"},
    )
    registration_date = clinical.repair_registration_date(
        F.col("enrollment_date"), F.col("DOB")
    )
    art_start_date = F.expr(
        "CAST(coalesce(arv_first_regimen_start_date, enrollment_date) AS DATE)"
    )
    return enriched_df.withColumns(
        {
            "RegistrationDate": registration_date,
            "RegistrationAtCCC": registration_date,
            "DateConfirmedHIVPositive": registration_date,
            "LastVisit": F.expr("CAST(encounter_datetime AS DATE)"),
            "rtc_date": F.expr("CAST(rtc_date AS DATE)"),
            "arv_start_date": art_start_date,
            "arv_first_regimen_start_date": art_start_date,
            "arv_first_regimen": F.expr(
                "if(arv_first_regimen <> '', first_drugs, 'unknown')"
            ),
            "cur_arv_meds": F.col("current_drugs"),
            "PopulationType": F.lit(POPULATION_TYPE),
        }
    )


def _build_art(inputs: ExtractInputs) -> DataFrame:
    """Derive the ART extract from the master table.

    If the ART start date precedes the date of birth, the age at enrolment is used as the start age.
    """
    age_at_enrollment, age_at_art_start, age_at_last_visit = (
        clinical.age_in_years(date_column, "DOB")
        for date_column in ("RegistrationDate", "arv_start_date", "LastVisit")
    )
    # Derive the reported start date from the registration date so it never precedes registration.
    registration_date = F.col("RegistrationDate")
    recorded_start_date = replace_sentinel_date(
        to_midnight_timestamp(F.col("arv_start_date"))
    )
    reported_start_date = F.when(
        registration_date <= recorded_start_date, registration_date
    ).when(
        registration_date > recorded_start_date,
        add_days(registration_date, clinical.REGISTRATION_OFFSET_DAYS),
    )
    return inputs.patients.withColumns(
        {
            "AgeEnrollment": round_to_int(age_at_enrollment),
            "AgeARTStart": round_to_int(
                F.when(age_at_art_start < 0, age_at_enrollment).otherwise(
                    age_at_art_start
                )
            ),
            "AgeLastVisit": round_to_int(age_at_last_visit),
            "StartARTDate": reported_start_date,
            "PreviousARTStartDate": reported_start_date,
            "StartRegimenLineCategory": clinical.regimen_line_category(
                "cur_arv_line", age_at_last_visit, inputs.settings.adult_age
            ),
            "Provider": F.lit(PROVIDER),
        }
    ).selectExpr(
        "*",
        "arv_first_regimen AS PreviousARTRegimen",
        "arv_start_date AS StartARTAtThisFacility",
        "arv_first_regimen AS StartRegimen",
        "cur_arv_line AS StartRegimenLine",
        "LastVisit AS LastARTDate",
        "cur_arv_meds AS LastRegimen",
        "cur_arv_line AS LastRegimenLine",
        "rtc_date AS ExpectedReturn",
        "datediff(rtc_date, LastVisit) AS Duration",
        f"if({EXIT_STATUS_FILTER}, StatusAtCCC, NULL) AS ExitReason",
        f"if({EXIT_STATUS_FILTER}, LastVisit, NULL) AS ExitDate",
    )


def _build_exits(inputs: ExtractInputs) -> DataFrame:
    """Build one row per patient who has exited care.

    The effective date comes from the configured monthly snapshot: the death date for deceased
    patients, otherwise the missed return date.
    """
    snapshot_df = (
        inputs.sources["monthly_snapshot"]
        .where(f"end_date = {sql(inputs.settings.snapshot_month)}")
        .selectExpr(
            "person_id AS PatientPK", "death_date AS died", "rtc_date AS was_due"
        )
    )
    return (
        inputs.patients.where(EXIT_STATUS_FILTER)
        .join(snapshot_df, "PatientPK", "left")
        .selectExpr(
            "*",
            "StatusAtCCC AS ExitReason",
            "StatusAtCCC AS ExitDescription",
            "LastVisit AS ExitDate",
            "if(StatusAtCCC = 'dead', died, was_due) AS EffectiveDiscontinuationDate",
        )
    )


def _build_adverse_events(inputs: ExtractInputs) -> DataFrame:
    """Select only the identifier columns; the event columns are null placeholders in the schema."""
    return inputs.patients.select("PatientPK", "SiteCode", "PatientID")


PATIENTS = Extract(
    name="patient_extract",
    build=_build_patients,
    layout=layouts.PATIENTS,
    key=("PatientPK",),
    core=names("""
        PatientPK, Pkv, SiteCode, PatientID, FacilityName, Gender, DOB, RegistrationDate, Region,
        LastVisit, DateConfirmedHIVPositive, StatusAtCCC, rtc_date, arv_first_regimen,
        arv_start_date, cur_arv_meds, cur_arv_line, Occupation
    """),
    reads=(
        "person",
        "patient_identifier",
        "hiv_summary",
        "concept_name",
        "site_location",
    ),
)

TREATMENT = Extract(
    name="art_extract",
    build=_build_art,
    layout=layouts.ART,
    key=("PatientPK",),
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, DOB, Gender, AgeEnrollment, AgeARTStart,
        AgeLastVisit, RegistrationDate, StartARTDate, StartRegimen, StartRegimenLineCategory,
        LastRegimen, LastRegimenLine, Duration, ExpectedReturn, LastVisit, ExitReason, ExitDate
    """),
    reads=(),
    master=PATIENTS,
    derive_patients=_build_patients,
)

EXITS = Extract(
    name="status_extract",
    build=_build_exits,
    layout=layouts.EXITS,
    key=("PatientPK",),
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, ExitDescription, ExitDate, ExitReason,
        EffectiveDiscontinuationDate
    """),
    reads=("monthly_snapshot",),
    master=PATIENTS,
    derive_patients=_build_patients,
)

ADVERSE_EVENTS = Extract(
    name="adverse_event_extract",
    build=_build_adverse_events,
    layout=layouts.ADVERSE_EVENTS,
    key=("PatientPK",),
    core=names("""
        PatientPK, PatientID, FacilityID, SiteCode, AdverseEvent, AdverseEventStartDate,
        AdverseEventEndDate, Severity, VisitDate, AdverseEventActionTaken,
        AdverseEventClinicalOutcome, AdverseEventIsPregnant, AdverseEventCause, AdverseEventRegimen
    """),
    reads=(),
    master=PATIENTS,
    derive_patients=patient_roster,
)


def patient_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish one row per HIV patient: demographics, home site, registration, status, regimens."""
    return run_extract(PATIENTS, spark, source_dir, **options)


def art_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish each patient's ART summary: ages, start date, regimen line, days of supply and exit."""
    return run_extract(TREATMENT, spark, source_dir, **options)


def status_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish patients who died, transferred out or were lost to follow-up.

    Effective discontinuation dates come from the configured monthly snapshot.
    """
    return run_extract(EXITS, spark, source_dir, **options)


def adverse_event_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish one placeholder row per patient.

    The warehouse requires this table, but no form collects adverse event data.
    """
    return run_extract(ADVERSE_EVENTS, spark, source_dir, **options)
