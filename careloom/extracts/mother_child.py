"""Maternal, newborn and child health (MNCH) extracts for mothers and HIV-exposed infants."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.extracts import layouts
from careloom.extracts.definition import (
    Extract,
    ExtractOptions,
    ExtractInputs,
    run_extract,
)
from careloom.functions.clinical import STATUS_INPUT_COLUMNS, care_status
from careloom.functions.literals import literal, sql, sql_list
from careloom.operators.observations import exclude_voided
from careloom.operators.reduce import get_latest_clinical_visit, latest_row
from careloom.operators.shaping import names
from careloom.operators.sites import attach_site
from careloom.operators.skew import salted_join
from careloom.records.care_status import get_current_visits
from careloom.records.demographics import (
    resolve_identifiers,
    with_demographics,
    with_identifiers,
)
from careloom.settings import Settings, start_of_day
from careloom.sources.catalog import Sources

MNCH_PROGRAMME_FILTER = (
    f"program_id IN {sql_list([codes.MOTHERS_PROGRAMME, codes.INFANTS_PROGRAMME])}"
)

# Maps the four HIV DNA PCR test columns in the infant summary to their warehouse names.
PCR_TEST_COLUMNS = {
    "hiv_dna_pcr_1": "1stDNAPCR",
    "hiv_dna_pcr_2": "2ndDNAPCR",
    "hiv_dna_pcr_3": "3rdDNAPCR",
    "hiv_dna_pcr_4": "ConfirmatoryPCR",
}
# Maps pass-through HIV summary columns to their names in the MNCH ART extract.
ART_COLUMN_MAPPING = {
    "enrollment_date": "RegistrationAtCCC",
    "arv_first_regimen_start_date": "StartARTDate",
    "arv_first_regimen": "StartRegimen",
    "arv_start_date": "DateStartedCurrentRegimen",
    "cur_arv_meds": "LastRegimen",
    "cur_arv_line": "LastRegimenLine",
}


def get_current_infants(
    sources: Sources, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each exposed infant's current summary row, if it maps to a site."""
    latest_visits_df = get_latest_clinical_visit(
        sources["infant_summary"],
        ["location_id", *columns],
        settings.trust_visit_pointer,
    )
    with_site_df = attach_site(latest_visits_df, sources["site_location"])
    return with_site_df.withColumnRenamed("person_id", "PatientPK")


def get_latest_attendance(sources: Sources) -> DataFrame:
    """Return each person's latest non-voided clinical encounter and first MNCH visit time."""
    return (
        exclude_voided(sources["encounter"])
        .where("is_clinical = 1")
        .groupBy("patient_id")
        .agg(
            F.expr(
                f"min(encounter_datetime) FILTER (WHERE {MNCH_PROGRAMME_FILTER}) AS first_visit"
            ),
            latest_row(["program_id", "location_id", "date_created"]).alias("latest"),
        )
        .select("patient_id", "first_visit", "latest.*")
    )


def filter_active_attendance(
    attendance_df: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Filter ``get_latest_attendance`` output to enrolled persons last seen in an MNCH programme."""
    enrolled_df = (
        exclude_voided(sources["patient_program"])
        .where(MNCH_PROGRAMME_FILTER)
        .select("patient_id")
        .distinct()
    )
    return (
        attendance_df.where(MNCH_PROGRAMME_FILTER)
        .where(f"date_created >= {sql(start_of_day(settings.mnch_since))}")
        .join(enrolled_df, "patient_id", "left_semi")
    )


def _build_mnch_patients(inputs: ExtractInputs) -> DataFrame:
    sources = inputs.sources
    active_df = filter_active_attendance(
        get_latest_attendance(sources), sources, inputs.settings
    ).selectExpr(
        "patient_id AS PatientPK",
        "encounter_id AS EncounterID",
        "encounter_datetime AS VisitDate",
        "first_visit AS FirstEnrollmentAtMNCH",
        "location_id",
    )
    return with_demographics(attach_site(active_df, sources["site_location"]), sources)


def _build_mnch_art(inputs: ExtractInputs) -> DataFrame:
    """Join patients last seen in the mothers' programme to their current HIV visit at any location."""
    sources = inputs.sources
    maternal_encounters_df = (
        sources["encounter"]
        .where(f"program_id = {codes.MOTHERS_PROGRAMME}")
        .selectExpr("encounter_id AS EncounterID")
    )
    mothers_df = inputs.patients.join(
        maternal_encounters_df, "EncounterID", "left_semi"
    ).select("PatientPK", "SiteCode", "FacilityName", "PatientMNCH_ID", "PatientHEI_ID")
    art_df = (
        get_current_visits(
            sources, inputs.settings, [*STATUS_INPUT_COLUMNS, *ART_COLUMN_MAPPING]
        )
        .withColumn("StatusAtCCC", care_status(literal(inputs.settings.month_end)))
        .selectExpr("*", "cur_arv_line AS StartRegimenLine")
        .withColumnsRenamed({"person_id": "PatientPK", **ART_COLUMN_MAPPING})
    )
    identifiers_df = resolve_identifiers(sources["patient_identifier"]).select(
        "PatientPK", "PatientID"
    )
    return mothers_df.join(art_df, "PatientPK").join(
        identifiers_df, "PatientPK", "left"
    )


def _build_infants(inputs: ExtractInputs) -> DataFrame:
    """Select PCR results from each infant's current row, without forward-filling nulls."""
    column_mapping = {
        **PCR_TEST_COLUMNS,
        **{
            f"{source}_date": f"{target}Date"
            for source, target in PCR_TEST_COLUMNS.items()
        },
    }
    infants_df = get_current_infants(
        inputs.sources, inputs.settings, list(column_mapping)
    )
    return with_identifiers(infants_df, inputs.sources).withColumnsRenamed(
        column_mapping
    )


def _build_mother_baby_pairs(inputs: ExtractInputs) -> DataFrame:
    """Left join infants to their mothers' identifiers.

    Infants with an unknown mother are kept, and twins map to the same mother.
    """
    sources = inputs.sources
    infants_df = get_current_infants(sources, inputs.settings, ["mother_person_id"])
    mothers_df = resolve_identifiers(sources["patient_identifier"]).selectExpr(
        "PatientPK AS mother_person_id",
        "network_number AS MotherMNCH_ID",
        "PatientID AS PatientIDCCC",
    )
    return salted_join(
        with_identifiers(infants_df, sources),
        mothers_df,
        "mother_person_id",
        sources.hot("infant_summary", "mother_person_id"),
        how="left",
        spread_by=["PatientPK"],
    ).withColumnsRenamed(
        {"PatientPK": "BabyPatientPK", "mother_person_id": "MotherPatientPK"}
    )


MNCH_PATIENTS = Extract(
    name="mnch_patient_extract",
    build=_build_mnch_patients,
    layout=layouts.MNCH_PATIENTS,
    key=("PatientPK",),
    core=names("""
        PatientPK, Pkv, SiteCode, FacilityName, PatientMNCH_ID, PatientHEI_ID, EncounterID,
        VisitDate, Gender, DOB, FirstEnrollmentAtMNCH, Occupation, EducationLevel,
        PatientResidentCounty, PatientResidentSubCounty
    """),
    reads=names(
        "person, patient_identifier, patient_program, encounter, concept_name, site_location"
    ),
)

MNCH_TREATMENT = Extract(
    name="mnch_art_extract",
    build=_build_mnch_art,
    layout=layouts.MNCH_ART,
    key=("PatientPK",),
    core=names("""
        PatientPK, SiteCode, FacilityName, PatientMNCH_ID, PatientHEI_ID, PatientID,
        RegistrationAtCCC, StartARTDate, StartRegimen, StartRegimenLine, StatusAtCCC,
        DateStartedCurrentRegimen, LastRegimen, LastRegimenLine
    """),
    reads=("patient_identifier", "encounter", "hiv_summary"),
    master=MNCH_PATIENTS,
    derive_patients=_build_mnch_patients,
)

INFANTS = Extract(
    name="infant_extract",
    build=_build_infants,
    layout=layouts.INFANTS,
    key=("PatientPK",),
    core=names("""
        PatientPK, SiteCode, FacilityName, PatientMNCH_ID, PatientHEI_ID, 1stDNAPCRDate,
        2ndDNAPCRDate, 3rdDNAPCRDate, ConfirmatoryPCRDate, 1stDNAPCR, 2ndDNAPCR, 3rdDNAPCR,
        ConfirmatoryPCR
    """),
    reads=("patient_identifier", "infant_summary", "site_location"),
)

MOTHER_BABY_PAIRS = Extract(
    name="mother_baby_extract",
    build=_build_mother_baby_pairs,
    layout=layouts.MOTHER_BABY_PAIRS,
    key=("BabyPatientPK",),
    core=names("""
        BabyPatientPK, MotherPatientPK, SiteCode, FacilityName, PatientHEI_ID, MotherMNCH_ID,
        PatientIDCCC
    """),
    reads=("patient_identifier", "infant_summary", "site_location"),
    linked=("patient_identifier",),
    person="BabyPatientPK",
)


def mnch_patient_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish enrolled mothers and infants whose latest clinical visit was an MNCH visit."""
    return run_extract(MNCH_PATIENTS, spark, source_dir, **options)


def mnch_art_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish each mother's HIV treatment and care status, with regimens left as codes."""
    return run_extract(MNCH_TREATMENT, spark, source_dir, **options)


def infant_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish each HIV-exposed infant's four PCR test results, site and identifiers."""
    return run_extract(INFANTS, spark, source_dir, **options)


def mother_baby_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish the mapping from each HIV-exposed infant to its mother, with identifiers for both."""
    return run_extract(MOTHER_BABY_PAIRS, spark, source_dir, **options)
