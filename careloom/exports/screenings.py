"""Screening exports, with codes, flags and scores decoded to labels."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codebooks
from careloom.exports import layouts
from careloom.exports.definition import (
    AUDIT_TIMESTAMP_COLUMNS,
    Export,
    ExportOptions,
    UploadContext,
    write_export,
)
from careloom.extracts import covid, screenings, visits
from careloom.extracts.definition import VISIT_HEADER_COLUMNS
from careloom.functions.decode import (
    bucketize_scores,
    decode_codes,
    decode_text_codes,
    decode_flag,
)
from careloom.operators.shaping import names
from careloom.operators.skew import salted_join
from careloom.sources.catalog import Sources

TB_FLAGS = names("""
    OnTBDrugs, OnIPT, EverOnIPT, Cough, Fever, NoticeableWeightLoss, NightSweats, Lethargy,
    EvaluatedForIPT, StartAntiTBs
""")
COVID_CODEBOOKS = {
    "ReceivedCOVID19Vaccine": codebooks.YES_NO_ANSWERS,
    "FirstDoseVaccineAdministered": codebooks.VACCINES,
    "SecondDoseVaccineAdministered": codebooks.VACCINES,
    "VaccinationStatus": codebooks.VACCINATION_STATUSES,
    "VaccineVerification": codebooks.VACCINATION_VERIFICATION_LABELS,
    "BoosterGiven": codebooks.YES_NO_ANSWERS,
    "BoosterVaccine": codebooks.VACCINES,
}


def _transform_ipt(rows: DataFrame, upload: UploadContext) -> DataFrame:
    decoded_flags = {flag: decode_flag(flag) for flag in TB_FLAGS}
    return rows.withColumns({**decoded_flags, "StartIPT": F.upper("StartIPT")})


def _join_patient_site(rows: DataFrame, upload: UploadContext) -> DataFrame:
    cols = ["SiteCode", "FacilityName", "PatientID"]
    patients_df = upload.patients().select("PatientPK", *cols)
    hot_keys = upload.hot_patients()
    return salted_join(
        rows.drop(*cols), patients_df, "PatientPK", hot_keys, spread_by=["VisitID"]
    )


def _transform_covid(rows: DataFrame, upload: UploadContext) -> DataFrame:
    if upload.variants.undecoded_covid:
        return rows
    return rows.withColumns(
        {
            name: decode_text_codes(name, codebook)
            for name, codebook in COVID_CODEBOOKS.items()
        }
    )


def _transform_depression(rows: DataFrame, upload: UploadContext) -> DataFrame:
    decoded_items = {
        item: decode_codes(item, codebooks.DEPRESSION_FREQUENCIES)
        for item in screenings.DEPRESSION_ITEMS
    }
    severity = bucketize_scores(F.col("PHQ9Score"), codebooks.DEPRESSION_BANDS)
    return rows.withColumns({**decoded_items, "DepressionAssesmentScore": severity})


def _transform_violence(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return rows.withColumns(
        {flag: decode_flag(flag, "Yes", "NO") for flag in screenings.VIOLENCE_QUESTIONS}
    )


def _transform_alcohol(rows: DataFrame, upload: UploadContext) -> DataFrame:
    null_string = F.expr("CAST(NULL AS STRING)")
    drinking_frequency = decode_codes("DrinkAlcohol", codebooks.DRINKING_FREQUENCIES)
    return rows.withColumns(
        {
            "DrinkingAlcohol": drinking_frequency,
            "Smoking": null_string,
            "DrugUse": null_string,
        }
    )


def _transform_allergies(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return rows.withColumn("knownAllergies", decode_flag("knownAllergies"))


TB_PREVENTION = Export(
    name="export_ipt",
    source=visits.TB_PREVENTION,
    columns=layouts.IPT,
    core=names("""
        patientPK, siteCode, patientID, facilityName, visitID, visitDate, onTBDrugs, onIPT,
        everOnIPT, cough, fever, noticeableWeightLoss, nightSweats, icfActionTaken, testResult,
        evaluatedForIPT, tbRxStartDate, tbScreening, startIPT
    """),
    prepare=_transform_ipt,
    enabled=False,
    audit_columns=names("""
        PatientPKHash, PatientIDHash, Emr, Project, TPTDiscontinuation, DateCreated,
        DateOfDiscontinuation, Date_Last_Modified
    """),
)

COVID = Export(
    name="export_covid",
    source=covid.COVID,
    columns=layouts.COVID,
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, VisitID, Covid19AssessmentDate,
        DateGivenFirstDose, FirstDoseVaccineAdministered, DateGivenSecondDose,
        SecondDoseVaccineAdministered, VaccinationStatus, VaccineVerification,
        VaccineVerificationSecondDose, BoosterVaccine, BoosterDoseDate, BoosterDoseVerified,
        ReceivedCOVID19Vaccine, BoosterGiven, COVID19TestResult, COVID19TestDate, AdmissionUnit,
        SupplementalOxygenReceived
    """),
    place=_join_patient_site,
    prepare=_transform_covid,
)

DEPRESSION = Export(
    name="export_depression",
    source=screenings.DEPRESSION,
    columns=layouts.DEPRESSION,
    core=(
        *VISIT_HEADER_COLUMNS,
        *screenings.DEPRESSION_ITEMS,
        "DepressionAssesmentScore",
        "PHQ_9_rating",
    ),
    prepare=_transform_depression,
    renamed={"PHQ_9_rating": "PHQ9Rating", **AUDIT_TIMESTAMP_COLUMNS},
    enabled=False,
)

VIOLENCE = Export(
    name="export_gbv",
    source=screenings.VIOLENCE,
    columns=layouts.VIOLENCE,
    core=names("""
        patientPK, siteCode, patientID, FacilityName, visitID, visitDate, ipv, physicalIPV,
        emotionalIPV, sexualIPV, ipvRelationship
    """),
    prepare=_transform_violence,
)

ALCOHOL = Export(
    name="export_alcohol",
    source=screenings.ALCOHOL,
    columns=layouts.ALCOHOL,
    core=(*VISIT_HEADER_COLUMNS, "DrinkingAlcohol", "Smoking", "DrugUse"),
    prepare=_transform_alcohol,
    enabled=False,
)

ALLERGIES = Export(
    name="export_allergy_chronic",
    source=screenings.ALLERGIES,
    columns=layouts.ALLERGIES,
    core=VISIT_HEADER_COLUMNS + names("""
        FacilityId, ChronicIllness, knownAllergies, AllergyCausativeAgent, AllergicReaction, Skin,
        ENT, Chest, CVS, Abdomen, CNS, Genitourinary
    """),
    prepare=_transform_allergies,
    renamed=AUDIT_TIMESTAMP_COLUMNS,
    requires_id=True,
    enabled=False,
)


def export_ipt(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export TB screening and preventive therapy records for a batch's sites, decoding flags."""
    return write_export(TB_PREVENTION, Sources(spark, source_dir), **options)


def export_covid(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export COVID assessments for a batch's patients, regardless of the assessment site."""
    return write_export(COVID, Sources(spark, source_dir), **options)


def export_depression(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export depression screenings for a batch's sites, with decoded items and a severity band."""
    return write_export(DEPRESSION, Sources(spark, source_dir), **options)


def export_gbv(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export gender-based violence screenings for a batch's sites, decoding flags."""
    return write_export(VIOLENCE, Sources(spark, source_dir), **options)


def export_alcohol(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export alcohol screenings for a batch's sites, decoding the drinking frequency."""
    return write_export(ALCOHOL, Sources(spark, source_dir), **options)


def export_allergy_chronic(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export allergies, chronic illnesses and examination findings for a batch's sites."""
    return write_export(ALLERGIES, Sources(spark, source_dir), **options)
