"""HIV treatment exports: patients, visits, pharmacy records, lab results, exits and indicators."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import PROGRAMME_START_DATE
from careloom.exports import layouts
from careloom.exports.definition import (
    BATCH_COLUMN,
    Export,
    ExportOptions,
    UploadContext,
    write_export,
)
from careloom.extracts import labs, patients, visits
from careloom.functions.clinical import impute_appointment
from careloom.functions.dates import replace_sentinel_date
from careloom.functions.literals import sql
from careloom.operators.reduce import deduplicate_by_key
from careloom.operators.shaping import names, unpivot_metrics
from careloom.operators.skew import HotKeys
from careloom.reports import indicators
from careloom.settings import Settings, start_of_day
from careloom.sources.catalog import Sources

# Visit dates before the programme start date are data entry errors (a mistyped year).
MIN_VISIT_TIMESTAMP = sql(start_of_day(PROGRAMME_START_DATE))
ART_DEFAULTS = {
    "StartRegimenLineCategory": "unknown",
    "LastRegimen": "unknown",
    "LastRegimenLine": "1",
}


class _IndicatorSource:
    """Adapter that exposes the indicator report as an ``ExportSource``."""

    name = indicators.INDICATOR_TABLE
    layout = indicators.INDICATOR_SCHEMA

    def rows(self, sources: Sources, settings: Settings) -> DataFrame:
        return indicators.build_indicator_rows(sources, settings.month_end)


def _transform_patients(rows: DataFrame, upload: UploadContext) -> DataFrame:
    diagnosis_date_col = "DateConfirmedHIVPositive"
    return rows.withColumn(
        diagnosis_date_col, replace_sentinel_date(F.col(diagnosis_date_col))
    )


def _transform_visits(rows: DataFrame, upload: UploadContext) -> DataFrame:
    valid_df = rows.where(f"VisitDate >= {MIN_VISIT_TIMESTAMP}")
    return valid_df.withColumn("PopulationType", F.lit(patients.POPULATION_TYPE))


def _transform_art(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return (
        upload.at_current_site(rows.where("LastVisit >= StartARTDate"), HotKeys())
        .fillna(ART_DEFAULTS)
        .withColumn("ExpectedReturn", impute_appointment("ExpectedReturn", "LastVisit"))
    )


def _transform_pharmacy(rows: DataFrame, upload: UploadContext) -> DataFrame:
    rows = rows.where(f"DispenseDate >= {MIN_VISIT_TIMESTAMP}")
    if upload.variants.dispensed_at_current_site:
        rows = upload.at_current_site(rows, upload.hot_patients())
    return rows.withColumn(
        "ExpectedReturn", impute_appointment("ExpectedReturn", "DispenseDate")
    )


def _transform_lab_results(rows: DataFrame, upload: UploadContext) -> DataFrame:
    if upload.variants.one_lab_result_per_visit:
        return deduplicate_by_key(
            rows, [BATCH_COLUMN, "VisitID"], ["ReportedbyDate", "ObsID"]
        )
    return rows


def _transform_baselines(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return rows.withColumn(
        "PatientID", F.expr("if(trim(PatientID) = '', NULL, PatientID)")
    )


def _transform_indicators(rows: DataFrame, upload: UploadContext) -> DataFrame:
    id_cols = [BATCH_COLUMN, "SiteCode", "LAST_ENCOUNTER_CREATE_DATE"]
    return unpivot_metrics(
        rows, id_cols, indicators.INDICATORS, "INDICATOR", "INDICATOR_VALUE"
    )


PATIENTS = Export(
    name="export_patients",
    source=patients.PATIENTS,
    columns=layouts.PATIENTS,
    core=names("""
        Pkv, PatientPK, SiteCode, PatientID, FacilityID, FacilityName, Gender, DOB,
        RegistrationDate, RegistrationAtCCC, Region, LastVisit, DateConfirmedHIVPositive,
        StatusAtCCC, PopulationType, Occupation
    """),
    prepare=_transform_patients,
    requires_id=True,
)

VISITS = Export(
    name="export_visits",
    source=visits.VISITS,
    columns=layouts.VISITS,
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, VisitID, VisitDate, VisitType, VisitBy,
        Height, Weight, Temp, PulseRate, RespiratoryRate, OxygenSaturation, Muac, BP, WHOStage,
        LMP, Pregnant, FamilyPlanningMethod, OI, Adherence, CurrentRegimen, NextAppointmentDate,
        ClinicalNotes, PopulationType
    """),
    prepare=_transform_visits,
    renamed={"NutritionalStatus": "NutritionStatus"},
    requires_id=True,
)

TREATMENT = Export(
    name="export_art",
    source=patients.TREATMENT,
    columns=layouts.ART,
    core=names("""
        PatientPK, PatientID, SiteCode, FacilityName, DOB, AgeEnrollment, AgeARTStart,
        AgeLastVisit, RegistrationDate, Gender, StartARTDate, StartRegimen, StartRegimenLine,
        LastRegimen, LastRegimenLine, Duration, ExpectedReturn, Provider, LastVisit, ExitReason,
        ExitDate
    """),
    prepare=_transform_art,
    renamed={"StartRegimenLine": "StartRegimenLineCategory"},
    requires_id=True,
)

EXITS = Export(
    name="export_status",
    source=patients.EXITS,
    columns=layouts.EXITS,
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, ExitDescription, ExitDate, ExitReason,
        ReasonForDeath, SpecificDeathReason, EffectiveDiscontinuationDate, DeathDate
    """),
    requires_id=True,
)

PHARMACY = Export(
    name="export_pharmacy",
    source=visits.PHARMACY,
    columns=layouts.PHARMACY,
    core=names("""
        PatientPK, SiteCode, PatientID, VisitID, Drug, Provider, DispenseDate, Duration,
        ExpectedReturn, TreatmentType
    """),
    prepare=_transform_pharmacy,
    requires_id=True,
)

LABS = Export(
    name="export_labs",
    source=labs.LABS,
    columns=layouts.LABS,
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, ObsID, VisitID, OrderedbyDate,
        ReportedbyDate, TestName, TestResult, Reason, DateSampleTaken
    """),
    prepare=_transform_lab_results,
    renamed={"Reason": "LabReason"},
    requires_id=True,
)

BASELINES = Export(
    name="export_baselines",
    source=labs.BASELINES,
    columns=layouts.BASELINES,
    core=labs.BASELINES.core,
    prepare=_transform_baselines,
    requires_id=True,
)

ADVERSE_EVENTS = Export(
    name="export_adverse_events",
    source=patients.ADVERSE_EVENTS,
    columns=layouts.ADVERSE_EVENTS,
    core=patients.ADVERSE_EVENTS.core,
    enabled=False,
)

INDICATORS = Export(
    name="export_indicators",
    source=_IndicatorSource(),
    columns=layouts.INDICATORS,
    core=layouts.INDICATORS,
    key=("SiteCode", "INDICATOR"),
    place=lambda rows, upload: rows.withColumnRenamed("MFL_CODE", "SiteCode"),
    prepare=_transform_indicators,
    renamed={"INDICATOR_DATE": "LAST_ENCOUNTER_CREATE_DATE"},
)


def export_patients(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export a batch's patients, excluding the master table's internal columns."""
    return write_export(PATIENTS, Sources(spark, source_dir), **options)


def export_visits(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export visits for a batch's sites, dated on or after the programme start date."""
    return write_export(VISITS, Sources(spark, source_dir), **options)


def export_art(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export ART summaries for a batch's patients with a visit on or after their ART start date."""
    return write_export(TREATMENT, Sources(spark, source_dir), **options)


def export_status(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export a batch's patients who have exited care."""
    return write_export(EXITS, Sources(spark, source_dir), **options)


def export_pharmacy(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export a batch's dispensing records since the programme start, imputing return dates."""
    return write_export(PHARMACY, Sources(spark, source_dir), **options)


def export_labs(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export lab results for a batch's patients."""
    return write_export(LABS, Sources(spark, source_dir), **options)


def export_baselines(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export CD4 and WHO stage baselines for a batch's patients."""
    return write_export(BASELINES, Sources(spark, source_dir), **options)


def export_adverse_events(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export placeholder adverse event rows for a batch's patients."""
    return write_export(ADVERSE_EVENTS, Sources(spark, source_dir), **options)


def export_indicators(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export monthly indicators for a batch's sites, one row per site and indicator."""
    return write_export(INDICATORS, Sources(spark, source_dir), **options)
