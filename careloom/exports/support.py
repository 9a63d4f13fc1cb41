"""Support service exports: tracing, counselling, contacts and youth programmes."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codebooks
from careloom.exports import layouts
from careloom.exports.definition import (
    AUDIT_TIMESTAMP_COLUMNS,
    BATCH_COLUMN,
    Export,
    ExportOptions,
    UploadContext,
    write_export,
)
from careloom.extracts import support
from careloom.extracts.definition import VISIT_HEADER_COLUMNS
from careloom.functions.decode import bucketize_scores, decode_codes, decode_flag
from careloom.operators.reduce import deduplicate_by_key
from careloom.operators.shaping import conform_to_schema, layout, names
from careloom.settings import Settings
from careloom.sources.catalog import SourceError, Sources

CONTACT_CODEBOOKS = {
    "ContactSex": codebooks.CONTACT_SEXES,
    "ContactMaritalStatus": codebooks.MARITAL_STATUSES,
    "RelationshipWithPatient": codebooks.RELATIONSHIPS,
    "IpvScreening": codebooks.VIOLENCE_FINDINGS,
    "IpvScreeningOutcome": codebooks.VIOLENCE_FINDINGS,
    "PnsApproach": codebooks.REFERRAL_APPROACHES,
}


class _OtzVisitSource:
    """Export source for adolescent programme (OTZ) visits, which have no source table."""

    name = "adolescent_visits"
    required = ("PatientPK", "SiteCode", "VisitID")
    layout = layout("""
        PatientPK bigint, SiteCode int, PatientID string, FacilityName string, VisitID bigint,
        VisitDate timestamp_ntz, OTZEnrollmentDate timestamp_ntz, TransferInStatus int,
        ModulesPreviouslyCovered string, ModulesCompletedToday string,
        SupportGroupInvolvement int, Remarks string, TransitionAttritionReason string,
        OutcomeDate timestamp_ntz, DateCreated timestamp_ntz
    """)

    def rows(self, sources: Sources, settings: Settings) -> DataFrame:
        register_df = sources[self.name]
        input_cols = {name.lower() for name in register_df.columns}
        if missing_cols := [
            name for name in self.required if name.lower() not in input_cols
        ]:
            raise SourceError(
                f"The adolescent register lacks {', '.join(missing_cols)}"
            )
        visits_df = conform_to_schema(
            register_df, self.layout, placeholders=self.layout
        )
        deduplicated_df = deduplicate_by_key(
            visits_df.where("VisitID IS NOT NULL"),
            ["VisitID"],
            ["DateCreated", "VisitDate"],
        )
        return deduplicated_df.unionByName(
            visits_df.where("VisitID IS NULL").distinct()
        )


def _transform_tracing(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return rows.withColumn(
        "BookingDate", F.expr("CAST(CAST(BookingDate AS DATE) AS STRING)")
    )


def _transform_adherence(rows: DataFrame, upload: UploadContext) -> DataFrame:
    return rows.withColumns(
        {
            **{item: decode_flag(item) for item in support.SCALE_ITEMS},
            "MMSA4_4": decode_codes("MMSA4_4", codebooks.MISSED_DOSE_FREQUENCIES),
            "MMSAScore": bucketize_scores(
                F.col("MMSAScore"), codebooks.ADHERENCE_BANDS, "Unknown"
            ),
        }
    )


def _transform_contacts(rows: DataFrame, upload: UploadContext) -> DataFrame:
    if upload.variants.one_contact_per_visit:
        rows = deduplicate_by_key(rows, [BATCH_COLUMN, "VisitID"], ["ObsGroupID"])
    return rows.fillna({"PartnerPersonID": ""}).withColumns(
        {
            **{
                name: decode_codes(name, codebook)
                for name, codebook in CONTACT_CODEBOOKS.items()
            },
            **{flag: decode_flag(flag, "Yes", "No") for flag in support.CONTACT_FLAGS},
        }
    )


TRACING = Export(
    name="export_defaulter_tracing",
    source=support.TRACING,
    columns=layouts.TRACING,
    core=VISIT_HEADER_COLUMNS + names("""
        FacilityId, EncounterId, TracingType, TracingOutcome, AttemptNumber, CauseOfDeath,
        Comments, BookingDate
    """),
    prepare=_transform_tracing,
)

ADHERENCE = Export(
    name="export_adherence",
    source=support.ADHERENCE,
    columns=layouts.ADHERENCE,
    core=names("""
        patientPK, siteCode, PatientID, facilityName, visitID, visitDate, sessionNumber,
        dateOfFirstSession, mmaS4_1, mmaS4_2, mmaS4_3, mmaS4_4, mmsA8_1, mmsA8_2, mmsA8_3, mmsA8_4,
        mmsaScore, eacCognitiveBarrier, eacEmotionalBarriers_1, eacEconBarrier_2,
        eacReviewStrategy, eacAdherencePlan
    """),
    prepare=_transform_adherence,
    renamed={
        "dateOfFirstSession": "FirstSessionDate",
        "mmsA8_2": "MMSA4_2",
        "mmsA8_3": "MMSA4_3",
        "mmsA8_4": "MMSA4_4",
        "eacEconBarrier4": "EACEconBarrier_4",
    },
    enabled=False,
    order=("visitDate", "visitID"),
)

CONTACTS = Export(
    name="export_contacts",
    source=support.CONTACTS,
    columns=layouts.CONTACTS,
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, VisitID, ObsGroupID, PartnerPersonID,
        ContactAge, ContactSex, ContactMaritalStatus, RelationshipWithPatient, ScreenedForIpv,
        IpvScreeningOutcome, CurrentlyLivingWithIndexClient, KnowledgeOfHivStatus, PnsApproach
    """),
    prepare=_transform_contacts,
    renamed=AUDIT_TIMESTAMP_COLUMNS,
    enabled=False,
)

VULNERABLE_CHILDREN = Export(
    name="export_ovc",
    source=support.VULNERABLE_CHILDREN,
    columns=layouts.VULNERABLE_CHILDREN,
    core=names("""
        patientPK, siteCode, patientID, facilityName, visitID, visitDate, facilityId,
        ovcEnrollmentDate, ovcExitReason, exitDate
    """),
    enabled=False,
)

ADOLESCENTS = Export(
    name="export_otz",
    source=_OtzVisitSource(),
    columns=layouts.OTZ,
    core=layouts.OTZ,
    enabled=False,
)


def export_defaulter_tracing(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export defaulter tracing records for a batch's sites, with ``BookingDate`` as a string."""
    return write_export(TRACING, Sources(spark, source_dir), **options)


def export_adherence(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export adherence counselling for a batch's sites, with decoded items and a score band."""
    return write_export(ADHERENCE, Sources(spark, source_dir), **options)


def export_contacts(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export every contact listed at a batch's sites, with the answers decoded."""
    return write_export(CONTACTS, Sources(spark, source_dir), **options)


def export_ovc(
    spark: SparkSession, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export orphans and vulnerable children (OVC) visits for a batch's sites."""
    return write_export(VULNERABLE_CHILDREN, Sources(spark, source_dir), **options)


def export_adolescent_visits(
    register_df: DataFrame, source_dir: str, **options: Unpack[ExportOptions]
) -> DataFrame:
    """Export adolescent programme visits for a batch's sites from a caller-supplied register.

    Rows are deduplicated by visit, keeping the most recently created. The register must have
    ``PatientPK``, ``SiteCode`` and ``VisitID`` columns; other missing columns are exported as null.
    """
    sources = Sources(register_df.sparkSession, source_dir).replacing(
        adolescent_visits=register_df
    )
    return write_export(ADOLESCENTS, sources, **options)
