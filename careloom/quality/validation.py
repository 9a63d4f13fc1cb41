"""Validate the published extracts against the warehouse's schema constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.extracts.definition import Extract
from careloom.extracts.screenings import LISTED_FINDINGS
from careloom.functions.literals import sql
from careloom.operators.cohorts import union_all
from careloom.plans.dockets import CARE, build_docket
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from careloom.storage.warehouse import Warehouse

FAILURES_TABLE = "validation_failures"


@dataclass(frozen=True)
class Constraints:
    """A table's non-nullable columns and maximum column lengths (``None`` means no limit)."""

    required: tuple[str, ...] = ()
    lengths: Mapping[str, int | None] = field(default_factory=dict)


# Warehouse schema constraints. The header column limits apply unless a table overrides them.
HEADER_MAX_LENGTHS = {"PatientID": 30, "FacilityName": 100}
SHORT_FACILITY_NAME_LIMIT = {"FacilityName": 50}
CONSTRAINTS = {
    "patient_extract": Constraints(
        ("SiteCode", "RegistrationDate"),
        {
            "Gender": 10,
            "Pkv": 20,
            "Region": 100,
            "Occupation": 100,
            "arv_first_regimen": 200,
            "cur_arv_meds": 200,
        },
    ),
    "visit_extract": Constraints(
        lengths={
            "BP": 50,
            "OI": 200,
            "Adherence": 200,
            "CurrentRegimen": 200,
            "ClinicalNotes": 500,
        }
    ),
    "art_extract": Constraints(
        lengths={
            **SHORT_FACILITY_NAME_LIMIT,
            "Gender": 50,
            "StartRegimen": 50,
            "LastRegimen": 100,
        }
    ),
    "status_extract": Constraints(("FacilityName",), SHORT_FACILITY_NAME_LIMIT),
    "pharmacy_extract": Constraints(lengths={"Drug": 100}),
    "lab_extract": Constraints(("FacilityName", "TestResult"), {"LabReason": 200}),
    "baseline_extract": Constraints(("SiteCode", "PatientID")),
    "ipt_extract": Constraints(
        lengths={**SHORT_FACILITY_NAME_LIMIT, "TestResult": 100}
    ),
    "covid_extract": Constraints(("SiteCode",)),
    "defaulter_tracing_extract": Constraints(
        lengths={"ReasonForMissedAppointment": 30, "CauseOfDeath": 30, "Comments": 250}
    ),
    "depression_extract": Constraints(lengths=SHORT_FACILITY_NAME_LIMIT),
    "adherence_extract": Constraints(("PatientID",)),
    "allergy_chronic_extract": Constraints(
        lengths={
            **SHORT_FACILITY_NAME_LIMIT,
            **dict.fromkeys(["ChronicIllness", *LISTED_FINDINGS], 200),
        }
    ),
    "contact_extract": Constraints(lengths={"PartnerPersonID": 100}),
    "adverse_event_extract": Constraints(
        ("SiteCode", "FacilityID"), {"PatientID": None}
    ),
}


def find_constraint_violations(extract: Extract, df: DataFrame) -> DataFrame:
    """Return one row per extract row and violated constraint, using a single scan."""
    constraints = CONSTRAINTS.get(extract.name, Constraints())
    checks = [
        (column, "missing", f"{column} IS NULL") for column in constraints.required
    ] + [
        (column, "too_long", f"length({column}) > {max_length}")
        for column, max_length in {**HEADER_MAX_LENGTHS, **constraints.lengths}.items()
        if max_length is not None and column in extract.layout
    ]
    violations_sql = ", ".join(
        f"if({predicate}, named_struct('column_name', {sql(column)}, 'problem', {sql(problem)},"
        f" 'length', length(string({column}))), NULL)"
        for column, problem, predicate in checks
    )
    return df.where(" OR ".join(predicate for *_, predicate in checks)).selectExpr(
        f"{sql(extract.name)} AS extract_name",
        "PatientPK",
        f"to_json(struct({', '.join(extract.key)})) AS row_key",
        f"inline(array_compact(array({violations_sql})))",
    )


def validate_care_docket(warehouse: Warehouse) -> DataFrame:
    """Publish the stored extracts' violations for correction and return counts per patient.

    The extracts are not modified. Empty strings count as non-null, and lengths are measured in
    code points without trimming.
    """
    violation_dfs = (
        find_constraint_violations(extract, extract.table(warehouse).read())
        for extract in CARE.extracts
    )
    return (
        warehouse.table(FAILURES_TABLE)
        .publish(union_all(*violation_dfs))
        .groupBy("extract_name", "PatientPK", "column_name", "problem")
        .agg(F.count("*").alias("row_count"), F.max("length").alias("max_length"))
    )


def care_docket_validation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild any stale care extracts, then check all of them for null and over-length values."""
    warehouse = Warehouse(spark, target_dir)
    build_docket(
        CARE, Sources(spark, source_dir), warehouse, settings, keep_current=True
    )
    return validate_care_docket(warehouse)
