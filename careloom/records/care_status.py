"""Derive each patient's home site and care status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.clinical import (
    STATUS_INPUT_COLUMNS,
    care_status,
    days_late,
    due_date,
)
from careloom.functions.literals import literal
from careloom.operators.reduce import get_latest_clinical_visit
from careloom.operators.shaping import names
from careloom.operators.sites import HOME_SITE_INPUTS, attribute_home_site
from careloom.settings import Settings
from careloom.sources.catalog import Sources

# Summary columns read by ``classify_care_status``, and the output columns of the status table.
CLASSIFY_INPUTS = (*STATUS_INPUT_COLUMNS, *HOME_SITE_INPUTS)
STATUS_COLUMNS = names(
    "PatientPK, VisitID, SiteCode, FacilityName, DueDate, DaysLate, StatusAtCCC"
)


def classify_care_status(
    current_visits_df: DataFrame, site_location_df: DataFrame, settings: Settings
) -> DataFrame:
    """Add the home site and month-end care status to each person's current visit."""
    month_end = literal(settings.month_end)
    return (
        attribute_home_site(current_visits_df, site_location_df)
        .withColumnsRenamed({"person_id": "PatientPK", "encounter_id": "VisitID"})
        .withColumns(
            {
                "DueDate": due_date(),
                "DaysLate": days_late(month_end),
                "StatusAtCCC": care_status(month_end),
            }
        )
    )


def get_current_visits(
    sources: Sources, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Return each patient's current summary row with the given columns."""
    return get_latest_clinical_visit(
        sources["hiv_summary"], columns, settings.trust_visit_pointer
    )


def patient_care_status(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each patient's current visit, home site, days overdue and status at month end.

    A patient is active up to 28 days past the due date, a defaulter up to 90 days, and lost to
    follow-up after that. Patients whose current visit has no site or no known home clinic are
    excluded.
    """
    sources = Sources(spark, source_dir)
    current_visits_df = get_current_visits(sources, settings, CLASSIFY_INPUTS)
    return classify_care_status(
        current_visits_df, sources["site_location"], settings
    ).select(*STATUS_COLUMNS)


def site_status_counts(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count patients by site and care status (active, defaulter, lost, transferred or dead)."""
    patients_df = patient_care_status(spark, source_dir, settings)
    return patients_df.groupBy("SiteCode", "StatusAtCCC").agg(
        F.count("*").alias("patients")
    )
