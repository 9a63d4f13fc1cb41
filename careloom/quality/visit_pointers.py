"""Validate the upstream next-clinical-visit pointer, which determines the current visit."""

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.reduce import VISIT_ORDER, deduplicate_visits
from careloom.operators.timelines import Timelines, next_value
from careloom.sources.catalog import Sources

POINTER_ERROR_SQL = """
    CASE
        WHEN recorded_next IS NULL THEN 'not_set'
        WHEN actual_next IS NULL THEN 'dangling'
        ELSE 'wrong_time'
    END
"""


def visit_pointer_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clinical summary rows with an incorrect pointer, along with the expected timestamp.

    A ``dangling`` pointer on a patient's last visit excludes the patient from every extract.
    """
    sources = Sources(spark, source_dir)
    clinical_df = sources["hiv_summary"].where("is_clinical_encounter = 1")
    visits_df = deduplicate_visits(clinical_df, ["next_clinical_datetime_hiv"])
    return (
        Timelines.of(visits_df, sources.hot("hiv_summary"))
        .running(VISIT_ORDER, actual_next=next_value("encounter_datetime"))
        .rows()
        .withColumnRenamed("next_clinical_datetime_hiv", "recorded_next")
        .where("NOT recorded_next <=> actual_next")
        .selectExpr(
            "encounter_id",
            "person_id",
            "recorded_next",
            "actual_next",
            f"{POINTER_ERROR_SQL} AS fault",
        )
    )
