"""Treatment analytics: regimen episodes, the viral load cascade and infant outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.extracts.mother_child import PCR_TEST_COLUMNS, get_current_infants
from careloom.functions.numbers import percent
from careloom.operators import anchors
from careloom.operators.intervals import join_as_of
from careloom.operators.observations import exclude_voided, filter_by_encounter_type
from careloom.operators.reduce import VISIT_ORDER, deduplicate_visits, earliest_non_null
from careloom.operators.timelines import (
    Timelines,
    next_value,
    previous_value,
    running_count,
)
from careloom.records.labs import result_series
from careloom.records.regimens import drugs, with_regimen_names
from careloom.settings import Settings
from careloom.sources.catalog import Sources

# Minimum days after a high viral load for a result to count as the repeat test.
MIN_REPEAT_TEST_DAYS = 90
# Maximum days before the birth for a mother's viral load to be attributed to the pregnancy.
PREGNANCY_LOOKBACK_DAYS = 365

REGIMEN_CHANGE_TYPE_SQL = """
    CASE
        WHEN episode = 1 THEN 'start'
        WHEN line <> before.line THEN 'line_switch'
        ELSE 'substitution'
    END
"""
CASCADE_OUTCOME_SQL = f"""
    CASE
        WHEN repeat_result IS NULL THEN 'no_repeat'
        WHEN repeat_result < {codes.HIGH_VIRAL_LOAD_THRESHOLD} THEN 'suppressed'
        ELSE 'unsuppressed'
    END
"""
MATERNAL_VIRAL_LOAD_SQL = f"""
    CASE
        WHEN person_id IS NULL THEN 'no_mother'
        WHEN latest IS NULL OR datediff(birthdate, latest.measured_at) > {PREGNANCY_LOOKBACK_DAYS}
            THEN 'unknown'
        WHEN latest.value < {codes.HIGH_VIRAL_LOAD_THRESHOLD} THEN 'suppressed'
        ELSE 'high'
    END
"""


def regimen_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each patient's consecutive visits on one regimen into episodes, with the change type.

    Drug order and whitespace are ignored, and a visit with no drugs does not end an episode.
    """
    sources = Sources(spark, source_dir)
    dispensings = (
        deduplicate_visits(sources["hiv_summary"], ["cur_arv_meds", "cur_arv_line"])
        .withColumn(
            "drugs", F.sort_array(F.array_except(drugs("cur_arv_meds"), F.lit([""])))
        )
        .where("size(drugs) > 0")
    )

    def aggregate_episodes(visits: DataFrame) -> DataFrame:
        return visits.groupBy("person_id", "episode").agg(
            earliest_non_null("cur_arv_meds").alias("cur_arv_meds"),
            F.min("encounter_datetime").alias("started_at"),
            F.max("encounter_datetime").alias("last_seen_at"),
            F.count("*").alias("encounters"),
            earliest_non_null("cur_arv_line").alias("line"),
        )

    episodes = (
        Timelines.of(dispensings, sources.hot("hiv_summary"))
        .running(VISIT_ORDER, drugs_before=previous_value("drugs"))
        .running(
            VISIT_ORDER, episode=running_count(F.expr("NOT drugs <=> drugs_before"))
        )
        .transform(aggregate_episodes)
        .running(
            ["episode"],
            ended_at=next_value("started_at"),
            before=previous_value(F.struct("line")),
        )
        .rows()
    )
    return with_regimen_names(
        episodes, sources, {"regimen_name": "cur_arv_meds"}
    ).selectExpr(
        "person_id",
        "int(episode) AS episode",
        "regimen_name",
        "started_at",
        "last_seen_at",
        "ended_at",
        "encounters",
        "line",
        f"{REGIMEN_CHANGE_TYPE_SQL} AS change",
    )


def viral_load_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's first high viral load, subsequent counselling days and repeat test.

    A high result requires counselling and a repeat test at least 90 days later. The cascade shows at
    which step patients drop out. If there is no repeat test, all later counselling days are counted.
    """
    sources = Sources(spark, source_dir)
    viral_loads = result_series(sources["flat_lab_obs"], "viral_load")
    first_high = (
        viral_loads.where(f"value >= {codes.HIGH_VIRAL_LOAD_THRESHOLD}")
        .groupBy("person_id")
        .agg(anchors.first_of_all().alias("high"))
        .selectExpr(
            "person_id", "high.measured_at AS high_at", "high.value AS high_result"
        )
    )
    is_repeat_test = f"datediff(measured_at, high_at) >= {MIN_REPEAT_TEST_DAYS}"
    test_pairs = (
        anchors.with_anchors(viral_loads, first_high, sources.hot("flat_lab_obs"))
        .groupBy(*first_high.columns)
        .agg(anchors.first_of_all(is_repeat_test).alias("repeat"))
        .selectExpr(
            *first_high.columns,
            "repeat.measured_at AS repeat_at",
            "repeat.value AS repeat_result",
        )
    )
    # Deduplicating by day bounds the rows per person, regardless of how many forms they have.
    counselling_days = (
        filter_by_encounter_type(
            exclude_voided(sources["encounter"]), codes.COUNSELLING
        )
        .selectExpr(
            "patient_id AS person_id", "CAST(encounter_datetime AS DATE) AS day"
        )
        .distinct()
    )
    is_between_tests = "datediff(day, high_at) >= 0 AND (repeat_at IS NULL OR datediff(repeat_at, day) >= 0)"
    return (
        test_pairs.join(counselling_days, "person_id", "left")
        .groupBy(*test_pairs.columns)
        .agg(F.expr(f"count_if({is_between_tests}) AS sessions"))
        .selectExpr(
            *first_high.columns,
            "sessions",
            "repeat_at",
            "repeat_result",
            f"{CASCADE_OUTCOME_SQL} AS outcome",
        )
    )


def infant_outcomes(
    spark: SparkSession, source_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count exposed, tested and positive infants by site and maternal viral load.

    The maternal viral load is the latest result in the year up to the birth. An infant counts as
    tested if any PCR result is conclusive, and as positive if any is positive.
    """
    sources = Sources(spark, source_dir)
    pcr_columns_sql = f"({', '.join(PCR_TEST_COLUMNS)})"
    birthdates = sources["person"].selectExpr("person_id AS PatientPK", "birthdate")
    infants_by_mother = (
        get_current_infants(sources, settings, ["mother_person_id", *PCR_TEST_COLUMNS])
        .join(birthdates, "PatientPK", "left")
        .selectExpr(
            "mother_person_id AS person_id",
            "PatientPK",
            "SiteCode",
            "birthdate",
            f"{codes.POSITIVE} IN {pcr_columns_sql} AS any_positive",
            f"{codes.NEGATIVE} IN {pcr_columns_sql} AS any_negative",
        )
    )
    with_viral_load = join_as_of(
        infants_by_mother,
        "PatientPK",
        "birthdate",
        result_series(sources["flat_lab_obs"], "viral_load").distinct(),
        "CAST(measured_at AS DATE)",
        tiebreak=["measured_at", "value"],
        hot=sources.hot("infant_summary", "mother_person_id")
        | sources.hot("flat_lab_obs"),
    )
    return (
        with_viral_load.groupBy(
            "SiteCode", F.expr(f"{MATERNAL_VIRAL_LOAD_SQL} AS maternal_load")
        )
        .agg(
            F.count("*").alias("infants"),
            F.expr("count_if(any_positive OR any_negative) AS tested"),
            F.expr("count_if(any_positive) AS positive"),
        )
        .withColumn("positive_percent", percent(F.col("positive"), F.col("tested")))
    )
