"""Reduce multi-valued observations to the single label that the warehouse schema allows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codebooks
from careloom.functions import packed
from careloom.operators.observations import filter_by_obs, obs_to_columns
from careloom.sources.catalog import Sources

# Concept IDs of the two family planning questions, and of answers valid only for the first.
FAMILY_PLANNING = 374
FAMILY_PLANNING_PLAN = 7240
FIRST_QUESTION_ONLY = (8134, 5274, 8300, 10956, 10817)

# Concept IDs of examinations and TB tests.
CHEST_EXAM = 1123
GENITOURINARY_EXAM = 1126
CHEST_XRAY = 12
SPUTUM_SMEAR = 307
GENEXPERT = 8070
GENEXPERT_ORDER = 10304

# Maps each result column to its test concept ID, codebook and prefix in ``TestResult``.
TB_RESULTS = {
    "ChestXrayResults": (CHEST_XRAY, codebooks.CHEST_XRAY_RESULTS, "Chest XRay :"),
    "SputumSmearResults": (
        SPUTUM_SMEAR,
        codebooks.SPUTUM_SMEAR_RESULTS,
        "Sputum Smear :",
    ),
    "GeneExpertResults": (GENEXPERT, codebooks.GENEXPERT_RESULTS, "Gene Expert :"),
}
# Label for each test in ``ICFActionTaken``.
TB_ACTIONS = {
    GENEXPERT_ORDER: "Gene Expert | ",
    SPUTUM_SMEAR: "Sputum Smear | ",
    CHEST_XRAY: "Chest Xray ",
}


def family_planning_label() -> Column:
    """Return the highest-priority method across both family planning questions."""
    return packed.decode_priority(
        {
            (question, method): label
            for method, label in codebooks.FAMILY_PLANNING_METHODS.items()
            for question in (FAMILY_PLANNING, FAMILY_PLANNING_PLAN)
            if question == FAMILY_PLANNING or method not in FIRST_QUESTION_ONLY
        }
    )


def exam_labels() -> dict[str, Column]:
    """Return column expressions for the highest-priority chest and genitourinary findings."""
    return {
        "Chest": packed.extract_label(CHEST_EXAM, codebooks.CHEST_FINDINGS),
        "Genitourinary": packed.extract_label(
            GENITOURINARY_EXAM, codebooks.GENITOURINARY_FINDINGS
        ),
    }


def add_tb_findings(df: DataFrame) -> DataFrame:
    """Add each TB test's result, the list of tests performed and the concatenated results."""
    results = {
        name: packed.extract_label(test_id, codebook)
        for name, (test_id, codebook, _) in TB_RESULTS.items()
    }
    actions = (
        F.when(packed.has_concept(test_id), label)
        for test_id, label in TB_ACTIONS.items()
    )
    prefixed_results = (
        F.concat(F.lit(prefix), name) for name, (*_, prefix) in TB_RESULTS.items()
    )
    return df.withColumns(results).withColumns(
        {
            "ICFActionTaken": F.concat_ws("", *actions),
            "TestResult": F.concat_ws("", *prefixed_results),
        }
    )


def family_planning_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the family planning method for each encounter that records one."""
    return _label_encounters(
        Sources(spark, source_dir)["flat_obs"],
        [FAMILY_PLANNING, FAMILY_PLANNING_PLAN],
        {"FamilyPlanningMethod": family_planning_label()},
    )


def exam_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the chest and genitourinary findings for each encounter that records either."""
    flat_obs_df = Sources(spark, source_dir)["flat_obs"]
    return _label_encounters(
        flat_obs_df, [CHEST_EXAM, GENITOURINARY_EXAM], exam_labels()
    )


def tb_test_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the TB tests and results for each encounter that records a TB test."""
    tb_tests_df = filter_by_obs(
        Sources(spark, source_dir)["flat_obs"], [GENEXPERT, *TB_ACTIONS]
    )
    columns = ["encounter_id", "person_id", *TB_RESULTS, "ICFActionTaken", "TestResult"]
    return add_tb_findings(tb_tests_df).select(*columns)


def _label_encounters(
    flat_obs_df: DataFrame, concept_ids: Collection[int], labels: Mapping[str, Column]
) -> DataFrame:
    labelled_df = obs_to_columns(filter_by_obs(flat_obs_df, concept_ids), labels)
    matched_df = labelled_df.dropna(how="all", subset=list(labels))
    return matched_df.select("encounter_id", "person_id", *labels)
