"""Approximate dashboard metrics from mergeable sketches, whose size is independent of site size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codebooks import LAB_TESTS
from careloom.functions.decode import decode_codes
from careloom.functions.literals import sql_list
from careloom.operators.observations import exclude_voided
from careloom.operators.sites import attach_site
from careloom.sources.catalog import Sources

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

SITE_OR_ALL = "coalesce(CAST(SiteCode AS STRING), 'all') AS site"


def approx_patients_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count encounters and estimate distinct patients by month, year and all time.

    Results are per site and overall. HyperLogLog sketches are built once per site and month, then
    merged for the coarser rollups.
    """
    sources = Sources(spark, source_dir)
    monthly_sketches = (
        attach_site(exclude_voided(sources["encounter"]), sources["site_location"])
        .groupBy(
            "SiteCode",
            F.expr("trunc(CAST(encounter_datetime AS DATE), 'month') AS month"),
        )
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    periods_sql = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        monthly_sketches.withColumn("period", F.expr(periods_sql))
        .groupingSets([["SiteCode", "period"], ["period"]], "SiteCode", "period")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .selectExpr(SITE_OR_ALL, "period", "encounters", "patients")
    )


def approx_lab_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lab test's result count and approximate percentiles, per site and overall.

    Each percentile is an observed value, and results are attributed to the site that recorded them.
    Outliers and duplicates are kept, so that sites with data quality problems stand out.
    """
    sources = Sources(spark, source_dir)
    lab_results = (
        exclude_voided(sources["obs"])
        .where(f"concept_id IN {sql_list(LAB_TESTS)}")
        .where("abs(value_numeric) < double('Infinity')")
    )
    quantiles = F.percentile_approx(
        "value_numeric", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        attach_site(lab_results, sources["site_location"])
        .groupingSets(
            [["SiteCode", "concept_id"], ["concept_id"]], "SiteCode", "concept_id"
        )
        .agg(F.count("*").alias("results"), quantiles.alias("quantiles"))
        .withColumn("TestName", decode_codes("concept_id", LAB_TESTS))
        .selectExpr(
            SITE_OR_ALL,
            "TestName",
            "results",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )
