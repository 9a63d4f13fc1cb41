"""Decode drug regimens, which the summary tables store as ``##``-delimited concept IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators.observations import get_names_by_code
from careloom.operators.sizing import broadcast_if_small, materialize_lookup
from careloom.sources.catalog import Sources


def drugs(regimen_col: str) -> Column:
    """Split a regimen into an array of trimmed drug codes, preserving order."""
    return F.expr(f"transform(split({regimen_col}, '##'), piece -> trim(piece))")


def translate(regimens_df: DataFrame, concept_name_df: DataFrame) -> DataFrame:
    """Add ``regimen_name``, the drug names joined by ``+``, to distinct rows with a ``regimen``.

    Codes that do not match a known concept pass through unchanged.
    """
    drug_codes_df = regimens_df.select(
        "*", F.posexplode(drugs("regimen")).alias("position", "code")
    )
    sorted_drugs_sql = (
        "sort_array(collect_list(struct(position, coalesce(name, code) AS drug)))"
    )
    return (
        drug_codes_df.join(
            broadcast_if_small(get_names_by_code(concept_name_df)), "code", "left"
        )
        .groupBy(*regimens_df.columns)
        .agg(F.expr(f"array_join({sorted_drugs_sql}.drug, '+') AS regimen_name"))
    )


def with_regimen_names(
    df: DataFrame, sources: Sources, columns: Mapping[str, str]
) -> DataFrame:
    """Add drug names to summary rows; ``columns`` maps each output column to its regimen column.

    A few regimens cover nearly all visits, so each distinct string is decoded once into a lookup.
    """

    def build_lookup() -> DataFrame:
        exploded_regimen = F.explode(
            F.array("cur_arv_meds", "arv_first_regimen")
        ).alias("regimen")
        distinct_regimens_df = (
            sources["hiv_summary"].select(exploded_regimen).distinct()
        )
        return materialize_lookup(
            translate(distinct_regimens_df, sources["concept_name"]), "regimens"
        )

    lookup_df = sources.once("regimens", build_lookup)
    for output_col, regimen_col in columns.items():
        df = df.join(lookup_df.toDF(regimen_col, output_col), regimen_col, "left")
    return df


def regimen_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct regimen, its drug names and the count of encounters where it was current."""
    sources = Sources(spark, source_dir)
    unpivoted_df = sources["hiv_summary"].selectExpr(
        "stack(2, cur_arv_meds, encounter_id, arv_first_regimen, NULL) AS (regimen, current_at)"
    )
    counts_df = (
        unpivoted_df.where("regimen IS NOT NULL")
        .groupBy("regimen")
        .agg(F.count_distinct("current_at").alias("encounters"))
    )
    decoded_df = translate(counts_df, sources["concept_name"])
    return decoded_df.select("regimen", "regimen_name", "encounters")
