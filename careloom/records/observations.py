"""Convert observations between packed strings and long format (one row per answer)."""

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.observations import pack_obs, unpack_obs
from careloom.sources.catalog import Sources


def pack_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each observation group (a dose, contact or illness) into one packed-string row."""
    return pack_obs(Sources(spark, source_dir)["obs"])


def unpack_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode packed observations into one typed row per answer, preserving repeats and order."""
    return unpack_obs(Sources(spark, source_dir)["flat_obs"])
