"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.sizing import estimate_input_bytes

# Tables below this size have too few row groups to keep all cores busy.
REPARTITION_MAX_BYTES = 16 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it for parallelism if it is small."""
    return repartition_if_small(read_table(spark, source_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores by its first column. Return a large one as is."""
    if estimate_input_bytes(df) >= REPARTITION_MAX_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, df[0])
