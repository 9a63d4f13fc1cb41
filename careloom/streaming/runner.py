"""Helpers to read a source table as a stream and write a stream to a published table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careloom.operators.shaping import create_empty_df
from careloom.sources.schemas import SCHEMAS
from careloom.storage.table import Table

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def read_table_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of incoming Parquet files as a stream, using a source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_foreach_batch_query(
    stream_df: DataFrame,
    table: Table,
    columns: Mapping[str, str],
    process_batch: Callable[[DataFrame, int], None],
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its id to ``process_batch``.

    The checkpoint is stored in the table's folder, so a new query resumes where the last one
    stopped. Spark may replay the last batch, so ``process_batch`` must update the table in a single
    idempotent write. A missing table is created empty with the given ``columns``. A table with
    large patches is compacted at startup, so full compaction never delays a batch.
    """
    if not table.exists():
        table.publish(create_empty_df(stream_df.sparkSession, columns))
    table.compact_if_due()
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (table.folder / "stream_progress").path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
