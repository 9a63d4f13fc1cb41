"""Helpers for running NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from careloom.storage.scratch import create_scratch_folder

ARCHIVE_NAME = "careloom-tasks.zip"
# Spark's default of 10,000 rows per batch suits short records, not whole documents.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Spark rejects a second file with the same name, so concurrent jobs must upload one at a time.
_UPLOAD_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once, and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _UPLOAD_LOCK:
        if not any(
            path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            folder = create_scratch_folder(spark, "code")
            folder.write_file(ARCHIVE_NAME, _zip_library())
            spark.sparkContext.addPyFile((folder / ARCHIVE_NAME).path)


def make_arrow_udf(
    spark: SparkSession, batch_fn: Callable[..., dict], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to a dict matching ``schema``."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(batch_fn(*columns)).to_struct_array()

    prepare_workers(spark)
    return F.arrow_udf(process_batch, schema)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, yielding each once it reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.write(path, path.relative_to(package_dir.parent))
    return buffer.getvalue()
