"""Tests for published tables, the run log, scratch folders and source validation."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from careloom.sources.catalog import SourceError, Sources
from careloom.storage.scratch import create_scratch_folder
from careloom.storage.table import KeyConstraintError, publish_partitioned
from careloom.tuning import MAX_PATCHES, SMALL_TABLE_BYTES
from tests.clinic import at, create_df, values


@pytest.fixture
def visits(spark):
    return lambda *rows: create_df(spark, rows, "visit long, patient long, note string")


@pytest.fixture
def table(warehouse, visits):
    table = warehouse.table("visits", ["visit"])
    table.publish(
        visits((1, 10, "old"), (2, 10, "old"), (3, 20, "old"), (4, 30, "old"))
    )
    return table


def read_table_values(table):
    return values(table.read(), "visit", "patient", "note")


def test_publish_overwrites_table_without_affecting_existing_readers(table, visits):
    snapshot_df = table.read()
    table.publish(visits((9, 90, "new")))
    assert read_table_values(table) == [(9, 90, "new")]
    assert snapshot_df.count() == 4


@pytest.mark.parametrize("keys", [(5, 5), (5, None)])
def test_rejects_duplicate_or_null_keys(table, visits, keys):
    original_rows = read_table_values(table)
    for write in (table.publish, table.upsert):
        with pytest.raises(KeyConstraintError):
            write(visits(*((key, 10, "bad") for key in keys)))
    assert read_table_values(table) == original_rows


def test_failed_write_preserves_table_and_allows_later_writes(spark, table, visits):
    original_rows = read_table_values(table)
    with pytest.raises(PySparkException):
        table.publish(spark.range(3).selectExpr("id AS visit", "1 / id AS note"))
    assert read_table_values(table) == original_rows
    table.upsert(visits((1, 10, "new")))
    assert read_table_values(table) == [(1, 10, "new"), *original_rows[1:]]


def test_replace_is_idempotent_and_preserves_other_patients(spark, table, visits):
    patients_df = create_df(spark, [(10,), (20,)], "patient long")
    for _ in range(2):
        table.replace(patients_df, visits((2, 10, "new"), (5, 10, "new")))
        assert read_table_values(table) == [
            (2, 10, "new"),
            (4, 30, "old"),
            (5, 10, "new"),
        ]


def test_row_reassigned_to_another_patient_is_not_duplicated_or_lost(
    spark, table, visits
):
    table.replace(create_df(spark, [(30,)], "patient long"), visits((3, 30, "moved")))
    table.replace(create_df(spark, [(20,)], "patient long"), visits())
    assert read_table_values(table) == [
        (1, 10, "old"),
        (2, 10, "old"),
        (3, 30, "moved"),
    ]


def test_upsert_writes_only_changed_rows(table, visits):
    table.upsert(visits((1, 10, "new")))
    assert [version.rows().count() for version in table.versions()] == [4, 1]


def test_upsert_rejects_mismatched_columns(table, visits):
    with pytest.raises(ValueError, match="columns"):
        table.upsert(visits((1, 10, "new")).drop("note"))


def test_patches_do_not_read_or_rewrite_base_version(spark, table, visits, tune):
    tune(MAX_PATCHES, 2)
    base_version = table.versions()[0]
    for file in Path(base_version.files.path).glob("*.parquet"):
        file.write_text("deliberately corrupted for this test")
    for _ in range(4):
        table.replace(create_df(spark, [(10,)], "patient long"), visits((1, 10, "new")))
    assert [(version.follows, version.tier) for version in table.versions()] == [
        (0, 0),
        (1, 2),
    ]


def test_merged_patches_preserve_all_deletes(spark, table, visits, tune):
    tune(MAX_PATCHES, 2)
    table.upsert(visits((3, 40, "moved"), (1, 10, "first")))
    table.replace(create_df(spark, [(40,)], "patient long"), visits())
    table.replace(create_df(spark, [(30,)], "patient long"), visits((5, 30, "new")))
    table.upsert(visits((1, 10, "second")))
    assert len(table.versions()) == 2
    assert read_table_values(table) == [
        (1, 10, "second"),
        (2, 10, "old"),
        (5, 30, "new"),
    ]


def test_latest_patch_is_read_without_a_join(spark, table, visits, plan_of):
    table.replace(create_df(spark, [(10,)], "patient long"), visits((3, 10, "moved")))
    plan = plan_of(table.read(), "simple")
    assert plan.index("Union") < plan.index("Join")
    assert plan.count("LeftAnti") == 2
    assert read_table_values(table) == [(3, 10, "moved"), (4, 30, "old")]


def test_compacts_large_patches_without_deleting_files(table, visits, tune):
    table.upsert(visits((1, 10, "first")))
    table.upsert(visits((1, 10, "second")))
    table.compact_if_due()
    assert len(table.versions()) == 3
    tune(SMALL_TABLE_BYTES, 0)
    table.compact_if_due()
    assert len(table.versions()) == 1
    assert read_table_values(table)[0] == (1, 10, "second")
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True] * 3


def test_reader_finds_latest_version_after_old_versions_are_deleted(
    warehouse, table, visits
):
    reader = warehouse.table("visits")
    assert reader.exists()
    for note in ("first", "second"):
        table.publish(visits((1, 10, note)))
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert read_table_values(reader) == [(1, 10, "second")]


def test_partition_without_rows_is_published_as_empty_table(warehouse, visits):
    tables = {patient: warehouse.table(f"patient_{patient}") for patient in (10, 20)}
    publish_partitioned(visits((1, 10, "only")), "patient", tables, warehouse.folder)
    assert values(tables[10].read(), "visit", "note") == [(1, "only")]
    assert tables[20].read().columns == ["visit", "note"]
    assert tables[20].read().isEmpty()


def test_watermark_advances_only_on_successful_run_of_same_version(warehouse):
    run_log = warehouse.run_log
    watermark = at("2022-09-11 00:00:00.000001")
    assert run_log.last_mark("visits_v1") is None
    with run_log.logging("visits_v1", watermark):
        pass
    with pytest.raises(RuntimeError), run_log.logging("visits_v1", at("2023-01-01")):
        raise RuntimeError
    run_log.record("visits_v1", None)
    run_log.record("visits_v2", at("2023-02-01"))
    assert run_log.last_mark("visits_v1") == watermark
    assert run_log.entries().count() == 3


def make_fake_cluster_session(config):
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=config, sparkContext=context)


def test_scratch_folder_is_created_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert create_scratch_folder(session, "work").path.startswith("hdfs:///shared/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_fake_cluster_session({}), "work")


def test_source_validation_reports_all_errors(spark, clinic, tmp_path):
    sites_df = Sources(spark, clinic())["site_location"]
    invalid_df = sites_df.drop("facility").withColumn(
        "mfl_code", sites_df.mfl_code.cast("string")
    )
    sources = Sources(spark, tmp_path / "nowhere").replacing(site_location=invalid_df)
    with pytest.raises(SourceError) as exc_info:
        sources.check(["obs", "site_location"])
    assert str(exc_info.value).split("; ") == [
        "obs is missing",
        "site_location.mfl_code is string, not int",
        "site_location.facility is missing",
    ]
