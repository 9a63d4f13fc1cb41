"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from careloom.exports.scoping import build_batch_extract
from careloom.extracts.visits import TB_PREVENTION, VISITS
from careloom.refresh.changes import TABLE_FEEDS
from careloom.settings import Settings
from careloom.sources.catalog import Sources
from tests.clinic import at


@pytest.fixture
def sources(spark, sample_dir):
    return Sources(spark, sample_dir)


def test_watermark_filter_is_pushed_down(sources, plan_of):
    plan = plan_of(TABLE_FEEDS["obs"].changed_since(sources, at("2023-04-24")))
    assert "Or(GreaterThanOrEqual(date_created" in plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_identifier_type_filter_is_pushed_down(sources, plan_of):
    (scan,) = find_table_scans(plan_of(VISITS.rows(sources)), "patient_identifier")
    assert "In(identifier_type" in scan


@pytest.mark.parametrize(
    ("extract", "pushed"), [(VISITS, True), (TB_PREVENTION, False)]
)
def test_batch_filter_is_pushed_down_unless_extract_spans_sites(
    sources, plan_of, extract, pushed
):
    scans = find_table_scans(
        plan_of(build_batch_extract(extract, sources, Settings(), 2)), "hiv_summary"
    )
    (main_scan,) = [scan for scan in scans if re.search("height|on_ipt", scan)]
    assert ("In(location_id" in main_scan) == pushed
