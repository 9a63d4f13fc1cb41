"""Tests for end-to-end jobs: published tables, failure handling and recovery."""

import os
from dataclasses import replace
from datetime import date

import pytest
from careloom.extracts.mother_child import INFANTS, MOTHER_BABY_PAIRS
from careloom.extracts.patients import PATIENTS
from careloom.plans.export_pack import export_pack, apply_export_switches
from careloom.plans.period import period_snapshot_build
from careloom.quality.validation import care_docket_validation
from careloom.settings import Period
from careloom.storage.warehouse import Warehouse
from tests.clinic import at, values, visit, write_table


def get_name(item):
    return item.name


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return Warehouse(spark, tmp_path_factory.mktemp("built"))


def test_export_switches_enable_exports_and_reject_unknown_names():
    enabled_by_name = {
        export.name: export.enabled
        for export in apply_export_switches({"export_ipt": True})
    }
    assert enabled_by_name["export_ipt"] and not enabled_by_name["export_ovc"]
    with pytest.raises(ValueError, match="export_typo"):
        apply_export_switches({"export_typo": True})


def test_new_period_overwrites_previous_snapshot(spark, clinic, warehouse):
    visit_rows = [
        visit(1, 1, "2021-06-01", rtc_date=at("2021-07-01")),
        visit(2, 2, "2022-06-01"),
    ]
    source_dir = clinic(hiv_summary=visit_rows)
    target_dir = warehouse.folder.path
    previous_period = Period(date(2021, 5, 1), date(2022, 4, 30))
    period_snapshot_build(spark, source_dir, target_dir, previous_period)
    assert values(
        period_snapshot_build(spark, source_dir, target_dir), "person_id"
    ) == [2]
    assert warehouse.table("ltfu_details").read().isEmpty()
