"""Tests for the indicator tables against hand-computed results."""

from datetime import date
from decimal import Decimal

from careloom.reports.indicators import (
    INDICATOR_SCHEMA,
    INDICATOR_TABLE,
    facility_indicators,
    indicator_history,
)
from careloom.settings import Settings
from tests.clinic import values

FEBRUARY = date(2023, 2, 28)
MARCH = date(2023, 3, 31)
APRIL = date(2023, 4, 30)


def month(person_id, end_date, on_art, **overrides):
    base_row = {"person_id": person_id, "end_date": end_date, "location_id": 1}
    return {**base_row, "on_art_this_month": on_art, "status": "Active", **overrides}


MONTHLY_SNAPSHOTS = [
    month(1, MARCH, 1, location_id=3),
    month(1, APRIL, 0, vl_suppressed_12_month_cohort=1),
    month(2, MARCH, 0),
    month(2, APRIL, 1),
    month(3, FEBRUARY, 0),
    month(3, APRIL, 1),
]


def test_transitions_require_previous_month_snapshot(spark, clinic):
    result = facility_indicators(spark, clinic(monthly_snapshot=MONTHLY_SNAPSHOTS))
    assert values(result, "MFL_CODE", "TX_CURR", "TX_ML", "TX_RTT", "TX_PVLS") == [
        (100, 2, 1, 1, Decimal("33.3333")),
        (300, 0, 0, 0, Decimal(0)),
    ]


def test_months_are_configurable_and_previous_values_are_overwritten(
    spark, clinic, warehouse
):
    source_dir = clinic(monthly_snapshot=MONTHLY_SNAPSHOTS)
    target_dir = warehouse.folder.path
    indicators_df = facility_indicators(
        spark, source_dir, target_dir, previous_month=FEBRUARY
    )
    assert values(indicators_df, "TX_ML", "TX_RTT", by="MFL_CODE") == [(0, 1), (0, 0)]

    facility_indicators(spark, source_dir, target_dir, Settings(as_of=date(2023, 5, 2)))
    stored_df = warehouse.table(INDICATOR_TABLE).read()
    assert stored_df.dtypes == list(INDICATOR_SCHEMA.items())
    reset_values = values(stored_df, "TX_CURR", "HTS_TESTED", "EMR_ETL_Refresh")
    assert reset_values == [(0, 0, date(2023, 5, 31))] * 2


def test_indicator_history_overwrites_only_requested_month(spark, clinic, target_dir):
    indicator_history(spark, clinic(monthly_snapshot=MONTHLY_SNAPSHOTS), target_dir)
    corrected_rows = [{**row, "on_art_this_month": 1} for row in MONTHLY_SNAPSHOTS]
    result = indicator_history(
        spark, clinic(monthly_snapshot=corrected_rows), target_dir, month=MARCH
    )
    site_history = values(result.where("MFL_CODE = 100"), "end_date", "TX_CURR")
    assert site_history == [(FEBRUARY, 0), (MARCH, 1), (APRIL, 2)]
