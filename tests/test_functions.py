"""Tests for column expressions, using boundary cases and pure-Python reference implementations."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careloom import codebooks
from careloom.functions import clinical, packed
from careloom.functions.dates import parse_iso_date, sunday_year_week
from careloom.functions.decode import bucketize_scores
from careloom.functions.literals import literal
from careloom.functions.numbers import (
    parse_leading_integer,
    percent,
    format_plain_decimal,
    round_to_int,
)
from careloom.operators.observations import parse_packed_obs
from careloom.records.findings import add_tb_findings, family_planning_label
from careloom.settings import Period, month_end
from tests.clinic import at, create_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on each input row."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            result[0]
            for result in create_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that checks an expression against a mapping of inputs to expected values."""

    def assert_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return assert_cases


@pytest.fixture(scope="module")
def read(spark):
    """Return a helper that parses a packed obs string and evaluates expressions on it."""

    def parse_and_select(text, *expressions):
        parsed_df = parse_packed_obs(create_df(spark, [(text,)], "obs string"))
        return tuple(parsed_df.select(*expressions).first())

    return parse_and_select


def scan_packed_entries(text: str) -> list[tuple[str, str]]:
    """Parse a packed obs string into (concept, value) pairs, scanning character by character."""
    entries, position = [], 0
    while position < len(text):
        concept, separator, rest = text[position + 2 :].partition("=")
        value, terminator, _ = rest.partition("!!")
        is_concept = concept.isascii() and concept.isdigit() and concept[0] != "0"
        if (
            text.startswith("!!", position)
            and is_concept
            and len(concept) <= 9
            and terminator
        ):
            entries.append((concept, value))
            position += len(f"!!{concept}{separator}{value}!!")
        else:
            position += 1
    return entries


# Synthetic fragments for generating deliberately malformed packed obs strings.
FRAGMENT_STRATEGY = st.sampled_from(
    ["!!", "!", "!!12=", "!!112=", "12=", "0", "5", "=", " ## ", "\n", "٣"]
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=14).map("".join), min_size=60, max_size=60
    )
)
def test_packed_obs_parsing_matches_reference_scanner(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "obs string")
    parsed_df = parse_packed_obs(df.withColumn("entries", packed.entries("obs")))
    for text, (entries, joined) in zip(
        texts, parsed_df.select("entries", packed.text(12)).collect()
    ):
        expected = scan_packed_entries(text)
        assert entries == ["=".join(entry) for entry in expected]
        concept_values = [value for concept, value in expected if concept == "12"]
        assert joined == (" ## ".join(concept_values) if concept_values else None)


def test_text_between_entries_is_ignored(read):
    assert read(
        "!!7222=see!!5088=40!!", packed.has_concept(5088), packed.text(7222)
    ) == (False, "see")


def test_long_note_is_not_truncated(read):
    note = "so! " * 200_000
    assert read(
        f"!!7222={note}!! ## !!5088=36.5!!",
        packed.text(7222),
        packed.extract_integer(5088),
    ) == (
        note,
        37,
    )


def test_number_parses_only_first_value(read):
    assert read("!!5088=warm!! ## !!5088=37!!", packed.number(5088)) == (None,)


def test_rule_order_takes_precedence_over_answer_order(read):
    label = family_planning_label()
    assert read("!!374=190!! ## !!7240=5279!!", label) == ("INJECTABLE CONTRACEPTIVES",)
    assert read("!!7240=8134!!", label) == (None,)


def test_codes_require_exact_match(read):
    assert read(
        "!!1573=580!!", packed.extract_label(1573, codebooks.CAUSES_OF_DEATH)
    ) == (None,)


def test_poor_quality_genexpert_sample_is_not_labelled_positive(spark):
    forms_df = parse_packed_obs(
        create_df(spark, [("!!8070=1304!!",), ("!!8070=703!!",)], "obs string")
    )
    results = [row.TestResult for row in add_tb_findings(forms_df).collect()]
    assert results == ["Gene Expert :POOR SAMPLE QUALITY", "Gene Expert :POSITIVE"]


def test_round_to_int(check):
    cases = {
        36.5: 37,
        -2.5: -3,
        0.49999999999999994: 0,
        2147483647.5: None,
        float("inf"): None,
    }
    check(round_to_int("x"), "x double", cases)


def test_parse_leading_integer(check):
    cases = {
        "23.7": 23,
        "40 copies": 40,
        "0": 0,
        "LDL": None,
        "<40": None,
        "9" * 11: None,
    }
    check(parse_leading_integer(F.col("x")), "x string", cases)


def test_percent_rounds_half_up(check):
    cases = {
        (1, 3): Decimal("33.3333"),
        (1, 128): Decimal("0.7813"),
        (10**12, 10**12): Decimal(100),
        (0, 0): None,
    }
    check(percent(F.col("part"), F.col("whole")), "part long, whole long", cases)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=100
    )
)
def test_format_plain_decimal_uses_shortest_round_trip_form(evaluate, random_floats):
    numbers = [
        120.0,
        36.6,
        1e7,
        0.0005,
        2e23,
        -1.5e-7,
        5e-324,
        2.0**-44,
        2.0**60,
        *random_floats,
    ]
    formatted = evaluate(format_plain_decimal(F.col("x")), "x double", numbers)
    for number, text in zip(numbers, formatted):
        assert float(text) == number
        assert len(text) == len(np.format_float_positional(number, trim="-"))


def test_parse_iso_date_returns_null_for_invalid_dates(check):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "0000-00-00": None,
        "2023-2-3": None,
        "2023-02-03\n": None,
    }
    check(parse_iso_date(F.col("x")), "x string", cases)


def test_weeks_start_on_sunday(check):
    days = [date(1995, 1, 1) + timedelta(offset) for offset in range(36 * 366)]
    weeks = {day: int(f"{day - timedelta(day.isoweekday() % 7):%Y%U}") for day in days}
    assert (weeks[date(2022, 1, 1)], weeks[date(2022, 1, 2)]) == (202152, 202201)
    check(sunday_year_week(F.col("x")), "x date", weeks)


def test_scores_between_buckets_use_default_label(check):
    cases = {
        0.25: "Good",
        0.3: "Unknown",
        2.0: "Inadequate",
        2.5: "Unknown",
        None: "Unknown",
    }
    check(
        bucketize_scores(F.col("x"), codebooks.ADHERENCE_BANDS, "Unknown"),
        "x double",
        cases,
    )


def test_care_status_boundaries(check):
    visited_at = at("2023-03-05")
    due_at = at("2023-04-20")
    cases = {
        (visited_at, at("2023-04-02"), None, None): "active",
        (visited_at, at("2023-04-01 00:30"), None, None): "active",
        (visited_at, at("2023-04-01"), None, None): "defaulter",
        (visited_at, at("2023-01-30"), None, None): "defaulter",
        (visited_at, at("2023-01-29"), None, None): "ltfu",
        (visited_at, None, None, None): "active",
        (at("2023-03-04"), None, None, None): "defaulter",
        (visited_at, due_at, at("2023-03-31 23:59"), visited_at): "dead",
        (visited_at, due_at, at("2023-04-01"), None): "active",
        (visited_at, due_at, None, visited_at): "transfer_out",
    }
    schema = ", ".join(
        f"{name} timestamp_ntz" for name in clinical.STATUS_INPUT_COLUMNS
    )
    check(clinical.care_status(literal(date(2023, 4, 30))), schema, cases)


def test_repair_registration_date(check):
    cases = {
        (at("1900-01-01"), at("1980-05-05")): at("1997-01-01"),
        (at("1900-01-01"), at("2000-01-01")): at("2000-01-31"),
        (at("2005-01-01"), at("2006-01-01")): at("2006-01-31"),
        (at("2005-01-01 09:30"), at("2005-01-01")): at("2005-01-01 09:30"),
        (at("1899-12-31"), at("1980-05-05")): None,
        (None, at("1980-05-05")): None,
        (at("2005-01-01"), None): None,
    }
    repaired_date = clinical.repair_registration_date(F.col("enrolled"), F.col("born"))
    check(repaired_date, "enrolled timestamp_ntz, born timestamp_ntz", cases)


@pytest.mark.parametrize(
    "value", ["it's \\n", at("2022-09-11 00:00:00.000001"), {1: "a"}, [0.25]]
)
def test_literals_round_trip(spark, value):
    assert spark.range(1).select(literal(value)).first()[0] == value


def test_month_end():
    assert month_end(date(2024, 3, 15), -1) == date(2024, 2, 29)
    assert month_end(date(2023, 1, 31), -1) == date(2022, 12, 31)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2023, 1, 2), date(2023, 1, 1))
