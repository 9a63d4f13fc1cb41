"""Numeric parsing, rounding and formatting. Invalid input yields null instead of failing a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions.literals import literal

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string (no spaces, plus sign, exponent or unit) as a double."""
    return F.regexp_substr(text, F.lit(rf"\A{DECIMAL_PATTERN}\z")).try_cast("double")


def parse_leading_integer(text: Column) -> Column:
    """Parse the leading integer of a string such as ``40 copies``."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+")).try_cast("int")


def round_to_int(number: Column | str) -> Column:
    """Round to the nearest int, with ties away from zero. Returns null on overflow."""
    return F.round(number).try_cast("int")


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to four decimals; null if ``total`` is 0."""
    percentage = F.try_divide(
        (count * 100).cast("decimal(18,0)"), total.cast("decimal(16,0)")
    )
    return F.round(percentage, 4).cast("decimal(10,4)")


def format_plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with no exponent or trailing ``.0``."""
    text = number.cast("string")
    # Older JVMs format some doubles with excess digits, but strings this short are unaffected.
    is_short_decimal = text.rlike(r"\A[^E]{1,16}\z")
    return F.when(is_short_decimal, F.regexp_replace(text, r"\.0\z", "")).when(
        number.isNotNull(),
        _expand_scientific_notation(_format_shortest_scientific(number)),
    )


def _format_shortest_scientific(number: Column) -> Column:
    formats = literal([f"%.{precision}e" for precision in range(17)])
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, number))
    return F.get(F.filter(candidates, lambda text: text.cast("double") == number), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Shift the decimal point by zero-padding, since no decimal type covers a double's range."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.regexp_replace(scientific, r"e.*|[-.]", "")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    fixed_point = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    sign = F.regexp_extract(scientific, r"\A-?", 0)
    return F.concat(sign, F.regexp_replace(fixed_point, r"\.?0*\z", ""))
