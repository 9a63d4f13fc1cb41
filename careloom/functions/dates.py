"""Date and local timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.codes import PROGRAMME_START_DATE, UNKNOWN_DATE_SENTINEL
from careloom.functions.literals import literal
from careloom.settings import start_of_day

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def add_days(timestamp: Column, days: int) -> Column:
    """Add whole days to a timestamp. Unlike ``date_add``, this preserves the time of day."""
    return timestamp + F.expr(f"INTERVAL {days} DAYS")


def to_midnight_timestamp(date: Column) -> Column:
    """Cast a date to a ``timestamp_ntz`` at midnight."""
    return date.cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``, truncating toward zero."""
    return F.extract(F.lit("DAY"), end - start)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and zero or invalid dates."""
    return F.regexp_substr(text, F.lit(ISO_DATE_PATTERN)).try_cast("date")


def replace_sentinel_date(timestamp: Column) -> Column:
    """Replace the sources' unknown-date sentinel with the HIV programme start date."""
    is_sentinel = timestamp == literal(start_of_day(UNKNOWN_DATE_SENTINEL))
    return F.when(is_sentinel, literal(start_of_day(PROGRAMME_START_DATE))).otherwise(
        timestamp
    )


def sunday_year_week(date: Column) -> Column:
    """Return the Sunday-start week as ``yyyyww``, with week 1 from the year's first Sunday."""
    sunday = F.next_day(F.date_sub(date, 7), "Sunday")
    return (F.year(sunday) * 100 + F.ceil(F.dayofyear(sunday) / 7)).cast("int")
