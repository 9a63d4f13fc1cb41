"""HIV programme business rules for due dates, care status, registration and age."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.codebooks import REGIMEN_LINES
from careloom.codes import PROGRAMME_START_DATE, UNKNOWN_DATE_SENTINEL
from careloom.functions.dates import to_midnight_timestamp, full_days_between, add_days
from careloom.functions.decode import decode_codes
from careloom.functions.literals import literal

# Days from the visit to the due date when the return date is missing.
DEFAULT_SUPPLY_DAYS = 28
# Days from the visit to the reported appointment when the return date is missing.
DEFAULT_APPOINTMENT_DAYS = 21
# Maximum days overdue (inclusive) for the "active" and "defaulter" statuses, respectively.
GRACE_DAYS = 28
DEFAULTER_DAYS = 90
# An implausible date is imputed as this many days after the event it cannot precede.
REGISTRATION_OFFSET_DAYS = 30
PREGNANCY_DAYS = 280

EXIT_STATUSES = ("dead", "ltfu", "transfer_out")

# Summary columns required by ``due_date``, ``days_late`` and ``care_status``.
STATUS_INPUT_COLUMNS = (
    "encounter_datetime",
    "rtc_date",
    "death_date",
    "transfer_out_date",
)


def due_date() -> Column:
    """Return the patient's expected return time for a summary row."""
    return F.coalesce(
        "rtc_date", add_days(F.col("encounter_datetime"), DEFAULT_SUPPLY_DAYS)
    )


def days_late(month_end: Column) -> Column:
    """Return the days overdue at ``month_end`` for a summary row; negative if not yet due."""
    return full_days_between(due_date(), to_midnight_timestamp(month_end))


def care_status(month_end: Column) -> Column:
    """Return the care status at ``month_end``, treating the summary row as the current visit.

    A death or transfer takes effect the following month, so the patient is still reported for the
    month in which it occurred.
    """
    month_start = to_midnight_timestamp(F.trunc(month_end, "month"))
    days_overdue = days_late(month_end)
    return (
        F.when(F.col("death_date") < month_start, "dead")
        .when(F.col("transfer_out_date") < month_start, "transfer_out")
        .when(days_overdue <= GRACE_DAYS, "active")
        .when(days_overdue <= DEFAULTER_DAYS, "defaulter")
        .otherwise("ltfu")
    )


def impute_appointment(appointment_col: str, visit_col: str) -> Column:
    """Return the appointment time, falling back to the default interval after the visit."""
    return F.coalesce(
        appointment_col, add_days(F.col(visit_col), DEFAULT_APPOINTMENT_DAYS)
    )


def impute_last_menstrual_period(edd_col: str) -> Column:
    """Estimate the last menstrual period from the expected delivery date (EDD)."""
    return add_days(F.col(edd_col), -PREGNANCY_DAYS)


def repair_registration_date(enrolled_at: Column, born_at: Column) -> Column:
    """Return the enrolment time, imputing it if it is unknown or precedes the birth date.

    An unknown (sentinel) enrolment date becomes the programme start date for patients born by then.
    Other unknown or invalid dates become ``REGISTRATION_OFFSET_DAYS`` after birth. Returns null if
    either input is null or the enrolment date precedes the sentinel.
    """
    enrolment_date = enrolled_at.cast("date")
    birth_date = born_at.cast("date")
    sentinel_date = literal(UNKNOWN_DATE_SENTINEL)
    programme_start = literal(PROGRAMME_START_DATE)
    is_unknown = enrolment_date == sentinel_date
    return (
        F.when(born_at.isNull() | (enrolment_date < sentinel_date), None)
        .when(
            is_unknown & (birth_date <= programme_start),
            to_midnight_timestamp(programme_start),
        )
        .when(
            is_unknown | (enrolment_date < birth_date),
            add_days(born_at, REGISTRATION_OFFSET_DAYS),
        )
        .otherwise(enrolled_at)
    )


def age_in_years(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in fractional years on ``as_of_date``."""
    return F.datediff(as_of_date, birth_date) / 365.25


def regimen_line_category(line: Column | str, age: Column, adult_age: int) -> Column:
    """Return a label such as ``Adult FirstLine``, or null for a null age or an unknown line."""
    age_group = F.when(age >= adult_age, "Adult ").when(age < adult_age, "Child ")
    return F.concat(age_group, decode_codes(line, REGIMEN_LINES))
