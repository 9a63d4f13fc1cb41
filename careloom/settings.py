"""Run configuration: reporting dates and labels.

Results never depend on the system clock: the same sources and settings always give the same rows.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, time


def month_end(day: date, offset_months: int = 0) -> date:
    """Return the last day of the month that is ``offset_months`` (possibly negative) from ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset_months, 12)
    return date(year, month + 1, monthrange(year, month + 1)[1])


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class Settings:
    """Configuration for building the extracts.

    Attributes:
        as_of: Any day of the reporting month. Care status is evaluated at that month's end.
        run_at: The timestamp written to ``DateCreated``. Defaults to midnight of ``as_of``.
        emr: The name of the medical record system in the warehouse.
        project: The name of the reporting programme in the warehouse.
        snapshot_month: The month of the frozen snapshot used to date exits from care.
        covid_since: The date the COVID assessment form was introduced.
        mnch_since: Mothers and infants whose last visit was entered before this date are excluded.
        adult_age: The minimum age at which a regimen is classified as adult.
        trust_visit_pointer: Whether the upstream next-visit pointer identifies the current visit.
            Disable this for partially loaded summaries, whose pointers reference missing rows.
    """

    as_of: date = date(2023, 4, 30)
    run_at: datetime | None = None
    emr: str = "EMR"
    project: str = "HIV Programme"
    snapshot_month: date = date(2022, 4, 30)
    covid_since: date = date(2022, 4, 1)
    mnch_since: date = date(2013, 1, 1)
    adult_age: int = 25
    trust_visit_pointer: bool = True

    @property
    def month_start(self) -> date:
        """The first day of the reporting month."""
        return self.as_of.replace(day=1)

    @property
    def month_end(self) -> date:
        """The last day of the reporting month."""
        return month_end(self.as_of)

    @property
    def stamp(self) -> datetime:
        """The ``DateCreated`` timestamp for rows built by this run."""
        return self.run_at or start_of_day(self.as_of)


@dataclass(frozen=True)
class Period:
    """A reporting period from 00:00 on ``start`` to 00:00 on ``end``, inclusive."""

    start: date = date(2022, 5, 1)
    end: date = date(2023, 4, 30)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}"
            )
