"""Reporting periods."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

# User-supplied date in year-month-day format; zero-padding of month and day is optional.
DATE_ARGUMENT_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_day(text: str) -> date:
    """Read a year-month-day argument, raising ``ValueError`` for anything but a real day."""
    if not re.fullmatch(DATE_ARGUMENT_PATTERN, text):
        raise ValueError(f"expected a day as year-month-day, got {text!r}")
    return date(*map(int, text.split("-")))


@dataclass(frozen=True)
class Period:
    """The date range that a report covers.

    A site is active when its planned end is on or after ``start``. ``end`` only labels the outputs,
    so a cohort that begins after the period is still reported.
    """

    start: date
    end: date

    @property
    def key(self) -> str:
        """The name that outputs are stored under, such as ``20250701_to_20250930``."""
        return f"{self.start.isoformat()}_to_{self.end.isoformat()}".replace("-", "")

    @classmethod
    def from_key(cls, key: str) -> Period:
        """Parse a period from its storage key."""
        return cls(*map(date.fromisoformat, key.split("_to_")))

    @classmethod
    def quarter_of(cls, day: date) -> Period:
        """Return the calendar quarter containing ``day``."""
        start = date(day.year, day.month - (day.month - 1) % 3, 1)
        next_quarter_start = (start + timedelta(days=92)).replace(day=1)
        return cls(start, next_quarter_start - timedelta(days=1))

    @classmethod
    def latest_closed_quarter(cls, today: date) -> Period:
        """Return the calendar quarter before the one containing ``today``."""
        return cls.quarter_of(cls.quarter_of(today).start - timedelta(days=1))

    @classmethod
    def from_arguments(
        cls, start: str | None, end: str | None, today: date | None = None
    ) -> Period:
        """Parse a period from user arguments, defaulting omitted dates to those of the latest closed quarter."""
        default = cls.latest_closed_quarter(today or date.today())
        return cls(
            default.start if start is None else parse_day(start),
            default.end if end is None else parse_day(end),
        )

    def quarters(self) -> list[Period]:
        """Return the calendar quarters that overlap this period, oldest first."""
        quarters = [Period.quarter_of(self.start)]
        while quarters[-1].end < self.end:
            quarters.append(Period.quarter_of(quarters[-1].end + timedelta(days=1)))
        return quarters
