"""The run date: the business date a job loads, given as 'MM/dd/yyyy'.

Jobs take the run date as a parameter and stamp it on rows as three strings
(year 'YYYY', month 'MM', day 'DD'). It is parsed once on the driver, so rows
receive literals that Catalyst folds into the plan.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

_MDY = re.compile(r"^(\d{2})/(\d{2})/(\d{4})$")


@dataclass(frozen=True)
class RunDate:
    day: _dt.date

    @classmethod
    def parse(cls, value: "str | _dt.date | _dt.datetime | RunDate") -> "RunDate":
        """Accept 'MM/dd/yyyy' text (a real, zero-padded date) or a date."""
        if isinstance(value, RunDate):
            return value
        if isinstance(value, _dt.datetime):
            return cls(value.date())
        if isinstance(value, _dt.date):
            return cls(value)
        m = _MDY.match(str(value))
        if not m:
            raise ValueError(f"run date must be MM/dd/yyyy, got {value!r}")
        month, day, year = (int(g) for g in m.groups())
        return cls(_dt.date(year, month, day))

    @property
    def year(self) -> str:
        return f"{self.day.year:04d}"

    @property
    def month(self) -> str:
        return f"{self.day.month:02d}"

    @property
    def dom(self) -> str:
        """Day of the month, 'DD'."""
        return f"{self.day.day:02d}"

    @property
    def mdy(self) -> str:
        return f"{self.month}/{self.dom}/{self.year}"

    def partition_suffix(self) -> str:
        return f"year={self.year}/month={self.month}/date={self.dom}"

    def __str__(self) -> str:
        return self.mdy


def today_run_date() -> RunDate:
    """Today's UTC date, taken once."""
    return RunDate(_dt.datetime.now(_dt.timezone.utc).date())
