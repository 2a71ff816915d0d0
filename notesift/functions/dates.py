"""Whole-day date windows over timestamps without a time zone."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

Day = date | str


def parse_day(day: Day) -> date:
    """Convert a date or a YYYY-MM-DD string to a date. Raises ValueError for anything else."""
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a date written as YYYY-MM-DD")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a date: {error}") from error


def midnight(day: date) -> Column:
    """Return 00:00 on `day` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the window ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def of(
        cls,
        start: Day | None = None,
        end: Day | None = None,
        run_date: Day | None = None,
    ) -> "DateWindow":
        """Build a window from `start` to `end`, or else the day before `run_date` (today in UTC)."""
        if start is None and end is None:
            today = (
                datetime.now(UTC).date() if run_date is None else parse_day(run_date)
            )
            start = end = today - timedelta(days=1)
        if start is None or end is None:
            raise ValueError("give both start and end, or neither")
        return cls(parse_day(start), parse_day(end))

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp falls within the window."""
        return (timestamp >= midnight(self.first)) & (
            timestamp < midnight(self.last + timedelta(days=1))
        )

    def split(self, num_chunks: int) -> list["DateWindow"]:
        """Split into contiguous windows ending every `days // num_chunks` days.

        The last window includes the remainder.
        """
        days = (self.last - self.first).days
        if not 1 <= num_chunks <= max(days, 1):
            raise ValueError(
                f"cannot cut {self.first} to {self.last} into {num_chunks} chunks"
            )
        step = timedelta(days=days // num_chunks)
        ends = [self.first + step * i for i in range(1, num_chunks)]
        starts = [self.first, *(end + timedelta(days=1) for end in ends)]
        return [
            DateWindow(*bounds)
            for bounds in zip(starts, [*ends, self.last], strict=True)
        ]
