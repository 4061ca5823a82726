"""Calendar periods in UTC, independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


class Period(NamedTuple):
    """An inclusive date range. Omitting a bound leaves that side unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a date range such as ``2018-01-01..2018-03-31``."""
        first_day, last_day = map(date.fromisoformat, text.split(".."))
        return cls(first_day, last_day)

    def holds(self, day: Column) -> Column:
        """Build a range predicate that supports pushdown. Nulls match only if no bound is set."""
        in_range = lit(True)
        if self.first_day:
            in_range &= day >= lit(str(self.first_day)).cast("date")
        if self.last_day:
            in_range &= day <= lit(str(self.last_day)).cast("date")
        return in_range


ALL_TIME = Period()


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole ``seconds``-long periods from the Unix epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")
