"""UTC timestamp, date and period helpers, independent of the session time zone."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
)

from ledgermart.constants import DEFAULT_AS_OF

log = logging.getLogger(__name__)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def resolve_as_of(as_of: datetime) -> datetime:
    """Return the run's as-of time in UTC, logging a warning if the default is used.

    Time windows have no upper bound, so omitting `as_of` on newer data would widen them.
    """
    if as_of is DEFAULT_AS_OF:
        log.warning(
            "as_of was not given, so this run is for %s", DEFAULT_AS_OF.isoformat()
        )
    return to_utc(as_of)


def to_seconds(period: timedelta) -> int:
    """Return the length of a period in whole seconds."""
    return int(period.total_seconds())


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit((to_utc(dt) - EPOCH) // MICROSECOND))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / to_seconds(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_seconds(period_index(timestamp, period) * to_seconds(period))


def timestamp_sequence(start_time: Column | str, step: timedelta, count: int) -> Column:
    """Return an array of `count` timestamps, spaced `step` apart and starting at `start_time`."""
    start = unix_seconds(start_time)
    stop = start + (count - 1) * to_seconds(step)
    return transform(sequence(start, stop, lit(to_seconds(step))), timestamp_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def age_seconds(timestamp: Column | str, as_of: datetime) -> Column:
    """Return a timestamp's age at `as_of` in seconds, rounded half away from zero."""
    return F.round(seconds_between(timestamp, timestamp_lit(as_of))).cast("bigint")


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def holds(self, timestamp: Column, lookback: timedelta = timedelta(0)) -> Column:
        """Build a predicate matching timestamps in the range or at most `lookback` before it."""
        in_range = lit(True)
        if self.first:
            in_range &= timestamp >= timestamp_lit(_midnight(self.first) - lookback)
        if self.last:
            in_range &= timestamp < timestamp_lit(_midnight(self.last) + DAY)
        return in_range


def last_full_date(as_of: datetime) -> date:
    """Return the latest complete UTC date at `as_of`."""
    return to_utc(as_of).date() - DAY


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
