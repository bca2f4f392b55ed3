"""Date arithmetic on local (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. The expressions in this module avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    timestamp_add,
    unix_date,
)

SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
EPOCH_DAY = date(1970, 1, 1)
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a day range cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def before(cls, target: date, length: int) -> DayRange:
        """Return the range of ``length`` days ending the day before ``target``."""
        return cls(target - timedelta(length), target - timedelta(1))

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def next_day(self) -> date:
        return self.last + timedelta(1)

    def days(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.length)]

    def shifted(self, days: int) -> DayRange:
        return DayRange(self.first + timedelta(days), self.last + timedelta(days))

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching ``unix_date``."""
    return (day - EPOCH_DAY).days


def to_epoch_hour(local_ts: Column) -> Column:
    """Return the number of hours since 1970-01-01 00:00, rounded down."""
    return unix_date(local_ts.cast("date")).cast("long") * HOURS_PER_DAY + hour(
        local_ts
    )


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the local timestamp at the start of an epoch hour."""
    return timestamp_add("HOUR", epoch_hour, _epoch())


def epoch_hour_to_day(epoch_hour: Column) -> Column:
    """Convert an epoch hour to an epoch day."""
    return floor(epoch_hour / HOURS_PER_DAY)


def to_local_timestamp(epoch_seconds: Column, zone: str) -> Column:
    """Convert Unix seconds to a local timestamp in ``zone``."""
    offset = _parse_utc_offset(zone)
    if offset is not None:
        return timestamp_add("SECOND", epoch_seconds + offset, _epoch())
    return convert_timezone(
        lit("UTC"), lit(zone), timestamp_add("SECOND", epoch_seconds, _epoch())
    )


def to_epoch_seconds(local_ts: Column, zone: str) -> Column:
    """Convert a local timestamp in ``zone`` to Unix seconds."""
    offset = _parse_utc_offset(zone)
    if offset is not None:
        return (local_ts - _epoch()).cast("long") - offset
    return (convert_timezone(lit(zone), lit("UTC"), local_ts) - _epoch()).cast("long")


def _parse_utc_offset(zone: str) -> int | None:
    """Parse an offset like ``+08:00`` into seconds, or return None. Fixed offsets avoid a per-row zone lookup."""
    try:
        return int(datetime.strptime(zone, "%z").utcoffset().total_seconds())
    except ValueError:
        return None


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
