"""Strict parsers for raw text fields. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rpad, try_make_timestamp_ntz, when

# Up to 18 digits always fit in a bigint.
IDENTIFIER_PATTERN = r"[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# The shop logs times as 2014-12-18 09; the news site as 2014年03月21日16:05 or 2014年03月21日.
EVENT_HOUR_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"
PUBLISH_TIME_PATTERN = r"(?!0000)[0-9]{4}年[0-9]{2}月[0-9]{2}日(?:[0-9]{2}:[0-9]{2})?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern``, otherwise return null."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_identifier(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits, with no sign or whitespace."""
    return parse_as(text, IDENTIFIER_PATTERN, "long")


def parse_event_hour(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH`` timestamp with a valid date and an hour from 00 to 23."""
    return when(is_full_match(text, EVENT_HOUR_PATTERN), _parse_local_timestamp(text))


def parse_publish_time(text: Column) -> Column:
    """Parse a publish timestamp in 24-hour format. Date-only values default to midnight."""
    return when(is_full_match(text, PUBLISH_TIME_PATTERN), _parse_local_timestamp(text))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity). Nulls stay null."""
    return F.abs(number) < float("inf")


def _parse_local_timestamp(text: Column) -> Column:
    """Parse year, month, day, hour and minute at the offsets all accepted formats share. Missing fields are 0."""
    padded = rpad(text, len("yyyy-MM-dd HH:mm"), "0")
    positions = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    parts = [padded.substr(start, width).try_cast("int") for start, width in positions]
    return try_make_timestamp_ntz(*parts, lit(0))
