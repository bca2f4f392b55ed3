"""Schemas and parsing for partner text feeds, each defined by a delimiter and a list of typed fields."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, size, when

from clickloom.functions.parsing import (
    DECIMAL_PATTERN,
    IDENTIFIER_PATTERN,
    empty_as_null,
    parse_as,
    parse_event_hour,
    parse_identifier,
)
from clickloom.sources.text import TAB, split_fields


def required(text: Column, value: Column) -> Column:
    """Check that the field parsed to a non-null value."""
    return value.isNotNull()


def optional(text: Column, value: Column) -> Column:
    """Check that the field parsed to a non-null value or is empty."""
    return value.isNotNull() | (text == "")


def unchecked(text: Column, value: Column) -> Column:
    """Accept any value without validation."""
    return lit(True)


def verbatim(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Field:
    """A feed field with its parser and the validation rule it must pass for the line to be accepted."""

    name: str
    parse: Callable[[Column], Column]
    is_valid: Callable[[Column, Column], Column] = required


@dataclass(frozen=True)
class Feed:
    """The schema of a delimited text feed: one record per line, with fields in the given order."""

    name: str
    separator: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


BEHAVIOR_FEED = Feed(
    "behavior",
    ",",
    (
        Field("user_id", parse_identifier),
        Field("item_id", parse_identifier),
        Field("behavior", partial(parse_as, pattern="[1-4]", data_type="int")),
        Field("user_geohash", empty_as_null, unchecked),
        Field("category_id", parse_identifier, optional),
        Field("ts", parse_event_hour),
    ),
)

CATALOG_FEED = Feed(
    "catalog",
    ",",
    (
        Field("item_id", parse_identifier),
        Field("item_geohash", empty_as_null, unchecked),
        Field("category_id", parse_identifier, optional),
    ),
)

RATING_FEED = Feed(
    "ratings",
    "::",
    (
        Field("user_id", parse_identifier),
        Field("movie_id", parse_identifier),
        Field(
            "rating",
            partial(parse_as, pattern=r"[0-9]{1,18}(?:\.[0-9]+)?", data_type="double"),
        ),
        Field("rated_epoch", parse_identifier),
    ),
)

MOVIE_FEED = Feed(
    "movies",
    "::",
    (
        Field("movie_id", parse_identifier),
        Field("title", verbatim, unchecked),
        Field("genres", verbatim, unchecked),
    ),
)

VISIT_FEED = Feed(
    "visits",
    TAB,
    (
        Field("user_id", parse_identifier),
        Field("news_id", parse_identifier),
        Field(
            "visit_epoch", partial(parse_as, pattern="[0-9]{1,10}", data_type="long")
        ),
        Field("news_title", verbatim, unchecked),
        Field("news_content", verbatim, unchecked),
        Field("post_text", verbatim, unchecked),
    ),
)

MATRIX_FEED = Feed(
    "matrix",
    TAB,
    (
        Field("row_id", parse_identifier),
        Field("col_id", partial(parse_as, pattern=IDENTIFIER_PATTERN, data_type="int")),
        Field(
            "entry_value",
            partial(parse_as, pattern=DECIMAL_PATTERN, data_type="double"),
        ),
    ),
)

FEEDS_BY_TABLE = {
    "behavior_log": BEHAVIOR_FEED,
    "item_catalog": CATALOG_FEED,
    "movie_ratings": RATING_FEED,
    "movies": MOVIE_FEED,
    "news_visits": VISIT_FEED,
    "matrix_entries": MATRIX_FEED,
}


def parse_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``raw_line``, adding the feed's typed columns and an ``accepted`` flag.

    A line is accepted if it has exactly the expected number of fields and all of them are valid. A rejected line
    has null in every typed column.
    """
    raw_fields = [get("_fields", index) for index in range(len(feed.fields))]
    split_df = lines_df.withColumn(
        "_fields", split_fields(col("raw_line"), feed.separator)
    )
    parsed_df = split_df.withColumns(
        {field.name: field.parse(text) for field, text in zip(feed.fields, raw_fields)}
    )

    checks = [
        field.is_valid(text, col(field.name))
        for field, text in zip(feed.fields, raw_fields)
    ]
    validated_df = parsed_df.withColumn(
        "accepted", reduce(and_, checks, size("_fields").eqNullSafe(len(feed.fields)))
    )
    typed_columns = [
        when(col("accepted"), col(name)).alias(name) for name in feed.columns
    ]
    return validated_df.select(*lines_df.columns, "accepted", *typed_columns)


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed rows with their source file name and line ID."""
    return parsed_df.filter("accepted").drop("accepted", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their raw text."""
    return parsed_df.filter("NOT accepted").select("line_id", "file_name", "raw_line")


def union_accepted_and_rejected(
    accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Union accepted rows and rejected lines, restoring the ``accepted`` flag."""
    return accepted_df.withColumn("accepted", lit(True)).unionByName(
        rejected_df.withColumn("accepted", lit(False)), allowMissingColumns=True
    )
