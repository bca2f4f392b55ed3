"""Column expressions that format fields and lines for text exports."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

DECIMAL_PLACES = 9


def format_decimal(number: Column) -> Column:
    """Format a number rounded half-even to nine places, without exponent or trailing zeros: 30, 0.5, 0.666666667."""
    as_long = number.try_cast("long")
    formatted = call_function(
        "format_number",
        bround(number, DECIMAL_PLACES),
        lit("0." + "#" * DECIMAL_PLACES),
    )
    return when(as_long == number, as_long.cast("string")).otherwise(formatted)


def format_numeric_field(field: StructField) -> Column:
    """Format a numeric column as a string, preserving nulls."""
    column = col(field.name)
    return (
        column.cast("string")
        if isinstance(field.dataType, IntegralType)
        else format_decimal(column)
    )


def sanitize_field(text: Column, separator: str | None = None) -> Column:
    """Replace line breaks and field separators with spaces.

    Few values contain them, and a ``contains`` check is much cheaper than decoding every string for a regex.
    """
    delimiters = ["\r", "\n", separator] if separator else ["\r", "\n"]
    has_delimiter = reduce(or_, map(text.contains, delimiters))
    return when(
        has_delimiter, regexp_replace(text, "|".join(map(re.escape, delimiters)), " ")
    ).otherwise(text)


def to_delimited_line(schema: StructType, separator: str) -> Column:
    """Format a row as a delimited line without quoting or escaping. Nulls become empty fields."""

    def format_field(field: StructField) -> Column:
        column = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        return coalesce(
            sanitize_field(column, separator) if is_string else column.cast("string"),
            lit(""),
        )

    return concat_ws(separator, *map(format_field, schema.fields))


def concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    """Concatenate a group's non-null ``text_col`` values, sorted by ``order_col``."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], separator
    )
