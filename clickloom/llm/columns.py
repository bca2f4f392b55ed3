"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DIGEST_BYTES = 16

MAX_ID = (1 << 63) - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 2 * DIGEST_BYTES))


def text_key() -> Column:
    return digest(text_or_empty()).alias("text_key")


def sortable_id() -> Column:
    """Return ``doc_id`` as a null-safe join and sort key, with nulls ordered last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions in lambdas, so it would otherwise recompute the value per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
