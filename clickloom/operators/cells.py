"""Wide-column data in long format: one row per row key, column family and qualifier."""

from __future__ import annotations

from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

CELL_KEY = ["row_key", "col_family", "qualifier"]
CELL_SCHEMA = (
    "row_key string, col_family string, qualifier string, cell_value string, seq bigint"
)

# Maximum number of keys pushed down as a predicate to Parquet statistics and Bloom filters. Larger sets use a join.
MAX_PUSHED_KEYS = 1_000

# For IN lists longer than this, Parquet checks only the minimum and maximum key against page statistics.
KEYS_PER_PREDICATE = 10


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest put for each cell. Null qualifiers are treated as empty, and empty values are not deletes."""
    return (
        puts.fillna("", ["qualifier"])
        .groupBy(CELL_KEY)
        .agg(max_by("cell_value", "seq").alias("cell_value"), F.max("seq").alias("seq"))
    )


def filter_key_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Filter to row keys in the range ``[start, stop)``, compared in UTF-8 byte order."""
    return cells.filter((col("row_key") >= start) & (col("row_key") < stop))


def find_keys_by_value(
    cells: DataFrame, family: str, qualifier: str, value: str
) -> DataFrame:
    """Return the row keys whose ``family:qualifier`` cell equals ``value``."""
    is_target_column = (col("col_family") == family) & (col("qualifier") == qualifier)
    return cells.filter(is_target_column & (col("cell_value") == value)).select(
        "row_key"
    )


def fetch_rows(
    cells: DataFrame, keys: DataFrame, max_pushed: int = MAX_PUSHED_KEYS
) -> DataFrame:
    """Return all cells for the given distinct row keys."""
    collected_keys = [key for (key,) in keys.select("row_key").take(max_pushed + 1)]
    if len(collected_keys) <= max_pushed:
        predicates = (
            col("row_key").isin(*batch)
            for batch in batched(collected_keys, KEYS_PER_PREDICATE)
        )
        return cells.filter(reduce(or_, predicates, lit(False)))
    return join_lookup(cells, keys.select("row_key"), ["row_key"], "left_semi")


def get_rows(
    cells: DataFrame, requests: DataFrame, max_pushed: int = MAX_PUSHED_KEYS
) -> DataFrame:
    """Return the cells for each requested ``row_key``, plus one row with ``found = false`` for each missing key.

    Keys are deduplicated and matched exactly. A null key never matches.
    """
    keys = materialize(requests.select("row_key").distinct())
    matched_cells = materialize(
        fetch_rows(cells, keys, max_pushed).select(*CELL_KEY, "cell_value")
    )
    missing_keys = keys.join(
        matched_cells.select("row_key").distinct(), "row_key", "left_anti"
    )
    found_rows = matched_cells.selectExpr(
        "row_key", "true AS found", "col_family", "qualifier", "cell_value"
    )
    return found_rows.union(
        missing_keys.selectExpr("row_key", "false", "''", "''", "NULL")
    )
