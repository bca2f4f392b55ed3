"""Upserts, scans and key lookups on the wide-column table, and profiling of the main tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom.operators import cells
from clickloom.operators.tables import split_into_batches, profile_keys, union_all
from clickloom.sources.inputs import read_input
from clickloom.sources.keyed_table import KeyedTable
from clickloom.sources.tables import literal_table
from clickloom.workspace import output_folder

PROFILED_KEYS = {
    "behavior_log": ("user_id", "item_id", "category_id"),
    "item_catalog": ("item_id", "category_id"),
    "news_visits": ("user_id", "news_id"),
    "movie_ratings": ("user_id", "movie_id"),
}


def upsert_cells(
    spark: SparkSession, source: str, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert puts into the wide-column table in batches, keeping the latest value of each cell.

    The highest ``seq`` takes precedence, so batches can arrive in any order and an interrupted run is safe to retry.
    Only key ranges with many accumulated changes are compacted. ``output`` can be the source for scans and gets.
    """
    table = _cell_table(spark, output_folder(spark, output, "upsert_cells"))
    for batch_df in split_into_batches(
        read_input(spark, source, "cell_puts"), "seq", batches
    ):
        table.upsert(cells.get_latest_cells(batch_df))
    table.compact()
    return table.read()


def scan_cells(
    spark: SparkSession,
    source: str,
    *,
    start: str = "4",
    stop: str = "c",
    family: str = "state",
    qualifier: str = "",
    value: str = "live",
) -> DataFrame:
    """Scan a key range and return all cells of the rows where the given column currently equals ``value``.

    ``source`` is the output of ``upsert_cells``; most data outside the range is skipped. A source containing only puts
    is loaded into a new table first.
    """
    range_df = cells.filter_key_range(_read_or_create_cells(spark, source), start, stop)
    return cells.fetch_rows(
        range_df, cells.find_keys_by_value(range_df, family, qualifier, value)
    ).drop("seq")


def get_cell_rows(
    spark: SparkSession,
    source: str,
    *,
    keys: tuple[str, ...] = (),
    key_table: str | None = None,
) -> DataFrame:
    """Look up full rows of the wide-column table by row key, and report missing keys.

    Pass a few ``keys``, or a Parquet ``key_table`` with a ``row_key`` column for bulk lookups.
    See ``scan_cells`` for ``source``.
    """
    keys_df = literal_table(spark, zip(keys), "row_key string")
    if key_table:
        keys_df = keys_df.union(spark.read.parquet(key_table).select("row_key"))
    return cells.get_rows(_read_or_create_cells(spark, source), keys_df)


def profile_tables(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, distinct keys and null keys of the main tables as a post-load data quality check."""
    return union_all(
        profile_keys(read_input(spark, source, table), keys).select(
            lit(table).alias("table_name"), "*"
        )
        for table, keys in PROFILED_KEYS.items()
    )


def _cell_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = StructType.fromDDL(cells.CELL_SCHEMA)
    return KeyedTable(
        spark, f"{folder}/cells", schema, cells.CELL_KEY, precedence=col("seq")
    )


def _read_or_create_cells(spark: SparkSession, source: str) -> DataFrame:
    table = _cell_table(spark, source)
    return table.read() if table.exists() else upsert_cells(spark, source, batches=1)
