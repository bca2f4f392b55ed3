"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.workspace import exists

SCHEMAS = {
    "behavior_log": (
        "user_id bigint, item_id bigint, behavior int, user_geohash string, category_id bigint, ts timestamp_ntz"
    ),
    "item_catalog": "item_id bigint, item_geohash string, category_id bigint",
    "excluded_users": "user_id bigint",
    "news_visits": (
        "seq bigint, user_id bigint, news_id bigint, visit_epoch bigint, "
        "news_title string, news_content string, post_text string"
    ),
    "region_terms": "term string, code int",
    "lexicon": "word string, tag string, is_stop boolean",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_epoch bigint",
    "movies": "movie_id bigint, title string, genres string",
    "matrix_entries": "row_id bigint, col_id int, entry_value double",
    "cell_puts": "seq bigint, row_key string, col_family string, qualifier string, cell_value string",
    "landing_lines": "line_id bigint, feed string, file_name string, raw_line string",
    "example_lines": "line_id bigint, layout string, raw_line string",
    "documents": "doc_id bigint, text string",
}

# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def table_path(source: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory: ``<source>/<name>.parquet``."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return exists(spark, table_path(source, name))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Any partition columns come last."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing each file once, including files in subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. The braces make the path a glob, so single-file tables work too.
    return reader.parquet(table_path(source, f"{{{name}}}"), recursiveFileLookup=True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any existing or partial table, and read the result back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def append_batch(
    rows: DataFrame, path: str, batch: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a table idempotently, using its batch ID.

    Each batch has its own subdirectory in each partition. Dynamic partition overwrite replaces only those, so late
    rows never overwrite existing data for their date and replays never create duplicates.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.withColumn("batch", lit(batch)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", [*partition_by, "batch"])


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``append_batch``, with its ``batch`` column; it is empty before the first batch."""
    full_schema = StructType(list(schema)).add("batch", "long")
    return (
        spark.read.schema(full_schema).parquet(path)
        if exists(spark, path)
        else literal_table(spark, [], full_schema)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics whose exact size is known to the planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
