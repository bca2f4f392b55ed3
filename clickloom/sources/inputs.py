"""Locate and read job inputs in a source directory.

Any input can be a Parquet table, ``<source>/<table>.parquet``. Inputs that partners deliver as text can instead be
plain files in a subdirectory named after the feed or layout, such as ``<source>/behavior/``. Raw lines may also be
staged in a table with one row per line: ``landing_lines`` for feeds, ``example_lines`` for feature files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom.sources.feature_files import LAYOUTS, Layout, parse_dense, parse_sparse
from clickloom.sources.feeds import FEEDS_BY_TABLE, parse_feed
from clickloom.sources.tables import (
    MAX_FILE_AGE,
    SCHEMAS,
    has_table,
    read_table,
    stream_table,
    table_path,
)
from clickloom.sources.text import with_file_metadata, read_lines, strip_carriage_return
from clickloom.workspace import exists, materialize, stored_bytes

LANDING_TABLE = "landing_lines"
EXAMPLE_TABLE = "example_lines"

# Load a backlog in micro-batches of this many files to limit the work lost to an interruption.
FILES_PER_LOAD = 10_000

logger = logging.getLogger(__name__)


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table, falling back to the valid records in its feed's text files.

    Jobs scan an input more than once, so parsed text is materialized to a scratch table first.
    """
    feed = FEEDS_BY_TABLE.get(table)
    if feed is None or has_table(spark, source, table):
        return read_table(spark, source, table)
    if not exists(spark, f"{source}/{feed.name}"):
        raise FileNotFoundError(
            f"{source} holds neither {table}.parquet nor a folder {feed.name} of text files"
        )
    columns = StructType.fromDDL(SCHEMAS[table]).names
    lines_df = parse_feed(
        read_lines(spark, f"{source}/{feed.name}"), feed
    ).withColumnRenamed("line_id", "seq")
    parsed_df = materialize(lines_df.select("accepted", *columns))
    rejected_count = parsed_df.filter("NOT accepted").count()
    if rejected_count:
        logger.warning(
            "skipped %d malformed lines in %s/%s", rejected_count, source, feed.name
        )
    return parsed_df.filter("accepted").select(columns)


def input_bytes(spark: SparkSession, source: str, table: str) -> int:
    """Return the total size in bytes of the files that ``read_input`` reads, or 0 if there are none."""
    feed = FEEDS_BY_TABLE.get(table)
    is_table = feed is None or has_table(spark, source, table)
    return stored_bytes(
        spark, table_path(source, table) if is_table else f"{source}/{feed.name}"
    )


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``text`` column of the ``documents`` table, falling back to the lines of the files in ``source``."""
    if has_table(spark, source, "documents"):
        return read_table(spark, source, "documents").select("text")
    return spark.read.text(source).toDF("text")


def read_feed_lines(spark: SparkSession, source: str, feed_name: str) -> DataFrame:
    """Read all lines of a feed as ``(line_id, file_name, raw_line)``."""
    if has_table(spark, source, LANDING_TABLE):
        return _select_feed_lines(read_table(spark, source, LANDING_TABLE), feed_name)
    return read_lines(spark, f"{source}/{feed_name}")


def stream_feed_lines(spark: SparkSession, source: str, feed_name: str) -> DataFrame:
    """Stream the lines of a feed, reading each file once. Lines from plain files have no ``line_id`` yet."""
    if has_table(spark, source, LANDING_TABLE):
        return _select_feed_lines(
            stream_table(spark, source, LANDING_TABLE, FILES_PER_LOAD), feed_name
        )
    reader = spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=FILES_PER_LOAD
    )
    return with_file_metadata(reader.text(f"{source}/{feed_name}", lineSep="\n"))


def read_example_lines(spark: SparkSession, source: str, layout: Layout) -> DataFrame:
    """Read a layout's feature file lines as ``(line_id, layout, raw_line)``. IDs are unique across layouts."""
    if has_table(spark, source, EXAMPLE_TABLE):
        return read_table(spark, source, EXAMPLE_TABLE).filter(
            col("layout") == layout.name
        )
    line_id = col("line_id") * len(LAYOUTS) + LAYOUTS.index(layout)
    lines_df = read_lines(spark, f"{source}/{layout.name}")
    return lines_df.select(
        line_id.alias("line_id"), lit(layout.name).alias("layout"), "raw_line"
    )


def load_examples(
    spark: SparkSession, source: str, layout: Layout, dense_width: int | None = None
) -> DataFrame:
    """Load a layout's valid examples, parsed as dense if ``dense_width`` is given and as sparse otherwise.

    The parsed rows are materialized before rejected ones are filtered out, to avoid parsing every line twice.
    """
    lines_df = read_example_lines(spark, source, layout)
    parsed_df = (
        parse_sparse(lines_df, layout)
        if dense_width is None
        else parse_dense(lines_df, layout, dense_width)
    )
    return materialize(parsed_df).filter("accepted").drop("layout", "accepted")


def _select_feed_lines(landing_df: DataFrame, feed_name: str) -> DataFrame:
    return landing_df.filter(col("feed") == feed_name).select(
        "line_id", "file_name", strip_carriage_return(col("raw_line")).alias("raw_line")
    )
