"""Readers and writers for line-oriented UTF-8 text files. Fields are never quoted, escaped or trimmed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    left,
    length,
    monotonically_increasing_id,
    split,
    when,
)
from pyspark.sql.types import StructType

from clickloom.concurrency import map_concurrently
from clickloom.functions.formatting import to_delimited_line
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import running_totals
from clickloom.sources.tables import literal_table
from clickloom.workspace import (
    concatenate_files,
    glob_paths,
    materialize,
    scratch_folder,
)

TAB = "\t"


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on a literal separator, keeping empty fields."""
    return split(line, re.escape(separator), -1)


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF or CRLF files as ``raw_line``, with each line's source file and input split."""
    return with_file_metadata(spark.read.text(path, lineSep="\n"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF or CRLF files as ``(line_id, file_name, raw_line)``, with IDs assigned by ``number_lines``."""
    return number_lines(read_plain_lines(spark, path))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``(file_path, split_start, file_name, raw_line)`` from a batch or streaming text source."""
    return text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        "_metadata.file_name",
        strip_carriage_return(col("value")).alias("raw_line"),
    )


def number_lines(raw_lines: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive line IDs in file path order. The input must come directly from a file scan.

    A line's ID is its position in its input split plus the line counts of all preceding splits. IDs are therefore
    independent of how Spark splits or orders the files, and the lines never need sorting.
    """
    split_keys = ["file_path", "split_start"]
    lines = materialize(raw_lines.withColumn("arrival", monotonically_increasing_id()))
    sizes = lines.groupBy(split_keys).agg(
        F.min("arrival").alias("first"), count("*").alias("size")
    )
    offsets = running_totals(sizes, split_keys, {"end": "size"}).selectExpr(
        *split_keys, f"end - size - first + {start} AS shift"
    )
    return join_lookup(lines, offsets, split_keys).selectExpr(
        "arrival + shift AS line_id", "file_name", "raw_line"
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str | StructType, separator: str = TAB
) -> DataFrame:
    """Read headerless delimited files. Fields that are missing or cannot be cast to their type become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = spark.read.text(path).select(
        split_fields(col("value"), separator).alias("fields")
    )
    return fields.select(
        *(
            get("fields", position).try_cast(field.dataType).alias(field.name)
            for position, field in enumerate(struct)
        )
    )


def write_lines(
    df: DataFrame, line: Column | str, path: str, split_by: Sequence[str] = ()
) -> None:
    """Write one line per row, partitioned by ``split_by``, overwriting any existing output."""
    writer = (
        df.select(line, *split_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*split_by).text(path)


def write_delimited(df: DataFrame, path: str, separator: str = TAB) -> None:
    """Write all columns as headerless delimited lines."""
    write_lines(df, to_delimited_line(df.schema, separator), path)


def export_delimited(df: DataFrame, path: str, separator: str = TAB) -> DataFrame:
    """Write delimited lines and read them back, so that ``df`` is computed only once."""
    write_delimited(df, path, separator)
    return read_delimited(df.sparkSession, path, df.schema, separator)


def write_report(spark: SparkSession, rows: Iterable[Sequence], path: str) -> None:
    """Write a small set of metrics to a single tab-separated file."""
    lines = [(TAB.join(map(str, row)),) for row in rows]
    write_lines(literal_table(spark, lines, "line string").coalesce(1), "line", path)


def write_submission(
    materialized_df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    header: Sequence[str] = (),
) -> None:
    """Write the ID ``columns`` of a materialized table to a single sorted CSV file in the directory ``path``.

    Rows are sorted and written in parallel, then the part files are streamed into one, so this scales to any size.
    """
    spark = materialized_df.sparkSession
    parts_dir = f"{scratch_folder(materialized_df.sparkSession)}/parts"
    write_delimited(materialized_df.orderBy(*order).select(*columns), parts_dir, ",")
    header_line = ",".join(header) + "\n" if header else ""
    concatenate_files(
        spark, sorted_parts(spark, parts_dir), f"{path}/part-00000.csv", header_line
    )


def write_long_lines(segments: DataFrame, key: str, separator: str, path: str) -> None:
    """Write one line per ``key`` by concatenating its ``piece`` values in ``segment`` order, from 0 to ``last``.

    Lines are never assembled in memory. Each multi-segment line is written in parallel as sorted part files, which
    are then streamed into one file for that line.
    """
    spark = segments.sparkSession
    scratch_dir = scratch_folder(segments.sparkSession)
    write_lines(segments.filter("last = 0"), "piece", path)
    if segments.filter("last > 0").isEmpty():
        return
    for name, condition, terminator in (
        ("heads", "segment < last", separator),
        ("tails", "segment = last", "\n"),
    ):
        sorted_df = (
            segments.filter(f"last > 0 AND {condition}")
            .orderBy(key, "segment")
            .select(key, "piece")
        )
        sorted_df.write.partitionBy(key).text(
            f"{scratch_dir}/{name}", lineSep=terminator
        )

    def concatenate_parts(tail_dir: str) -> None:
        partition = tail_dir.rpartition("/")[2]
        parts = [
            *sorted_parts(spark, f"{scratch_dir}/heads/{partition}"),
            *sorted_parts(spark, tail_dir),
        ]
        concatenate_files(
            spark, parts, f"{path}/part-{partition.replace('=', '-')}.txt"
        )

    map_concurrently(
        spark, concatenate_parts, glob_paths(spark, f"{scratch_dir}/tails/{key}=*")
    )


def sorted_parts(spark: SparkSession, directory: str) -> list[str]:
    """List the Spark part files in a directory in partition order."""
    return sorted(
        glob_paths(spark, f"{directory}/part-*"), key=lambda path: (len(path), path)
    )
