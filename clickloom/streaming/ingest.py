"""Incremental ingestion of text feeds. Each file is loaded exactly once, even across restarts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clickloom.concurrency import run_concurrently
from clickloom.sources.feeds import (
    FEEDS_BY_TABLE,
    accepted_rows,
    union_accepted_and_rejected,
    parse_feed,
    rejected_lines,
)
from clickloom.sources.inputs import stream_feed_lines
from clickloom.sources.tables import (
    append_batch,
    literal_table,
    read_batches,
    table_path,
)
from clickloom.sources.text import number_lines
from clickloom.streaming.runner import process_batches

LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"


def load_deliveries(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    derived: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Ingest new files from a table's feed, and return all lines loaded so far.

    Under ``output``, accepted lines are written to the table with the ``derived`` columns added, rejected lines to
    ``quarantine/<feed>`` with their raw text, and per-file counts of both to ``receipts/<feed>``.
    """
    feed, derived = FEEDS_BY_TABLE[table], dict(derived or {})
    target_path = table_path(output, table)
    quarantine_path = f"{output}/quarantine/{feed.name}"
    audit_path = f"{output}/receipts/{feed.name}"
    empty_df = parse_feed(literal_table(spark, [], LINE_SCHEMA), feed)

    def assign_line_ids(lines: DataFrame, batch_id: int) -> DataFrame:
        """Assign IDs to plain text lines in file path order, continuing from previous batches."""
        audit_log = read_batches(
            spark, audit_path, _summarize_files(empty_df).schema
        ).filter(col("batch") < batch_id)
        first_id = (audit_log.agg(F.max("last_line_id")).first()[0] or 0) + 1
        return number_lines(lines, first_id)

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(
            lines if "line_id" in lines.columns else assign_line_ids(lines, batch_id),
            feed,
        ).persist()
        try:
            run_concurrently(
                spark,
                lambda: append_batch(
                    accepted_rows(parsed).withColumns(derived),
                    target_path,
                    batch_id,
                    partition_by,
                ),
                lambda: append_batch(rejected_lines(parsed), quarantine_path, batch_id),
                lambda: append_batch(_summarize_files(parsed), audit_path, batch_id),
            )
        finally:
            parsed.unpersist()

    process_batches(
        stream_feed_lines(spark, source, feed.name),
        load_batch,
        f"{output}/checkpoints/{feed.name}",
    )
    accepted = read_batches(
        spark, target_path, accepted_rows(empty_df).withColumns(derived).schema
    )
    rejected = read_batches(spark, quarantine_path, rejected_lines(empty_df).schema)
    return union_accepted_and_rejected(accepted, rejected).withColumn(
        "feed", lit(feed.name)
    )


def _summarize_files(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        count_if("accepted").alias("accepted_lines"),
        count_if(~col("accepted")).alias("rejected_lines"),
        F.max("line_id").alias("last_line_id"),
    )
