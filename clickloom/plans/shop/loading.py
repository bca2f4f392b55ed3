"""Batch and streaming ingestion jobs for the shop's behaviour log and item catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from clickloom.concurrency import run_concurrently
from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior, event_day
from clickloom.operators import events
from clickloom.plans.shop.season import TRAIN_DAY, WINDOW_DAYS, read_catalog, read_log
from clickloom.sources.feeds import (
    BEHAVIOR_FEED,
    CATALOG_FEED,
    accepted_rows,
    union_accepted_and_rejected,
    parse_feed,
    rejected_lines,
)
from clickloom.sources.inputs import read_feed_lines
from clickloom.sources.tables import stream_table, table_path, write_table
from clickloom.streaming.ingest import load_deliveries
from clickloom.streaming.shop import archive_catalog_events, track_open_carts
from clickloom.task_size import with_small_tasks
from clickloom.workspace import output_folder


def ingest_behavior_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new behaviour files into a date-partitioned log, quarantining malformed lines.

    Returns every line loaded so far with an ``accepted`` flag. ``output`` can be used as the source for other jobs.
    """
    output_dir = output_folder(spark, output, "ingest_behavior_files")
    derived_columns = {"event_day": col("ts").cast("date")}
    lines_df = load_deliveries(
        spark,
        source,
        output_dir,
        "behavior_log",
        derived_columns,
        partition_by=["event_day"],
    )
    return lines_df.select("line_id", "accepted", *BEHAVIOR_FEED.columns)


def ingest_catalog_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the item catalog from the input files, quarantining malformed lines.

    Items have one line per outlet, so duplicate IDs are kept. Returns every line with an ``accepted`` flag.
    """
    output_dir = output_folder(spark, output, "ingest_catalog_files")
    lines_df = parse_feed(
        read_feed_lines(spark, source, CATALOG_FEED.name), CATALOG_FEED
    )
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(
            accepted_rows(lines_df), table_path(output_dir, "item_catalog")
        ),
        lambda: write_table(
            rejected_lines(lines_df), f"{output_dir}/quarantine/{CATALOG_FEED.name}"
        ),
    )
    return union_accepted_and_rejected(accepted_df, rejected_df).select(
        "line_id", "accepted", *CATALOG_FEED.columns
    )


@with_small_tasks("behavior_log", store=True)
def split_feature_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first_target_day: date = TRAIN_DAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Split catalog item events into feature and label windows for training, testing and the final prediction.

    All five windows are written in one pass, each to its own ``windows/window_name=<name>`` partition. Returns
    the event, distinct pair and purchase counts per window and day.
    """
    windows = events.prediction_windows(first_target_day, window_days)
    events_df = events.filter_events(
        read_log(spark, source), events.covering_range(list(windows.values()))
    )
    windowed_df = events.assign_windows(
        events.restrict_to_catalog(events_df, read_catalog(spark, source)), windows
    )
    written_df = write_table(
        windowed_df,
        f"{output_folder(spark, output, 'split_feature_windows')}/windows",
        ["window_name"],
    )
    return written_df.groupBy(
        "window_name", event_day(written_df).alias("event_day")
    ).agg(
        count("*").alias("event_rows"),
        count_distinct(*USER_ITEM_KEYS).alias("pairs"),
        count_if(is_behavior("buy")).alias("buys"),
    )


def stream_catalog_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append streamed catalog item events to a date-partitioned log and return its counts per day and behaviour."""
    stream_df = stream_table(spark, source, "behavior_log", files_per_batch)
    output_dir = output_folder(spark, output, "stream_catalog_events")
    return archive_catalog_events(
        stream_df, read_catalog(spark, source), f"{output_dir}/catalog_events", follow
    )


def stream_open_carts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each day's open carts (pairs carted but not purchased) from the event stream."""
    stream_df = stream_table(spark, source, "behavior_log", files_per_batch)
    return track_open_carts(
        stream_df,
        f"{output_folder(spark, output, 'stream_open_carts')}/open_carts",
        follow,
    )
