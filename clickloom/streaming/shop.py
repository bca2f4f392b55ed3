"""Streaming jobs over the shop's behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from clickloom.functions.behavior import USER_ITEM_KEYS, is_behavior, event_day
from clickloom.operators.events import make_catalog_filter
from clickloom.sources.tables import append_batch, read_batches, table_path
from clickloom.streaming.runner import maintain_daily_table, process_batches


def archive_catalog_events(
    events: DataFrame, catalog: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Append catalog item events to a date-partitioned archive, and return its counts per day and behaviour."""
    path = table_path(output, "behavior_log")
    filter_to_catalog = make_catalog_filter(catalog)
    dated_events = events.withColumn("event_day", event_day(events))

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(filter_to_catalog(batch_df), path, batch_id, ["event_day"])

    process_batches(dated_events, archive_batch, f"{output}/checkpoint", follow)
    archived = read_batches(
        events.sparkSession, path, dated_events.drop("batch").schema
    )
    return archived.groupBy("event_day", "behavior").agg(
        count("*").alias("event_rows"), count_distinct(*USER_ITEM_KEYS).alias("pairs")
    )


def track_open_carts(events: DataFrame, output: str, follow: bool = False) -> DataFrame:
    """Maintain the user-item pairs added to a cart but not purchased on the same day.

    A purchase deletes its pair for that day, no matter how late the event arrives.
    """
    keys = ["event_day", *USER_ITEM_KEYS]
    behaviors = ("cart", "click", "buy")
    counts = [count_if(is_behavior(name)).alias(f"{name}_n") for name in behaviors]
    is_purchased = col("buy_n") > 0

    def compute_totals(df: DataFrame) -> DataFrame:
        totals = df.groupBy(keys).agg(
            *(F.sum(f"{name}_n").alias(f"{name}_n") for name in behaviors)
        )
        return totals.filter(col("cart_n") > 0)

    dated_events = events.filter(is_behavior(*behaviors)).select(
        event_day(events).alias("event_day"), *USER_ITEM_KEYS, "behavior"
    )
    open_carts = maintain_daily_table(
        dated_events,
        keys,
        "event_day",
        counts,
        compute_totals,
        output,
        deleted=is_purchased,
        follow=follow,
    )
    return open_carts.drop("buy_n")
