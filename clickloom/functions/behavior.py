"""Shared constants and column expressions for the shop's behaviour log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Codes used in the log's ``behavior`` column.
BEHAVIOR_CODES = {"click": 1, "fav": 2, "cart": 3, "buy": 4}

USER_ITEM_KEYS = ["user_id", "item_id"]


def is_behavior(*behaviors: str) -> Column:
    """Check whether an event matches any of the given behaviours."""
    return col("behavior").isin([BEHAVIOR_CODES[behavior] for behavior in behaviors])


def event_day(events: DataFrame) -> Column:
    """Return the event date, using the partition column if present so that date filters can prune partitions."""
    return col("event_day") if "event_day" in events.columns else col("ts").cast("date")
