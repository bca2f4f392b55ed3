"""Approximate aggregations using mergeable sketches, for metrics that are too expensive to recompute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from clickloom.functions.behavior import BEHAVIOR_CODES, is_behavior, event_day

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000
DELAY_PERCENTILES = (50, 90, 99)


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Count events and build HLL sketches of distinct users and items per date, category and behaviour."""
    return (
        events.filter(is_behavior(*BEHAVIOR_CODES))
        .groupBy(event_day(events).alias("event_day"), "category_id", "behavior")
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("user_sketch"),
            hll_sketch_agg("item_id", SKETCH_BITS).alias("item_sketch"),
        )
    )


def merge_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts; a user or item seen on several days counts once."""
    return sketches.groupBy("category_id", "behavior").agg(
        F.sum("event_rows").alias("event_rows"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("item_sketch")).alias("approx_items"),
    )


def daily_delay_quantiles(delays: DataFrame) -> DataFrame:
    """Return the count and approximate percentiles of click-to-buy delays per purchase date."""
    fractions = [percentile / 100 for percentile in DELAY_PERCENTILES]
    daily = delays.groupBy(col("buy_ts").cast("date").alias("buy_day")).agg(
        count("*").alias("delays"),
        percentile_approx("delay_hours", fractions, QUANTILE_ACCURACY).alias("hours"),
    )
    quantiles = [
        col("hours")[i].alias(f"p{percentile}_hours")
        for i, percentile in enumerate(DELAY_PERCENTILES)
    ]
    return daily.select("buy_day", "delays", *quantiles)
