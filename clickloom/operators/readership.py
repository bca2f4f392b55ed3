"""Reader and article engagement features computed from visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    sort_array,
    var_pop,
)

from clickloom.operators.visits import SITE_ZONE, visit_day


def visit_counts(visits: DataFrame) -> DataFrame:
    """Count visits per reader and article."""
    return visits.groupBy("user_id", "news_id").agg(count("*").alias("visits"))


def reader_totals(visits: DataFrame) -> DataFrame:
    """Count visits and distinct articles per reader."""
    return visits.groupBy("user_id").agg(
        count("*").alias("visits"), count_distinct("news_id").alias("articles")
    )


def repeat_readers(visits: DataFrame) -> DataFrame:
    """Return readers who visited at least one article more than once."""
    return reader_totals(visits).filter(col("visits") > col("articles"))


def article_features(visits: DataFrame, timezone: str = SITE_ZONE) -> DataFrame:
    """Count visits, distinct readers and distinct visit dates (in ``timezone``) per article."""
    return visits.groupBy("news_id").agg(
        count("*").alias("visits"),
        count_distinct("user_id").alias("readers"),
        count_distinct(visit_day(timezone)).alias("visit_days"),
    )


def reader_features(visits: DataFrame, timezone: str = SITE_ZONE) -> DataFrame:
    """Compute each reader's distinct article count and daily visit statistics.

    The statistics are the mean, population variance and upper median of visits per active day. The median sorts
    one value per active day, so the array size is bounded by the date range.
    """
    daily_visits = visits.groupBy("user_id", visit_day(timezone)).agg(
        count("*").alias("visits")
    )
    median_index = (count("*") / 2).cast("int")
    daily_stats = daily_visits.groupBy("user_id").agg(
        count("*").alias("active_days"),
        avg("visits").alias("daily_mean"),
        var_pop("visits").alias("daily_variance"),
        get(sort_array(collect_list("visits")), median_index).alias("daily_median"),
    )
    return (
        reader_totals(visits).select("user_id", "articles").join(daily_stats, "user_id")
    )
