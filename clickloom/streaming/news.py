"""Streaming aggregations over the news site's click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from clickloom.operators.visits import SITE_ZONE, visit_day
from clickloom.streaming.runner import maintain_daily_table, maintain_table


def track_daily_visits(
    visits: DataFrame, output: str, timezone: str = SITE_ZONE, follow: bool = False
) -> DataFrame:
    """Maintain visit counts and exact distinct reader counts per article and day."""
    keys = ["news_id", "visit_day"]
    counts = [count("*").alias("count")]

    def compute_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            F.sum("count").alias("visits"), count_distinct("user_id").alias("readers")
        )

    dated_visits = visits.select(
        "news_id", visit_day(timezone).alias("visit_day"), "user_id"
    )
    return maintain_daily_table(
        dated_visits,
        keys,
        "visit_day",
        counts,
        compute_totals,
        output,
        per=["user_id"],
        follow=follow,
    )


def track_latest_visits(
    visits: DataFrame, output: str, follow: bool = False
) -> DataFrame:
    """Maintain each reader's visit count and latest visit by event time, regardless of arrival order."""
    latest = F.max(struct("visit_epoch", "seq", "news_id")).alias("latest")
    totals = visits.groupBy("user_id").agg(latest, count("*").alias("visits"))
    reader_stats = totals.select(
        "user_id", "latest.seq", "latest.news_id", "latest.visit_epoch", "visits"
    )
    return maintain_table(reader_stats, ["user_id"], output, follow=follow)
