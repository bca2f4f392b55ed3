"""Temporal train/test split that holds out each reader's latest visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, max_by, sequence

from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import top_per_group

VISIT_KEY = ["user_id", "news_id", "visit_epoch"]


def last_visits(visits: DataFrame, count: int) -> DataFrame:
    """Return each reader's latest ``count`` visits, ranked from the most recent in ``nth_last``.

    Visits with the same timestamp each occupy a rank, and ``tied_rows`` counts them. All of those ranks return the
    visit with the highest ``seq``, so a visit can appear more than once. Readers with fewer than ``count`` visits
    get fewer rows.
    """
    deduplicated = visits.groupBy("user_id", "visit_epoch").agg(
        F.max("seq").alias("seq"),
        max_by("news_id", "seq").alias("news_id"),
        F.count("*").alias("tied_rows"),
    )
    latest = top_per_group(deduplicated, ["user_id"], [desc("visit_epoch")], count)

    recency_window = Window.partitionBy("user_id").orderBy(desc("visit_epoch"))
    ranked = latest.withColumn("last_place", F.sum("tied_rows").over(recency_window))
    first_rank = col("last_place") - col("tied_rows") + 1
    ranks = explode(sequence(first_rank, least("last_place", lit(count))))
    return ranked.filter(first_rank <= count).select(
        "user_id", ranks.alias("nth_last"), "seq", "news_id", "visit_epoch", "tied_rows"
    )


def remove_holdouts(visits: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Remove every visit that matches a holdout on ``VISIT_KEY``. Other repeat visits are kept."""
    return join_lookup(
        visits, holdouts.select(VISIT_KEY), VISIT_KEY, "left_anti"
    ).select(visits.columns)
