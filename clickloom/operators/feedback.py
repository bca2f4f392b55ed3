"""Convert visits to ratings. Logs contain only positive feedback, so sampled unvisited pairs are rated zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickloom.operators.readership import visit_counts

# Negative sampling rate: the fraction of unvisited pairs that get a zero rating.
ZERO_SHARE = 0.0125


def explicit_ratings(visits: DataFrame, zeros: DataFrame | None = None) -> DataFrame:
    """Return one rating per visited pair, equal to its visit count."""
    return _append_zero_ratings(
        visit_counts(visits).withColumnRenamed("visits", "rating"), zeros
    )


def implicit_ratings(visits: DataFrame, zeros: DataFrame | None = None) -> DataFrame:
    """Return a rating of 1 per visit. Repeat visits are not deduplicated, as each adds to the model's confidence."""
    return _append_zero_ratings(
        visits.select("user_id", "news_id", lit(1).cast("long").alias("rating")), zeros
    )


def _append_zero_ratings(ratings: DataFrame, zeros: DataFrame | None) -> DataFrame:
    return (
        ratings
        if zeros is None
        else ratings.unionByName(zeros.withColumn("rating", lit(0).cast("long")))
    )
