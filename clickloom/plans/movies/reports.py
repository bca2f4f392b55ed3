"""Rating and movie ingestion, and reports that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from clickloom.concurrency import run_concurrently, map_concurrently
from clickloom.operators import ratings
from clickloom.operators.evaluation import rating_errors
from clickloom.operators.ranking import number_rows
from clickloom.operators.sampling import filter_splits
from clickloom.operators.tables import union_all
from clickloom.sources.feeds import RATING_FEED
from clickloom.sources.inputs import read_input
from clickloom.sources.warehouse import query_views
from clickloom.streaming.ingest import load_deliveries
from clickloom.workspace import materialize, output_folder

RATINGS_PER_MOVIE = """
    SELECT totals.movie_id, movies.title, totals.ratings, totals.mean_rating,
           totals.ratings > :min_ratings AS is_well_known
    FROM (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating
          FROM usable_ratings
          GROUP BY movie_id) AS totals
    LEFT JOIN listed_movies AS movies ON movies.movie_id = totals.movie_id
"""


def ingest_rating_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest new rating and movie files into their tables, quarantining malformed lines.

    Returns every line ingested so far with an ``accepted`` flag. ``output`` can be used as the source for other jobs.
    """
    folder = output_folder(spark, output, "ingest_rating_files")
    lines = map_concurrently(
        spark,
        lambda table: load_deliveries(spark, source, folder, table),
        ["movie_ratings", "movies"],
    )
    return union_all(lines).select(
        "line_id", "feed", "accepted", *RATING_FEED.columns, "title", "genres"
    )


def movie_rating_report(
    spark: SparkSession, source: str, *, min_ratings: int = 1_000
) -> DataFrame:
    """Rank all rated movies by rating count, and those with more than ``min_ratings`` ratings by mean rating.

    The views ``usable_ratings`` and ``listed_movies`` remain registered for further SQL queries.
    """
    views = {
        "usable_ratings": _read_ratings(spark, source),
        "listed_movies": read_input(spark, source, "movies"),
    }
    totals = materialize(
        query_views(spark, RATINGS_PER_MOVIE, views, {"min_ratings": min_ratings})
    )
    by_count, by_mean = run_concurrently(
        spark,
        lambda: number_rows(
            totals, [desc("ratings"), "movie_id"], "popular_place", start=1
        ),
        lambda: number_rows(
            totals.filter("is_well_known"),
            [desc("mean_rating"), "movie_id"],
            "best_place",
            start=1,
        ),
    )
    ranked = by_count.rows.join(
        by_mean.rows.select("movie_id", "best_place"), "movie_id", "left"
    )
    rank_cols = [col(name).cast("int") for name in ("popular_place", "best_place")]
    return ranked.select("movie_id", "title", "ratings", "mean_rating", *rank_cols)


def most_rated_movies(
    spark: SparkSession, source: str, *, count: int = 50
) -> DataFrame:
    """Return the most-rated movies, as candidates for a new user to rate."""
    top_movies = ratings.most_rated(_read_ratings(spark, source), count)
    movies = read_input(spark, source, "movies")
    return ratings.with_titles(top_movies, movies).select(
        "movie_id", "title", "ratings", "place"
    )


def genre_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Count the movies and their ratings for each combination of genres, most frequent first."""
    return ratings.genre_frequency(
        read_input(spark, source, "movies"), read_input(spark, source, "movie_ratings")
    )


def split_and_binarize_ratings(
    spark: SparkSession, source: str, *, like_threshold: float = ratings.LIKE_THRESHOLD
) -> DataFrame:
    """Assign each rating to the train, validation or test split by timestamp and binarize it as ``liked``."""
    likes = ratings.binarize(
        ratings.split_by_time_digit(_read_ratings(spark, source)), like_threshold
    )
    return likes.select(
        "user_id", "movie_id", "rated_epoch", "split_name", col("rating").alias("liked")
    )


def movie_mean_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Compare the test RMSE of predicting each movie's mean rating against a global-mean baseline."""
    splits = ratings.split_by_time_digit(_read_ratings(spark, source))
    history = filter_splits(splits, "train", "validation")
    totals = materialize(
        history.groupBy("movie_id").agg(
            F.sum("rating").alias("stars"), F.count("*").alias("ratings")
        )
    )
    (global_mean,) = totals.agg(F.sum("stars") / F.sum("ratings")).first()
    predictions = totals.select(
        "movie_id", (col("stars") / col("ratings")).alias("prediction")
    )
    return rating_errors(
        filter_splits(splits, "test"), predictions, ["movie_id"], global_mean
    )


def _read_ratings(spark: SparkSession, source: str) -> DataFrame:
    return ratings.filter_valid_ratings(read_input(spark, source, "movie_ratings"))
