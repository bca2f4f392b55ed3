"""Movie rating operators: dataset splits, binarization and popularity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, desc, lit, pmod, when

from clickloom.functions.parsing import is_finite
from clickloom.operators.joins import join_unskewed
from clickloom.operators.ranking import number_rows, top_rows

LIKE_THRESHOLD = 4.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows whose rating is a finite number."""
    return ratings.filter(is_finite(col("rating")))


def split_by_time_digit(ratings: DataFrame) -> DataFrame:
    """Add ``split_name`` based on the last digit of the epoch timestamp: 0-5 train, 6-7 validation, 8-9 test."""
    digit = pmod("rated_epoch", lit(10))
    return ratings.withColumn(
        "split_name",
        when(digit < 6, "train").when(digit < 8, "validation").otherwise("test"),
    )


def binarize(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Replace ``rating`` with 1 if it is at least ``threshold`` and 0 otherwise."""
    return ratings.withColumn("rating", (col("rating") >= threshold).cast("int"))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ``title`` onto a DataFrame with one row per movie. Unmatched movies get a null title."""
    return join_unskewed(df, movies.select("movie_id", "title"), ["movie_id"], "left")


def most_rated(ratings: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` movies by number of ratings, with their rank in ``place``."""
    return top_rows(_ratings_per_movie(ratings), [-col("ratings"), "movie_id"], count)


def genre_frequency(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count movies and ratings per unsplit ``genres`` string, with the rank by movie count in ``place``."""
    totals = (
        movies.join(_ratings_per_movie(ratings), "movie_id", "left")
        .groupBy("genres")
        .agg(
            F.count("*").alias("movie_count"),
            coalesce(F.sum("ratings"), lit(0)).alias("rating_rows"),
        )
    )
    ranked_df = number_rows(
        totals, [desc("movie_count"), asc_nulls_first("genres")], "place", start=1
    ).rows
    return ranked_df.withColumn("place", col("place").cast("int"))


def _ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count("*").alias("ratings"))
