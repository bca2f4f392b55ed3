"""Hyperparameter tuning and recommendation jobs for ALS models of movie ratings."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, sqrt, var_pop, when

from clickloom.concurrency import run_concurrently
from clickloom.models.als import (
    Solver,
    select_best_trial,
    fold_in,
    prepare_ratings,
    run_grid_search,
)
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.models.recommendation import recommend
from clickloom.operators.evaluation import improvement_pct
from clickloom.operators.joins import join_lookup
from clickloom.operators.ratings import (
    LIKE_THRESHOLD,
    binarize,
    split_by_time_digit,
    filter_valid_ratings,
    with_titles,
)
from clickloom.operators.sampling import DEFAULT_SEED, filter_splits
from clickloom.operators.tables import union_all
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import literal_table
from clickloom.sources.text import write_report
from clickloom.workspace import materialize, output_folder

FACTORS = (8, 12)
REGULARISATIONS = (0.1, 10.0)
ITERATIONS = (10, 20)
SPLITS = ("train", "validation", "test")

REPORT_SCHEMA = (
    "factors int, regularisation double, iterations int, train_rows bigint, validation_rows bigint, test_rows bigint, "
    "baseline_rmse double, validation_rmse double, is_best boolean, test_rmse double"
)


def tune_movie_recommender(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    factors: tuple[int, ...] = FACTORS,
    regularisations: tuple[float, ...] = REGULARISATIONS,
    iterations: tuple[int, ...] = ITERATIONS,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Select the rating model with the lowest validation RMSE and test it against a global-mean baseline."""
    grid = AlsSettings(seed=seed).grid(
        factors=factors, regularisation=regularisations, iterations=iterations
    )
    ratings = _read_split_ratings(spark, source)
    return _tuning_report(
        ratings, grid, solver, output_folder(spark, output, "tune_movies")
    )


def tune_movie_implicit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    factors: tuple[int, ...] = FACTORS,
    iterations: tuple[int, ...] = ITERATIONS,
    like_threshold: float = LIKE_THRESHOLD,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Binarize ratings, select the best implicit-feedback model and test it against a global-mean baseline."""
    grid = AlsSettings(implicit=True, seed=seed).grid(
        factors=factors, iterations=iterations
    )
    likes = binarize(_read_split_ratings(spark, source), like_threshold)
    return _tuning_report(
        likes, grid, solver, output_folder(spark, output, "tune_movies")
    ).drop("regularisation")


def recommend_movies(
    spark: SparkSession,
    source: str,
    *,
    rated: Mapping[int, float],
    count: int = 50,
    from_likes: bool = False,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Recommend movies to a new user, given ``rated``, a mapping from movie id to star rating."""
    new_user_ratings = literal_table(
        spark, rated.items(), "movie_id bigint, rating double"
    )
    ratings = read_input(spark, source, "movie_ratings")
    movies = read_input(spark, source, "movies")
    return recommend_for_new_user(
        ratings, movies, new_user_ratings, count, from_likes, seed, solver
    )


def recommend_for_new_user(
    ratings: DataFrame,
    movies: DataFrame,
    new_user_ratings: DataFrame,
    count: int = 50,
    from_likes: bool = False,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Train with a new user's ``(movie_id, rating)`` rows added and return their top unrated titles from ``movies``.

    Uses the model with the lowest validation RMSE in the default grid. It predicts star ratings or, with
    ``from_likes``, treats binarized ratings as implicit feedback.
    """
    user_id = _unused_user_id(ratings, seed)
    user_id_col = lit(user_id).cast("long").alias("user_id")
    splits = split_by_time_digit(filter_valid_ratings(ratings))
    user_df = materialize(new_user_ratings.select(user_id_col, "movie_id", "rating"))
    if from_likes:
        splits, user_df = binarize(splits), binarize(user_df)
        grid = AlsSettings(implicit=True, seed=seed).grid(
            factors=FACTORS, iterations=ITERATIONS
        )
    else:
        grid = AlsSettings(seed=seed).grid(
            factors=FACTORS, regularisation=REGULARISATIONS, iterations=ITERATIONS
        )

    train = prepare_ratings(
        filter_splits(splits, "train").select(user_df.columns).unionByName(user_df),
        "movie_id",
        solver,
    )
    model = select_best_trial(
        run_grid_search(train, filter_splits(splits, "validation"), grid)
    ).model

    unlisted_movies = model.items.join(movies, "movie_id", "left_anti")
    excluded = union_all(
        df.select(user_id_col, "movie_id") for df in (user_df, unlisted_movies)
    )
    top_movies = recommend(
        model,
        excluded,
        count,
        users=literal_table(ratings.sparkSession, [(user_id,)], "user_id bigint"),
    )
    return with_titles(top_movies, movies).select("place", "movie_id", "title", "score")


def fold_in_new_raters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    new_since: date = date(2013, 1, 1),
    factors: int = 8,
    regularisation: float = 0.1,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
    solver: Solver = "auto",
) -> DataFrame:
    """Save a model trained on existing users, fold in new users without retraining, and predict their test ratings.

    A user is new if they have no rating before ``new_since`` (UTC).
    """
    folder = output_folder(spark, output, "fold_in_new_raters")
    ratings = _read_split_ratings(spark, source)
    before_cutoff = ratings.filter(
        col("rated_epoch") < int(datetime.combine(new_since, time(), UTC).timestamp())
    )
    existing_users = materialize(before_cutoff.select("user_id").distinct())
    existing_df, new_df = (
        join_lookup(ratings, existing_users, ["user_id"], how)
        for how in ("left_semi", "left_anti")
    )
    settings = AlsSettings(factors, regularisation, iterations, seed=seed)
    prepare_ratings(existing_df, "movie_id", solver).fit(settings).save(
        f"{folder}/model"
    )

    new_df = materialize(new_df)
    model = FactorModel.load(spark, f"{folder}/model")
    return predict_for_new_users(
        model,
        filter_splits(new_df, "train", "validation"),
        filter_splits(new_df, "test"),
    )


def predict_for_new_users(
    model: FactorModel, history: DataFrame, targets: DataFrame
) -> DataFrame:
    """Predict each distinct pair in ``targets`` from only the model's item factors and the users' rating ``history``.

    ``known_rows`` counts a user's ratings of movies in the model. The prediction is null if that count is zero or
    the target movie is not in the model.
    """
    pairs = materialize(targets.select("user_id", "movie_id").distinct())
    counts = (
        join_lookup(history, model.items.select("movie_id"), ["movie_id"], "left_semi")
        .groupBy("user_id")
        .count()
    )
    predictions = fold_in(model, history).predict(pairs)
    joined = join_lookup(pairs, counts, ["user_id"], "left").join(
        predictions, pairs.columns, "left"
    )
    return joined.selectExpr(
        *pairs.columns, "coalesce(count, 0) AS known_rows", "prediction AS predicted"
    )


def _read_split_ratings(spark: SparkSession, source: str) -> DataFrame:
    return split_by_time_digit(
        filter_valid_ratings(read_input(spark, source, "movie_ratings"))
    )


def _tuning_report(
    splits: DataFrame, grid: Sequence[AlsSettings], solver: Solver, folder: str
) -> DataFrame:
    """Return one row per grid-search trial. The test set only scores the best model and does not affect selection."""
    spark = splits.sparkSession
    train, validation, test = (filter_splits(splits, name) for name in SPLITS)
    trials, stats, num_users, num_movies = run_concurrently(
        spark,
        lambda: run_grid_search(
            prepare_ratings(train, "movie_id", solver), validation, grid
        ),
        lambda: _compute_split_sizes_and_baseline(splits),
        splits.select("user_id").distinct().count,
        splits.select("movie_id").distinct().count,
    )
    write_report(
        spark,
        [("ratings", sum(stats[:-1])), ("users", num_users), ("movies", num_movies)],
        f"{folder}/sizes",
    )
    best_trial, rows = select_best_trial(trials), []
    for trial in trials:
        settings = trial.model.settings
        test_result = (
            (True, best_trial.model.rmse(test))
            if trial is best_trial
            else (False, None)
        )
        rows.append(
            (
                settings.factors,
                settings.regularisation,
                settings.iterations,
                *stats,
                trial.validation_rmse,
                *test_result,
            )
        )
    report = literal_table(spark, rows, REPORT_SCHEMA)
    return report.withColumn(
        "improvement_pct", improvement_pct(col("baseline_rmse"), col("test_rmse"))
    )


def _compute_split_sizes_and_baseline(splits: DataFrame) -> tuple:
    """Return the row count of each split and the test RMSE of predicting the mean train and validation rating.

    The baseline MSE equals the test variance plus the squared difference between the means, so one pass is enough.
    """
    is_test = col("split_name") == "test"
    test_rating = when(is_test, col("rating"))
    train_val_rating = when(~is_test, col("rating"))
    return splits.agg(
        *(count_if(col("split_name") == name) for name in SPLITS),
        sqrt(var_pop(test_rating) + (avg(test_rating) - avg(train_val_rating)) ** 2),
    ).first()


def _unused_user_id(ratings: DataFrame, seed: int) -> int:
    rng = random.Random(seed)
    while True:
        user_id = rng.getrandbits(63)
        if ratings.filter(col("user_id") == user_id).isEmpty():
            return user_id
