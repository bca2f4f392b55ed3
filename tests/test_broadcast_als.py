import numpy as np
import pytest

from clickloom.models import als, broadcast_als
from clickloom.models.factors import AlsSettings
from clickloom.plans.movies import recommendation as movies
from clickloom.plans.news import recommendation as news
from tests.support import measure_shuffle_bytes, collect_sorted_rows, session_settings

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def solve_reference_half_step(keys, fixed_ids, ratings, fixed_factors, settings):
    solved_factors = np.zeros((keys.max() + 1, settings.factors))
    for key in range(len(solved_factors)):
        rated_factors = fixed_factors[fixed_ids[keys == key]]
        key_ratings = ratings[keys == key]
        ridge = settings.regularisation * np.eye(settings.factors)
        if settings.implicit:
            lhs = (
                fixed_factors.T @ fixed_factors
                + (rated_factors.T * settings.confidence * abs(key_ratings))
                @ rated_factors
                + sum(key_ratings > 0) * ridge
            )
            rhs = rated_factors.T @ np.where(
                key_ratings > 0, 1 + settings.confidence * key_ratings, 0
            )
        else:
            lhs = rated_factors.T @ rated_factors + len(key_ratings) * ridge
            rhs = rated_factors.T @ key_ratings
        solved_factors[key] = np.linalg.solve(lhs, rhs)
    return solved_factors


def test_all_grid_models_match_reference_als(spark, table, monkeypatch):
    rng = np.random.default_rng(3)
    user_ids, item_ids = (
        rng.permutation(np.append(np.arange(size), rng.integers(0, 9, 300 - size)))
        for size in (50, 20)
    )
    ratings = np.where(
        (user_ids == 7) | (item_ids == 5), 0, rng.choice([-1.0, 0, 1, 1, 3], 300)
    )
    base_settings = AlsSettings(regularisation=0.1, confidence=2.0)
    grid = base_settings.grid(factors=(2, 3), iterations=(1, 3), implicit=(False, True))
    monkeypatch.setattr(broadcast_als, "MOST_RATINGS_PER_TASK", 100)
    monkeypatch.setattr(broadcast_als, "ITEMS_PER_SLICE", 8)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        ratings_df = table(zip(user_ids << 32, item_ids << 32, ratings), RATINGS_SCHEMA)
        models = als.prepare_ratings(ratings_df, "item_id", "broadcast").fit_each(grid)

    for settings, model in zip(grid, models, strict=True):
        user_factors = solve_reference_half_step(
            user_ids,
            item_ids,
            ratings,
            broadcast_als._random_factors(20, settings),
            settings,
        )
        for _ in range(settings.iterations):
            item_factors = solve_reference_half_step(
                item_ids, user_ids, ratings, user_factors, settings
            )
            user_factors = solve_reference_half_step(
                user_ids, item_ids, ratings, item_factors, settings
            )
        assert (model.settings, model.user_count, model.item_count) == (
            settings,
            50,
            20,
        )
        for factors_df, expected in (
            (model.users, user_factors),
            (model.items, item_factors),
        ):
            ids, factors = zip(*collect_sorted_rows(factors_df))
            assert ids == tuple(np.arange(len(expected)) << 32) and np.allclose(
                factors, expected, atol=1e-4
            )


def test_empty_ratings_produce_empty_model(table):
    model = als.prepare_ratings(table([], RATINGS_SCHEMA), "item_id", "broadcast").fit(
        AlsSettings(2, iterations=1)
    )
    assert collect_sorted_rows(model.users) == collect_sorted_rows(model.items) == []


def test_iterations_do_not_shuffle_per_user_data(spark, monkeypatch):
    monkeypatch.setattr(als, "LEAST_RATINGS_PER_ITEM_BLOCK", 10_000)
    ratings_df = spark.range(60_000).selectExpr(
        "id div 3 AS user_id", "id % 11 AS item_id", "hash(id) % 5 AS rating"
    )

    def measure_fit_shuffle_bytes(iterations):
        settings = AlsSettings(4, iterations=iterations)
        return measure_shuffle_bytes(
            spark, lambda: als.prepare_ratings(ratings_df, "item_id").fit(settings)
        )

    assert measure_fit_shuffle_bytes(4) - measure_fit_shuffle_bytes(1) < 20_000


def test_skips_broadcast_when_items_exceed_task_limit(table, monkeypatch):
    monkeypatch.setattr(als, "LEAST_RATINGS_PER_ITEM_BLOCK", 10)
    monkeypatch.setattr(broadcast_als, "MOST_SUMS_PER_TASK", 100)
    monkeypatch.delattr(broadcast_als.RatingsByUser, "of")
    ratings_df = table(
        [(item_id % 3, item_id, 1.0) for item_id in range(20)], RATINGS_SCHEMA
    )
    assert (
        als.prepare_ratings(ratings_df, "item_id")
        .fit(AlsSettings(2, iterations=1))
        .items.count()
        == 20
    )


@pytest.fixture
def many_ratings(monkeypatch):
    """Treat the sample tables as large and disable the solver that shuffles user factors."""
    monkeypatch.setattr(als, "LEAST_RATINGS_PER_ITEM_BLOCK", 100)
    monkeypatch.delattr(als.IndexedRatings, "of")


def test_tuned_explicit_model_beats_mean_baseline(spark, sample, many_ratings):
    best, *others = sorted(
        movies.tune_movie_recommender(spark, sample).collect(),
        key=lambda row: row.validation_rmse,
    )
    assert best.is_best and best.improvement_pct > 10 and len(others) == 7


def test_recommends_fifty_unrated_movies_to_new_user(spark, sample, many_ratings):
    counts_df = (
        spark.read.parquet(f"{sample}/movie_ratings.parquet")
        .groupBy("movie_id")
        .count()
    )
    user_ratings = {
        movie_id: 3.0 for movie_id, _ in counts_df.orderBy("count", "movie_id").tail(10)
    }
    recommended_ids = {
        row.movie_id
        for row in movies.recommend_movies(spark, sample, rated=user_ratings).collect()
    }
    assert len(recommended_ids - set(user_ratings)) == 50


def test_tuned_implicit_model_beats_zero_baseline(spark, sample, many_ratings):
    test_df = spark.read.parquet(f"{sample}/movie_ratings.parquet").filter(
        "rated_epoch % 10 > 7"
    )
    (best,) = movies.tune_movie_implicit(spark, sample).filter("is_best").collect()
    assert best.test_rmse < test_df.selectExpr("sqrt(avg(int(rating >= 4)))").first()[0]


def test_news_tuning_selects_one_best_model_per_feedback_type(
    spark, sample, many_ratings
):
    report = news.tune_news_recommenders(spark, sample).collect()
    assert sorted(row.feedback for row in report if row.is_best) == [
        "explicit",
        "implicit",
    ]
    assert [
        row.train_rmse < row.validation_rmse
        for row in report
        if row.feedback == "explicit"
    ] == [True] * 4
