from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from clickloom.concurrency import map_concurrently
from clickloom.models.als import Trial, select_best_trial, fold_in, prepare_ratings
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.models.recommendation import rank_targets, recommend
from clickloom.models.salted_als import SaltedRatings
from clickloom.plans.movies import recommendation as movies
from clickloom.plans.movies.reports_sql import (
    MOST_RATED_MOVIES,
    MOVIE_MEAN_ERRORS,
    USABLE_RATINGS_CTE,
)
from clickloom.plans.news import recommendation as news
from clickloom.plans.news.training_data_sql import HOLDOUTS, IMPLICIT_POSITIVES
from tests.brute_force import count_visits
from tests.support import read_data_lines, collect_sorted_rows, run_sql, write_source

PAIRS_SCHEMA = "user_id bigint, news_id bigint"
SLOW_JOBS = (
    news.recommend_news_explicit,
    news.recommend_news_implicit,
    news.evaluate_news_holdout,
    news.tune_news_recommenders,
    movies.tune_movie_recommender,
    movies.tune_movie_implicit,
    movies.fold_in_new_raters,
)


@pytest.fixture(scope="module")
def handmade(table):
    """Return a model, its seen pairs and each user's ranked unseen items. Small integer factors produce many ties."""
    rng = np.random.default_rng(2)
    users, items = (
        {(i - 3) * 2**33: rng.integers(-2, 3, 3).tolist() for i in range(size)}
        for size in (25, 18)
    )
    seen = {
        (user, item)
        for user in users
        for item in [*items, 77]
        if user == 0 or (user > 0 and rng.random() < 0.4)
    }
    rankings = {
        user: sorted(
            (-np.dot(user_factors, item_factors), item)
            for item, item_factors in items.items()
            if (user, item) not in seen
        )
        for user, user_factors in users.items()
    }
    users_df = table(users.items(), "user_id bigint, user_factors array<float>")
    items_df = table(items.items(), "news_id bigint, item_factors array<float>")
    model = FactorModel(
        "news_id", AlsSettings(factors=3), users_df, items_df, len(users), len(items)
    )
    return model, table([*seen, *seen], PAIRS_SCHEMA), rankings


@pytest.mark.parametrize("block_size, count", [(100, 3), (2, 3), (5, 50)])
def test_recommendations_match_full_sort(handmade, block_size, count):
    model, seen_df, rankings = handmade
    expected = [
        (user, rank, item, -score)
        for user in rankings
        for rank, (score, item) in enumerate(rankings[user][:count], 1)
    ]
    assert (
        collect_sorted_rows(recommend(model, seen_df, count, block_size=block_size))
        == expected
    )


@pytest.mark.parametrize("block_size", [100, 4])
def test_target_ranks_match_full_sort(handmade, table, block_size):
    model, seen_df, rankings = handmade
    targets = [(user, user) for user in [*rankings, 5]]
    expected = [
        (user, rank)
        for user in rankings
        for rank, (_, item) in enumerate(rankings[user], 1)
        if item == user
    ]
    assert (
        collect_sorted_rows(
            rank_targets(model, seen_df, table(targets, PAIRS_SCHEMA), block_size)
        )
        == expected
        != []
    )


@pytest.mark.parametrize("solver", ["blocked", "salted"])
def test_recovers_low_rank_ratings_when_ids_collide_in_32_bits(table, solver):
    rng = np.random.default_rng(0)
    true_ratings = rng.uniform(0.5, 1.5, (40, 2)) @ rng.uniform(0.5, 1.5, (2, 30))
    rows = [
        (user << 32, -item << 32, float(true_ratings[user, item]))
        for user in range(40)
        for item in range(30)
    ]
    train, test = (
        [row for i, row in enumerate(rows) if bool(i % 7) == is_train]
        for is_train in (True, False)
    )

    schema = f"{PAIRS_SCHEMA}, rating double"
    model = prepare_ratings(table(train, schema), "news_id", solver).fit(
        AlsSettings(2, 0.001, iterations=12)
    )
    assert model.rmse(table([*test, (1, 1, 99.0)], schema)) < 0.1 * true_ratings.std()


@pytest.fixture(scope="module")
def skewed(table):
    """Return skewed ratings and each solver's models. One user and one item each have over a third of the ratings."""
    rng = np.random.default_rng(1)
    users, items = (
        np.where(np.arange(300) % 5 // 2 == side, 0, rng.integers(0, 60, 300))
        for side in (0, 1)
    )
    ratings = np.where(users == 11, 0, rng.choice([-1, 0, 1, 1, 3], 300))
    ratings_df = table(zip(users, items, ratings), f"{PAIRS_SCHEMA}, rating int")
    grid = [
        AlsSettings(3, 0.1, 2),
        AlsSettings(4, 0.1, 2, implicit=True, confidence=2.0),
        AlsSettings(3, 0.1, 1),
    ]
    datasets = {
        solver: prepare_ratings(ratings_df, "news_id", solver)
        for solver in ("blocked", "salted")
    }
    datasets["spread"] = SaltedRatings.of(ratings_df, "news_id", pairs_per_part=10)
    models = {
        name: map_concurrently(ratings_df.sparkSession, dataset.fit, grid)
        for name, dataset in datasets.items()
    }
    return (users, items, ratings), ratings_df, datasets["spread"], models


def test_salting_splits_hot_keys_without_changing_factors(skewed):
    *_, salted_ratings, models = skewed
    for side in ("user", "item"):
        sizes = [
            size
            for _, size in salted_ratings.pairs.filter(f"{side} = 0")
            .groupBy(f"{side}_part")
            .count()
            .collect()
        ]
        assert len(sizes) >= 5 and max(sizes) <= 20
    for expected, actual in zip(models["salted"], models["spread"], strict=True):
        for factor_dfs in (
            (expected.users, actual.users),
            (expected.items, actual.items),
        ):
            assert np.allclose(
                *(
                    [[key, *factors] for key, factors in collect_sorted_rows(df)]
                    for df in factor_dfs
                ),
                atol=1e-6,
            )
    assert collect_sorted_rows(models["spread"][0].users) != collect_sorted_rows(
        models["spread"][2].users
    )


@pytest.mark.parametrize("way", ["blocked", "spread"])
@pytest.mark.parametrize("place", [0, 1], ids=["explicit", "implicit"])
def test_fitted_and_folded_in_user_factors_minimise_loss_on_unaggregated_ratings(
    spark, skewed, tmp_path, place, way
):
    (users, items, ratings), ratings_df, _, models = skewed
    models[way][place].save(str(tmp_path))
    model = FactorModel.load(spark, str(tmp_path))
    factors_by_item = dict(collect_sorted_rows(model.items))
    ridge = 0.1 * np.eye(model.settings.factors)
    item_factors = np.array(list(factors_by_item.values()))
    assert (model.user_count, model.item_count) == (len(set(users)), len(set(items)))

    folded_in_users = collect_sorted_rows(
        fold_in(model, ratings_df.filter("user_id BETWEEN 1 AND 20")).users
    )
    assert [user for user, _ in folded_in_users] == sorted(
        set(users) & set(range(1, 21))
    )
    for user, user_factors in collect_sorted_rows(model.users) + folded_in_users:
        rated_factors = np.array(
            [factors_by_item[item] for item in items[users == user]]
        )
        user_ratings = ratings[users == user]
        if model.settings.implicit:
            lhs = (
                item_factors.T @ item_factors
                + (rated_factors.T * 2 * abs(user_ratings)) @ rated_factors
                + sum(user_ratings > 0) * ridge
            )
            rhs = rated_factors.T @ np.where(user_ratings > 0, 1 + 2 * user_ratings, 0)
        else:
            lhs = rated_factors.T @ rated_factors + len(user_ratings) * ridge
            rhs = rated_factors.T @ user_ratings
        assert user_factors == pytest.approx(np.linalg.solve(lhs, rhs), abs=1e-5)


def test_rejects_unknown_solver(table):
    with pytest.raises(ValueError, match="blocked"):
        prepare_ratings(table([], f"{PAIRS_SCHEMA}, rating int"), "news_id", "fastest")


def test_select_best_trial_breaks_ties_by_smaller_hyperparameters():
    grid = AlsSettings().grid(factors=(12, 8), iterations=(20, 10))
    errors = (0.5, 0.5, 0.5, None)
    trials = [
        Trial(FactorModel("item", settings, None, None, 0, 0), error)
        for settings, error in zip(grid, errors)
    ]
    assert select_best_trial(trials).model.settings == AlsSettings(
        factors=8, iterations=20
    )


@pytest.mark.parametrize(
    "job, count", [(news.recommend_news_explicit, 3), (news.recommend_news_implicit, 1)]
)
def test_recommends_popular_unread_articles_to_every_user(sample, outcome, job, count):
    visit_counts, (recommendations, output_dir) = count_visits(sample), outcome(job)
    pairs = [(row.user_id, row.news_id) for row in sorted(recommendations)]
    assert Counter(user for user, _ in set(pairs)) == {
        user: count for user, _ in visit_counts
    }
    assert not set(pairs) & set(visit_counts)
    assert np.isfinite([row.score for row in recommendations]).all()

    reader_counts = Counter(article for _, article in visit_counts)
    assert mean(reader_counts[article] for _, article in pairs) > mean(
        reader_counts.values()
    )
    assert len({article for _, article in pairs}) >= 20
    assert read_data_lines(output_dir / "submission") == [
        "userid,newsid",
        *(f"{user},{article}" for user, article in pairs),
    ]


def test_held_out_articles_rank_well_above_chance(sample, outcome):
    results, _ = outcome(news.evaluate_news_holdout)
    train_by_user = defaultdict(set)
    for _, user, article, _ in run_sql(sample, IMPLICIT_POSITIVES).fetchall():
        train_by_user[user].add(article)
    articles = set().union(*train_by_user.values())

    holdout_sql = f"SELECT user_id, news_id FROM ({HOLDOUTS}) WHERE holdout = 'validation' ORDER BY 1"
    assert sorted(row[:2] for row in results) == run_sql(sample, holdout_sql).fetchall()
    for user, article, candidate_count, rank in results:
        assert candidate_count == len(articles - train_by_user[user])
        assert (rank is not None) == (
            bool(train_by_user[user]) and article in articles - train_by_user[user]
        )
    assert mean(row.place / row.candidates for row in results if row.place) < 0.4


def test_news_tuning_selects_one_best_model_per_feedback_type(sample, outcome):
    report, output_dir = outcome(news.tune_news_recommenders)
    for feedback in ("explicit", "implicit"):
        rows = sorted(
            (row for row in report if row.feedback == feedback),
            key=lambda row: row.validation_rmse,
        )
        assert [row.is_best for row in rows] == [True, False, False, False]
        header, *lines = read_data_lines(output_dir / feedback / "submission")
        pairs = {tuple(map(int, line.split(","))) for line in lines}
        assert header == "userid,newsid"
        assert not pairs & set(count_visits(sample))
        assert sorted(user for user, _ in pairs) == sorted(
            {user for user, _ in count_visits(sample)}
        )
    assert all(
        row.train_rmse < row.validation_rmse
        for row in report
        if row.feedback == "explicit"
    )


def test_submission_includes_users_with_only_held_out_pairs(spark, tmp_path):
    source = write_source(
        tmp_path,
        news_visits=[(user, user, user % 10, 0, "", "", "") for user in range(100)],
    )
    news.tune_news_recommenders(
        spark, source, str(tmp_path / "out"), factors=(2,), iterations=(2,)
    )
    for feedback in ("explicit", "implicit"):
        pairs = [
            tuple(map(int, line.split(",")))
            for line in read_data_lines(tmp_path / "out" / feedback / "submission")[1:]
        ]
        assert [user for user, article in pairs if article != user % 10] == list(
            range(100)
        )


def test_fold_in_predictions_beat_movie_mean_baseline(sample, outcome):
    holdout_sql = f"""
        WITH {USABLE_RATINGS_CTE},
        marked AS (SELECT *, min(rated_epoch) OVER (PARTITION BY user_id) >= epoch(DATE '2013-01-01') AS is_new
                   FROM usable),
        means AS (SELECT movie_id, avg(rating) AS mean FROM marked WHERE NOT is_new GROUP BY movie_id)
        SELECT user_id, movie_id, count(mean) FILTER (digit < 8) OVER (PARTITION BY user_id), mean, rating
        FROM marked LEFT JOIN means USING (movie_id) WHERE is_new QUALIFY digit >= 8
    """
    rows = outcome(movies.fold_in_new_raters)[0]
    expected = run_sql(sample, holdout_sql).fetchall()
    errors = []
    assert sorted(row[:3] for row in rows) == sorted({row[:3] for row in expected})
    predictions = {row[:2]: row.predicted for row in rows}
    for user, movie, known_rating_count, movie_mean, rating in expected:
        assert (predictions[user, movie] is None) == (
            not known_rating_count or movie_mean is None
        )
        if known_rating_count and movie_mean:
            errors.append((predictions[user, movie] - rating, movie_mean - rating))
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error < 0.9 * baseline_error


def test_new_user_gets_fifty_unrated_movies_with_above_average_ratings(spark, sample):
    user_ratings = run_sql(
        sample, f"SELECT movie_id, 3 FROM ({MOST_RATED_MOVIES}) WHERE place % 5 = 0"
    ).fetchall()
    train_means_sql = f"WITH {USABLE_RATINGS_CTE} SELECT movie_id, avg(rating) FROM usable JOIN movies USING (movie_id) WHERE digit < 6"
    rows = run_sql(sample, f"{train_means_sql} GROUP BY 1").fetchall()
    mean_ratings = {
        movie: rating for movie, rating in rows if (movie, 3) not in user_ratings
    }
    recommended_ids = {
        row.movie_id
        for row in movies.recommend_movies(
            spark, sample, rated=dict(user_ratings)
        ).collect()
    }
    assert len(recommended_ids) == 50 and mean(
        mean_ratings[movie] for movie in recommended_ids
    ) > mean(mean_ratings.values())


def test_tuned_explicit_model_beats_mean_baseline(sample, outcome):
    best, *others = sorted(
        outcome(movies.tune_movie_recommender)[0], key=lambda row: row.validation_rmse
    )
    split_sizes_sql = f"WITH {USABLE_RATINGS_CTE} SELECT count_if(digit < 6), count_if(digit IN (6, 7)), count_if(digit > 7) FROM usable"
    assert [(best.train_rows, best.validation_rows, best.test_rows)] == run_sql(
        sample, split_sizes_sql
    ).fetchall()
    assert best.baseline_rmse == pytest.approx(
        run_sql(sample, MOVIE_MEAN_ERRORS).fetchall()[0][3]
    )
    count_exprs = "count(*), count(DISTINCT user_id), count(DISTINCT movie_id)"
    counts = run_sql(
        sample, f"WITH {USABLE_RATINGS_CTE} SELECT {count_exprs} FROM usable"
    )
    reported_counts = [
        line.split("\t")
        for line in read_data_lines(outcome(movies.tune_movie_recommender)[1] / "sizes")
    ]
    assert reported_counts == [
        [name, str(count)]
        for name, count in zip(("ratings", "users", "movies"), counts.fetchall()[0])
    ]
    assert best.is_best and best.improvement_pct > 10
    assert [(row.is_best, row.test_rmse, row.improvement_pct) for row in others] == [
        (False, None, None)
    ] * 7


def test_tuned_implicit_model_beats_all_zero_baseline(sample, outcome):
    report = sorted(
        outcome(movies.tune_movie_implicit)[0], key=lambda row: row.validation_rmse
    )
    baseline_rmse_sql = f"WITH {USABLE_RATINGS_CTE} SELECT sqrt(avg((rating >= 4)::INTEGER)) FROM usable WHERE digit > 7"
    assert [row.is_best for row in report] == [True, False, False, False]
    assert report[0].test_rmse < run_sql(sample, baseline_rmse_sql).fetchall()[0][0]


@pytest.mark.parametrize("from_likes", [False, True])
def test_new_user_gets_all_unrated_catalog_movies_seen_in_training(
    spark, awkward, from_likes
):
    recommendations = collect_sorted_rows(
        movies.recommend_movies(
            spark, awkward, rated={100: 5.0, 101: 1.0}, from_likes=from_likes
        )
    )
    candidates_sql = f"""
        WITH {USABLE_RATINGS_CTE} SELECT movie_id, title FROM movies
        WHERE movie_id IN (SELECT movie_id FROM usable WHERE digit < 6) AND movie_id NOT IN (100, 101) ORDER BY 1
    """
    assert (
        sorted(row[1:3] for row in recommendations)
        == run_sql(awkward, candidates_sql).fetchall()
    )
    assert [row[0] for row in recommendations] == list(
        range(1, len(recommendations) + 1)
    )
    assert recommendations == sorted(recommendations, key=lambda row: -row[3])


@pytest.mark.parametrize(
    "job, rows",
    [
        (news.recommend_news_explicit, 0),
        (news.evaluate_news_holdout, 0),
        (news.tune_news_recommenders, 8),
        (movies.tune_movie_implicit, 4),
    ],
)
def test_jobs_handle_empty_input(spark, empty, job, rows):
    assert len(job(spark, empty).collect()) == rows
