from contextlib import suppress
from functools import partial
from itertools import groupby
from threading import Barrier, BrokenBarrierError

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from clickloom.concurrency import map_concurrently
from clickloom.models import regressors
from clickloom.models.regressors import fit_scorer
from clickloom.models.vectors import dense_vector, with_trained_features
from clickloom.operators.pair_features import TRAILING_FEATURES
from clickloom.plans.learning.examples_sql import DENSE_EXAMPLES
from clickloom.plans.shop import prediction, supplied_features
from clickloom.plans.shop.season import TEST_DAY
from clickloom.plans.shop.season_sql import LOG_CTE, trailing_count_exprs
from clickloom.plans.shop.training_data_sql import PURCHASE_TARGETS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_data_lines,
    collect_sorted_rows,
    run_sql,
    get_sample_data_path,
    write_file,
    write_source,
)

SLOW_JOBS = (
    prediction.predict_purchases_by_forest,
    prediction.predict_purchases_by_linear_model,
    prediction.sweep_sampling_ratio,
    prediction.backtest_boosted_trees,
)


def query_catalog_pairs(source, start_date, end_date, having="true"):
    query = f"""
        WITH {LOG_CTE} SELECT user_id, item_id FROM catalog_log
        WHERE event_day BETWEEN '{start_date}' AND '{end_date}' GROUP BY ALL HAVING {having}
    """
    return set(run_sql(source, query).fetchall())


def query_open_carts(source, day):
    return query_catalog_pairs(
        source, day, day, "bool_or(behavior = 3) AND NOT bool_or(behavior = 4)"
    )


def compute_precision(pairs, relevant_pairs):
    return sum(pair in relevant_pairs for pair in pairs) / len(pairs)


def validate_ranked_pairs(rows):
    """Assert that ranks follow descending scores and return the user-item pairs in rank order."""
    sorted_rows = sorted(rows, key=lambda row: (-row.score, row.user_id, row.item_id))
    assert [row.place for row in sorted_rows] == list(range(1, len(rows) + 1))
    return [(row.user_id, row.item_id) for row in sorted_rows]


def check_submission(rows, source, output_dir):
    pairs = validate_ranked_pairs(rows)
    candidate_pairs = query_catalog_pairs(source, "2014-11-20", "2014-12-18")
    open_carts = query_open_carts(source, "2014-12-18")
    assert len(set(pairs) & candidate_pairs) == len(pairs) == 461
    assert compute_precision(pairs, open_carts) >= 5 * compute_precision(
        candidate_pairs, open_carts
    )
    assert read_data_lines(output_dir / "submission") == [
        f"{user},{item}" for user, item in pairs
    ]


def check_backtest(result, source, output_dir, candidate_pairs, count=None):
    """Validate each sampling ratio's predictions and metrics; return predictions by ratio and baseline precision."""
    purchases = set(run_sql(source, PURCHASE_TARGETS).fetchall())
    rows_by_ratio = {
        ratio: list(rows)
        for ratio, rows in groupby(sorted(result), key=lambda row: row.neg_ratio)
    }
    for (ratio, rows), line in zip(
        rows_by_ratio.items(), read_data_lines(output_dir / "report"), strict=True
    ):
        pairs = validate_ranked_pairs(rows)
        hits = len(purchases.intersection(pairs))
        f1 = 2 * hits / (len(pairs) + len(purchases))
        assert (
            len(candidate_pairs.intersection(pairs))
            == len(pairs)
            == min(count or len(purchases), len(candidate_pairs))
        )
        assert [row[-3:] for row in rows] == [
            (pair in purchases, len(purchases), pytest.approx(f1)) for pair in pairs
        ]
        expected_metrics = (
            ratio,
            len(pairs),
            len(purchases),
            hits,
            hits / len(pairs),
            hits / len(purchases),
            f1,
        )
        assert tuple(map(float, line.split("\t"))) == pytest.approx(expected_metrics)
        assert (
            output_dir / "training_samples" / f"neg_ratio={ratio}" / "_SUCCESS"
        ).exists()
    return rows_by_ratio, compute_precision(candidate_pairs, purchases)


def test_random_forest_favors_open_carts_and_resumes_without_source(
    spark, sample, outcome
):
    rows, output_dir = outcome(prediction.predict_purchases_by_forest)
    check_submission(rows, sample, output_dir)
    assert all(0 <= row.score <= 1 for row in rows)

    resume = partial(
        prediction.predict_purchases_by_forest,
        spark,
        str(output_dir / "nowhere"),
        str(output_dir),
        resume=True,
    )
    assert collect_sorted_rows(resume()) == sorted(map(tuple, rows))
    with pytest.raises(FileNotFoundError):
        resume(ratio=3)


def test_linear_model_weights_and_top_scores_match_least_squares(
    spark, sample, outcome
):
    rows, output_dir = outcome(prediction.predict_purchases_by_linear_model)
    check_submission(rows, sample, output_dir)

    train_pdf = spark.read.parquet(str(output_dir / "training_sample")).toPandas()
    assert train_pdf[TRAILING_FEATURES].any(axis=1).all()
    weights = np.linalg.lstsq(train_pdf[TRAILING_FEATURES], train_pdf["label"])[0]
    assert rows[0].weights == pytest.approx(weights, abs=1e-6)

    counts_sql = f"""
        WITH {LOG_CTE} SELECT {", ".join(trailing_count_exprs("2014-12-19").values())} FROM catalog_log
        WHERE event_day BETWEEN '2014-11-20' AND '2014-12-18' GROUP BY user_id, item_id
    """
    scores = np.sort(np.array(run_sql(sample, counts_sql).fetchall()) @ weights)
    assert sorted(row.score for row in rows) == pytest.approx(scores[-461:], abs=1e-4)


def test_sampling_ratio_sweep_ranks_only_open_carts(sample, outcome):
    result, output_dir = outcome(prediction.sweep_sampling_ratio)
    rows_by_ratio, _ = check_backtest(
        result, sample, output_dir, query_open_carts(sample, "2014-12-17")
    )
    assert list(rows_by_ratio) == [5, 10, 15, 20]
    assert all(
        2 / (1 + ratio) < np.mean([row.score for row in rows]) < 1
        for ratio, rows in rows_by_ratio.items()
    )


def test_random_forest_caches_node_ids_without_changing_trees(table, monkeypatch):
    values = np.random.default_rng(0).integers(0, [2, 9, 9, 9], size=(100, 4))
    train_df = table(values.tolist(), "label int, a int, b int, c int")
    cached_model = fit_scorer("forest", train_df, dense_vector("abc")).model
    monkeypatch.setitem(
        regressors.TREE_MODELS,
        "forest",
        partial(RandomForestRegressor, numTrees=100, maxDepth=10),
    )
    uncached_model = fit_scorer("forest", train_df, dense_vector("abc")).model
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("rows_per_core, take_turns", [(0, True), (2, False)])
def test_only_large_forests_are_fitted_sequentially(
    spark, table, monkeypatch, rows_per_core, take_turns
):
    barrier = Barrier(2)
    train_df = table([(0, 0), (1, 1)], "label int, a int")

    def wait_at_barrier(estimator, vectors_df):
        with suppress(BrokenBarrierError):
            barrier.wait(timeout=3 if take_turns else 60)

    monkeypatch.setattr(RandomForestRegressor, "fit", wait_at_barrier)
    monkeypatch.setattr(regressors, "LARGE_FOREST_ROWS_PER_CORE", rows_per_core)
    map_concurrently(
        spark,
        partial(fit_scorer, "forest", features=dense_vector("a")),
        [train_df, train_df],
    )
    assert barrier.broken == take_turns


def test_boosted_trees_beat_random_baseline_on_test_day(sample, outcome):
    clicked_pairs = query_catalog_pairs(
        sample, "2014-11-19", "2014-12-17", "bool_or(behavior = 1)"
    )
    result, output_dir = outcome(prediction.backtest_boosted_trees)
    rows_by_ratio, baseline_precision = check_backtest(
        result, sample, output_dir, clicked_pairs, count=1_000
    )
    assert list(rows_by_ratio) == [5, 8, 11, 14, 17, 20]
    assert (
        np.mean([row.is_hit for rows in rows_by_ratio.values() for row in rows])
        >= 2 * baseline_precision
    )


def test_resume_supports_different_model_and_feature_subset(spark, sample, tmp_path):
    clicked_pairs = query_catalog_pairs(
        sample, "2014-11-19", "2014-12-17", "bool_or(behavior = 1)"
    )
    purchases = set(run_sql(sample, PURCHASE_TARGETS).fetchall())
    predict = partial(
        prediction.predict_purchases_by_model,
        spark,
        sample,
        str(tmp_path),
        target_day=TEST_DAY,
    )

    pairs = validate_ranked_pairs(predict().collect())
    assert len(clicked_pairs.intersection(pairs)) == 461
    assert compute_precision(pairs, purchases) >= 2 * compute_precision(
        clicked_pairs, purchases
    )

    click_predictions = predict(
        model="linear", only_features=("click_n",), count=5, resume=True
    ).collect()
    click_counts_df = spark.read.parquet(f"{tmp_path}/scoring_set/*").selectExpr(
        "-click_n", "user_id", "item_id"
    )
    assert validate_ranked_pairs(click_predictions) == [
        row[1:] for row in collect_sorted_rows(click_counts_df)[:5]
    ]


def test_backtests_linear_model_on_weekly_features(
    spark, awkward, no_broadcast, tmp_path
):
    result = prediction.backtest_purchase_model(
        spark, awkward, str(tmp_path), ratios=(1, 3)
    ).collect()
    rows_by_ratio, _ = check_backtest(
        result, awkward, tmp_path, query_open_carts(awkward, "2014-12-17")
    )
    assert list(rows_by_ratio) == [1, 3]


def test_dense_file_scores_match_least_squares(spark, sample):
    labeled_sql = f"SELECT features, label FROM ({DENSE_EXAMPLES}) WHERE layout = 'dense_labeled' AND accepted"
    keyed_sql = f"""
        SELECT user_id, item_id, arg_min(features, line_id) FROM ({DENSE_EXAMPLES})
        SEMI JOIN item_catalog USING (item_id) WHERE layout = 'dense_keyed' GROUP BY ALL ORDER BY ALL
    """
    weights = np.linalg.lstsq(*zip(*run_sql(sample, labeled_sql).fetchall()))[0]
    expected = [
        (*pair, pytest.approx(weights @ values))
        for *pair, values in run_sql(sample, keyed_sql).fetchall()
    ]
    assert (
        collect_sorted_rows(
            supplied_features.predict_from_dense_files(spark, sample).drop("place")
        )
        == expected
        != []
    )


def test_constant_feature_acts_as_intercept_and_collinear_features_share_weight(table):
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, 300))
    features = np.column_stack([x, y, x + y, np.zeros(300), np.ones(300)])
    labels = (x + rng.normal(size=300) > -1) * 1
    schema = ", ".join(f"{name} double" for name in ("label", *"abcde"))
    train_df = table(np.column_stack([labels, features]).tolist(), schema)
    scorer = fit_scorer("linear", train_df, dense_vector("abcde"))
    weights = np.linalg.lstsq(features, labels)[0]
    assert (
        scorer.model.coefficients == pytest.approx(weights, abs=1e-9)
        and weights[-1] > 0.5
    )
    assert sorted(
        row.score for row in scorer.score(train_df).collect()
    ) == pytest.approx(sorted(features @ weights))


def test_vectors_include_only_feature_indices_seen_in_training(table):
    rows = [
        (1, 1, [6, 500_000], [1.0, 2.0]),
        (2, 0, [], []),
        (3, None, [0, 500_000, 999_998], [3.0, 4.0, 5.0]),
    ]
    examples_df = table(
        rows,
        "line_id int, label int, feature_indices array<int>, feature_values array<double>",
    )
    vectors = (
        with_trained_features(examples_df, examples_df["label"].isNotNull())
        .orderBy("line_id")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in vectors] == [
        [1, 2],
        [0, 0],
        [0, 4],
    ]


def test_backtest_scores_have_no_leakage_from_test_day(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    prior_events = [
        event for event in tables["behavior_log"] if event[-1].date() < TEST_DAY
    ]
    truncated_source = write_source(
        tmp_path, behavior_log=prior_events, item_catalog=tables["item_catalog"]
    )
    backtest = partial(
        prediction.backtest_purchase_model,
        spark,
        open_carts_only=False,
        ratios=(3,),
        count=1_000,
    )
    scores = [
        backtest(source).select("user_id", "item_id", "score").collect()
        for source in (awkward, truncated_source)
    ]
    assert (
        len(prior_events) < len(tables["behavior_log"])
        and assert_same_rows(*scores) > 0
    )


def test_tree_model_learns_predictive_feature_from_sparse_files(spark, tmp_path):
    write_file(
        tmp_path / "sparse_labeled" / "a.txt", "1 1:1 7:2\n0 1:1\n1 7:2\n0 2:5\n" * 5
    )
    write_file(
        tmp_path / "sparse_keyed" / "a.txt",
        "1-10 1:1 999999:3\n2-10 7:2\n2-10 1:1\n3-99 7:2\n",
    )
    write_file(tmp_path / "catalog" / "a.csv", "10,,\n")
    assert collect_sorted_rows(
        supplied_features.predict_from_sparse_files(spark, str(tmp_path))
    ) == [(1, 2, 10, 1), (2, 1, 10, 0)]


def test_imported_features_beat_random_baseline_on_test_day(spark, tmp_path):
    source = get_sample_data_path("sf0.1")
    candidates_sql = f"""
        SELECT user_id, item_id FROM ({DENSE_EXAMPLES}) SEMI JOIN item_catalog USING (item_id)
        WHERE layout = 'imported_test'
    """
    result = supplied_features.backtest_imported_features(
        spark, source, str(tmp_path)
    ).collect()
    rows_by_ratio, baseline_precision = check_backtest(
        result, source, tmp_path, set(run_sql(source, candidates_sql).fetchall())
    )
    assert all(
        np.mean([row.is_hit for row in rows]) >= 2 * baseline_precision
        for rows in rows_by_ratio.values()
    )
    for layout in ("dense_labeled", "dense_keyed"):
        assert {
            len(line.split(",")[1].split())
            for line in read_data_lines(tmp_path / layout)
        } == {88}


@pytest.mark.parametrize(
    "job",
    [
        prediction.predict_purchases_by_forest,
        prediction.predict_purchases_by_linear_model,
        supplied_features.backtest_imported_features,
        supplied_features.predict_from_sparse_files,
    ],
)
def test_empty_log_returns_no_predictions(spark, empty, job):
    assert job(spark, empty).collect() == []
