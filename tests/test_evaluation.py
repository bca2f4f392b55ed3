import random

import numpy as np
import pytest

from clickloom.operators import evaluation
from tests.brute_force import compute_roc_and_pr_auc
from tests.support import collect_sorted_rows


def test_set_metrics_ignore_duplicates_and_are_zero_without_matches(table):
    def compare(predicted, actual):
        return collect_sorted_rows(
            evaluation.compare_sets(
                table(zip(predicted), "id int"), table(zip(actual), "id int"), ["id"]
            )
        )

    assert compare([1, 1, 2, 3, 4], [4, 4, 5]) == [(4, 2, 1, 1 / 4, 1 / 2, 1 / 3)]
    assert compare([], []) == [(0, 0, 0, 0.0, 0.0, 0.0)]


def test_auc_handles_tied_scores_across_partitions(table, many_partitions):
    rng = random.Random(5)
    labels = [rng.randint(0, 1) for _ in range(900)]
    scores = [
        rng.choice([0.5, round(rng.random() + label / 4, 2), rng.random()])
        for label in labels
    ]
    (metrics,) = collect_sorted_rows(
        evaluation.areas_under_curves(
            table(zip(scores, labels), "score double, label int")
        )
    )
    assert metrics == pytest.approx(
        (
            sum(labels),
            900 - sum(labels),
            *compute_roc_and_pr_auc(np.array(scores), np.array(labels)),
        )
    )


def test_auc_is_null_for_single_class(table):
    positives_df = table([(1, 1), (2, 1)], "score int, label int")
    assert collect_sorted_rows(evaluation.areas_under_curves(positives_df)) == [
        (2, 0, None, None)
    ]


def test_unscored_ratings_count_toward_baseline_only(table):
    ratings_df = table(
        [(1, 1, 4.0), (1, 1, 2.0), (1, 2, 5.0)],
        "user_id int, movie_id int, rating double",
    )
    predictions_df = table(
        [(1, 1, 3.0), (2, 2, 1.0)], "user_id int, movie_id int, prediction double"
    )
    (metrics,) = collect_sorted_rows(
        evaluation.rating_errors(
            ratings_df, predictions_df, ["user_id", "movie_id"], baseline=3.0
        )
    )
    assert metrics == pytest.approx((3, 2, 1.0, 2**0.5, 100 * (1 - 2**-0.5)))
