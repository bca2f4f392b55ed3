from collections import defaultdict

import numpy as np
import pytest

from clickloom.models.similar_readers import similar_readers
from clickloom.plans.news.texts import extract_reader_interests, find_similar_readers
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def weights(spark, sample):
    return extract_reader_interests(spark, sample).where("text_kind = 'content'")


def validate_top_k_score_ratios(result_df, weights):
    """Validate neighbor lists against brute-force cosine similarities.

    Return the ratio of each reader's summed neighbor similarities to their exact top-10 sum.
    """
    vectors = (
        weights.toPandas()
        .pivot(index="user_id", columns="word_id", values="weight")
        .fillna(0)
    )
    vectors = vectors[vectors.any(axis=1)]
    normalized = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    user_index = {user: i for i, user in enumerate(vectors.index)}
    rankings = defaultdict(list)
    np.fill_diagonal(cosines, 0)
    for user, rank, neighbor, similarity in collect_sorted_rows(result_df):
        rankings[user].append((-similarity, neighbor))
        assert (
            rank == len(rankings[user])
            and abs(similarity - cosines[user_index[user], user_index[neighbor]]) < 1e-6
        )
    assert set(rankings) == set(user_index) and all(
        ranking == sorted(set(ranking)) for ranking in rankings.values()
    )
    exact_top_k_sums = np.sort(cosines)[:, -10:].sum(axis=1)
    return (
        np.array([-sum(value for value, _ in rankings[user]) for user in user_index])
        / exact_top_k_sums
    )


def test_single_block_returns_exact_neighbors(spark, sample, empty, weights):
    assert validate_top_k_score_ratios(
        find_similar_readers(spark, sample), weights
    ) == pytest.approx(1)
    assert collect_sorted_rows(find_similar_readers(spark, empty)) == []


def test_small_blocks_return_near_optimal_neighbors(weights):
    assert (
        np.mean(
            validate_top_k_score_ratios(
                similar_readers(weights, 10, block_size=50), weights
            )
            > 0.9
        )
        > 0.95
    )


@pytest.mark.parametrize("own_weight, orders", [(2.0, 1), (100.0, 3)])
def test_search_continues_until_90_percent_of_readers_meet_quality_target(
    table, own_weight, orders
):
    # Each reader's unique, high-weight word dominates the sort orders, so same-topic readers pair up mostly by chance.
    rows = [
        (user, *entry)
        for user in range(90)
        for entry in ((100 + user, own_weight), (user // 3, 1.0), (99, 0.1))
    ]
    weights_df = table(rows, "user_id long, word_id long, weight double")
    result_df = similar_readers(weights_df, 10, orders=orders, block_size=30)
    assert np.mean(validate_top_k_score_ratios(result_df, weights_df) >= 0.9) >= 0.9


def test_finds_neighbor_with_single_low_weight_shared_word(table):
    rows = [
        (user, *entry)
        for user in range(41)
        for entry in ((100 + user, 1.0), (user // 2, 1e-3), (99, 0.0))
    ]
    result_df = similar_readers(
        table(rows, "user_id long, word_id long, weight double"),
        3,
        orders=1,
        block_size=2,
    )
    assert collect_sorted_rows(result_df) == [
        (user, 1, user ^ 1, pytest.approx(1e-6, rel=1e-3)) for user in range(40)
    ]
