"""Tests for pruned top-k search, target ranking and content-based recommendations against a brute-force sort."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.models.content_match import recommend_by_content
from clickloom.models.factors import AlsSettings, FactorModel
from clickloom.models.recommendation import rank_targets, recommend
from clickloom.models.top_scores import ItemsByNorm
from clickloom.plans.news.recommendation import recommend_news_by_content
from clickloom.plans.news.texts_sql import READER_INTERESTS
from clickloom.workspace import materialize
from tests.brute_force import tokenize_by_longest_match, count_visits
from tests.support import read_data_lines, collect_sorted_rows, run_sql

PAIRS_SCHEMA = "user_id long, item_id long"


def brute_force_top_k(scores, ids, count):
    """Return the top ``count`` ``(id, score)`` pairs for each row, excluding scores of ``-inf``."""
    top_indices = (np.lexsort((ids, -row))[:count] for row in scores)
    return [
        [(ids[idx], row[idx]) for idx in indices if row[idx] > -np.inf]
        for row, indices in zip(scores, top_indices)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0),
    st.integers(1, 3),
    st.integers(1, 400),
    st.integers(1, 80),
    st.sampled_from([-np.inf, 0, 4]),
)
def test_pruning_preserves_ties_at_score_bound(
    seed, num_factors, num_items, count, min_score
):
    rng = np.random.default_rng(seed)
    user_factors, item_factors = (
        rng.integers(-3, 4, (size, num_factors)).astype(float)
        for size in (12, num_items)
    )
    item_index = ItemsByNorm(rng.permutation(num_items) - 50, item_factors)
    seen_mask = rng.random((12, num_items)) < rng.random((12, 1))
    scores = user_factors @ item_index.factors.T
    expected = brute_force_top_k(
        np.where(seen_mask | (scores < min_score), -np.inf, scores),
        item_index.ids,
        count,
    )
    actual = zip(
        *item_index.best(
            user_factors, np.nonzero(seen_mask), np.full(12, min_score), count
        )
    )
    assert [
        [pair for pair in zip(*row) if pair[1] > -np.inf] for row in actual
    ] == expected


@settings(max_examples=150, deadline=None)
@given(st.integers(0), st.integers(1, 3), st.integers(1, 400))
def test_count_ahead_matches_brute_force_with_ties(seed, num_factors, num_items):
    rng = np.random.default_rng(seed)
    user_factors, item_factors = (
        rng.integers(-3, 4, (size, num_factors)).astype(float)
        for size in (12, num_items)
    )
    item_index = ItemsByNorm(rng.permutation(num_items) - 50, item_factors)
    seen_mask = rng.random((12, num_items)) < rng.random((12, 1))
    scores = user_factors @ item_index.factors.T
    target_indices = (np.arange(12), rng.integers(num_items, size=12))
    seen_mask[target_indices], target_ids = False, item_index.ids[target_indices[1]]
    rankings = brute_force_top_k(
        np.where(seen_mask, -np.inf, scores), item_index.ids, num_items
    )
    expected = [
        [item for item, _ in pairs].index(target)
        for pairs, target in zip(rankings, target_ids)
    ]
    assert (
        item_index.count_ahead(
            user_factors, np.nonzero(seen_mask), scores[target_indices], target_ids
        ).tolist()
        == expected
    )


def make_factor_model(spark, user_factors, item_factors):
    def materialize_factors(factors, *column_names):
        arrow_table = pa.table(
            [range(len(factors)), list(np.asarray(factors, np.float32))],
            names=column_names,
        )
        return materialize(spark.createDataFrame(arrow_table))

    users_df = materialize_factors(user_factors, "user_id", "user_factors")
    items_df = materialize_factors(item_factors, "item_id", "item_factors")
    return FactorModel(
        "item_id",
        AlsSettings(factors=len(user_factors[0])),
        users_df,
        items_df,
        len(user_factors),
        len(item_factors),
    )


@pytest.fixture(scope="module")
def large_catalog(spark, table):
    """Return a 100,000-item model, seen pairs (every other user's top item) and the score matrix with those pairs masked."""
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(60, 12)).astype(np.float32)
    item_factors = (
        rng.normal(size=(100_000, 12)) * rng.lognormal(0, 0.6, (100_000, 1))
    ).astype(np.float32)
    scores = (user_factors.astype(float) @ item_factors.astype(float).T).astype(
        np.float32
    )
    seen_pairs = [(user, int(scores[user].argmax())) for user in range(0, 60, 2)]
    scores[tuple(zip(*seen_pairs))] = -np.inf
    return (
        make_factor_model(spark, user_factors, item_factors),
        table(seen_pairs, PAIRS_SCHEMA),
        scores,
    )


@pytest.mark.parametrize("block_size", [50_000, 500])
def test_recommend_prunes_most_items_in_large_catalog(spark, large_catalog, block_size):
    (model, seen_df, scores), num_scored = (
        large_catalog,
        spark.sparkContext.accumulator(0),
    )
    recommendations_df = recommend(
        model, seen_df, 10, block_size=block_size, scored=num_scored
    )
    rankings = enumerate(brute_force_top_k(scores, np.arange(100_000), 10))
    assert collect_sorted_rows(recommendations_df) == [
        (user, rank, *pair)
        for user, pairs in rankings
        for rank, pair in enumerate(pairs, 1)
    ]
    assert num_scored.value < 0.03 * scores.size


@pytest.mark.parametrize("block_size", [100_000, 10_000])
def test_rank_targets_prunes_most_items_for_high_ranking_targets(
    spark, table, large_catalog, no_broadcast, block_size
):
    (model, seen_df, scores), num_scored = (
        large_catalog,
        spark.sparkContext.accumulator(0),
    )
    rankings = enumerate(brute_force_top_k(scores, np.arange(100_000), 60))
    targets_df = table(
        [(user, int(pairs[user][0])) for user, pairs in rankings], PAIRS_SCHEMA
    )
    assert collect_sorted_rows(
        rank_targets(model, seen_df, targets_df, block_size, num_scored)
    ) == [(user, user + 1) for user in range(60)]
    assert num_scored.value < 0.06 * scores.size


@pytest.mark.parametrize("block_size", [10, 1])
def test_rank_targets_handles_non_positive_scores(spark, table, block_size):
    model = make_factor_model(spark, [[0], [-1], [2]], [[3], [0], [1], [-2]])
    ranks_df = rank_targets(
        model,
        table([], PAIRS_SCHEMA),
        table([(0, 2), (1, 0), (2, 1)], PAIRS_SCHEMA),
        block_size,
    )
    assert collect_sorted_rows(ranks_df) == [(0, 3), (1, 4), (2, 3)]


def find_nearest_by_content(reader_vectors, article_vectors, seen_pairs, count):
    rows = []
    for user, reader_vector in sorted(reader_vectors.items()):
        candidates = [
            (
                -float(
                    np.float32(
                        dot_product
                        / math.hypot(*reader_vector.values())
                        / math.hypot(*article_vector.values())
                    )
                ),
                article,
            )
            for article, article_vector in article_vectors.items()
            if (user, article) not in seen_pairs
            and (
                dot_product := sum(
                    weight * reader_vector.get(word, 0)
                    for word, weight in article_vector.items()
                )
            )
        ]
        top_k = enumerate(sorted(candidates)[:count], 1)
        rows += [
            (user, rank, article, pytest.approx(-neg_similarity, rel=1e-6))
            for rank, (neg_similarity, article) in top_k
        ]
    return rows


def test_tiled_content_recommendations_match_brute_force(table, no_broadcast):
    rng = np.random.default_rng(1)
    reader_vectors, article_vectors = (
        {
            key
            << 33: {
                int(word): float(rng.integers(3)) for word in rng.integers(6, size=3)
            }
            for key in range(size)
        }
        for size in (30, 25)
    )
    seen_pairs = {
        (user, article)
        for user in reader_vectors
        for article in article_vectors
        if not user or rng.random() < 0.2
    }

    def make_weights_df(vectors, key_col):
        entries = [
            (entity_id, *entry)
            for entity_id, vector in vectors.items()
            for entry in vector.items()
        ]
        return table(entries, f"{key_col} long, word_id long, weight double")

    input_dfs = (
        make_weights_df(reader_vectors, "user_id"),
        make_weights_df(article_vectors, "news_id"),
        table(seen_pairs, "user_id long, news_id long"),
    )
    assert collect_sorted_rows(
        recommend_by_content(*input_dfs, 3, tile_side=8)
    ) == find_nearest_by_content(reader_vectors, article_vectors, seen_pairs, 3)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_recommends_articles_by_cosine_similarity_of_first_content_version(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    reader_vectors = defaultdict(dict)
    idf = {}
    for text_kind, user, word, _, occurrences, weight in run_sql(
        source, READER_INTERESTS
    ).fetchall():
        if text_kind == "content":
            reader_vectors[user][word], idf[word] = weight, weight / occurrences
    lexicon = {
        word for (word,) in run_sql(source, "SELECT word FROM lexicon").fetchall()
    }
    first_versions = run_sql(
        source,
        "SELECT news_id, arg_min(coalesce(news_content, ''), seq) FROM news_visits GROUP BY 1",
    )
    term_counts = {
        news_id: Counter(token for _, token in tokenize_by_longest_match(text, lexicon))
        for news_id, text in first_versions.fetchall()
    }
    article_vectors = {
        news_id: {word: tf * idf.get(word, 0) for word, tf in counts.items()}
        for news_id, counts in term_counts.items()
    }

    recommendations = collect_sorted_rows(
        recommend_news_by_content(spark, source, str(tmp_path))
    )
    assert recommendations == find_nearest_by_content(
        reader_vectors, article_vectors, count_visits(source), 3
    )
    assert recommendations or tables == "empty"
    assert read_data_lines(tmp_path / "submission") == [
        "userid,newsid",
        *(f"{row[0]},{row[2]}" for row in recommendations),
    ]
