import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickloom.llm import jobs
from clickloom.llm.angle_filter import (
    MAX_SCORE,
    Vectors,
    WindowSearch,
    compute_angles,
    compute_block_bounds,
    compute_pair_bounds,
    fit_reference_directions,
)
from clickloom.llm.hard_negatives import MiningRule, mine_hard_negatives
from clickloom.llm.recipe import read_corpus_table
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, anchor_modulus, rule=MiningRule()):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    deduped = {
        key: (label, vector)
        for key, vector, label in sorted(
            valid_rows, key=lambda row: row[::-1], reverse=True
        )
    }
    vectors = {
        key: [math.floor(rule.scale * x) for x in vector]
        for key, (_, vector) in deduped.items()
    }
    triplets = []
    for anchor in (key for key in vectors if key % anchor_modulus == 0):
        anchor_vector = vectors[anchor]
        candidates = {
            key: vector
            for key, vector in vectors.items()
            if key != anchor and len(vector) == len(anchor_vector)
        }
        scorable = (
            key
            for key in candidates
            if math.hypot(*anchor_vector) * math.hypot(*candidates[key]) < MAX_SCORE
        )
        ranked = sorted(
            (-math.sumprod(anchor_vector, candidates[key]), key) for key in scorable
        )
        positives = [
            (key, -score)
            for score, key in ranked
            if deduped[key][0] == deduped[anchor][0]
        ]
        negatives = [
            (key, -score)
            for score, key in ranked
            if deduped[key][0] != deduped[anchor][0]
        ]
        for positive, pos_score in positives[: rule.positives]:
            hard_negatives = [
                pair
                for pair in negatives
                if rule.least_percent * pos_score
                <= 100 * pair[1]
                <= rule.most_percent * pos_score
            ]
            triplets += [
                (anchor, positive, rank, key, pos_score, neg_score)
                for rank, (key, neg_score) in enumerate(
                    hard_negatives[: rule.negatives], 1
                )
            ]
    return sorted(triplets)


def make_vectors(components, directions):
    ids = np.arange(len(components))
    angles = compute_angles(directions, components).astype(float)
    return Vectors(ids, ids, components, np.linalg.norm(components, axis=1), angles)


@settings(max_examples=300, deadline=None)
@given(st.integers(0), st.sampled_from([1, 2, 3, 64]), st.sampled_from([2, 300, 10**7]))
def test_score_bounds_hold_even_along_reference_directions(seed, dim, max_abs_value):
    base_vectors = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (4, dim)
    )
    components = np.vstack(
        [
            base_vectors,
            -base_vectors,
            3 * base_vectors,
            base_vectors + 1,
            0 * base_vectors[:1],
        ]
    )
    vectors = make_vectors(
        components, fit_reference_directions(base_vectors, 3, refinements=0)
    )
    scores = components @ components.T
    for reference in range(3):
        lower, upper = compute_pair_bounds(vectors, vectors, reference)
        assert (lower <= scores).all() and (scores <= upper).all()
    for rows in ([0], [4], [0, 8, 12], [1, 2, 16]):
        lower, upper = compute_block_bounds(
            vectors.norms, vectors.angles, vectors.take(rows)
        )
        assert (lower <= scores[:, rows].min(axis=1)).all() and (
            scores[:, rows].max(axis=1) <= upper
        ).all()


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(0)
    components = rng.normal(rng.choice(rng.normal(0, 100, (24, 32)), 8_000), 12).astype(
        int
    )
    vectors = make_vectors(components, fit_reference_directions(components[:500], 32))
    anchors = vectors.take(np.arange(100))
    max_scores = np.full(100, MAX_SCORE)
    search = WindowSearch(anchors, np.arange(100), -max_scores, max_scores, 3)
    search.offer(vectors, lambda left, right: left.ids[:, None] != right.ids)
    scores = np.where(np.eye(100, 8_000), -1, anchors.components @ components.T)
    assert (
        search.ids.tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :3].tolist()
    )
    assert search.scored < 0.1 * scores.size


@pytest.mark.parametrize(
    "numbers_per_tile", [10**6, 1_500], ids=["one tile", "many tiles"]
)
def test_matches_brute_force_with_ties_and_skewed_labels_and_vectors(
    table, no_broadcast, numbers_per_tile
):
    rng = np.random.default_rng(1)
    vectors = (
        np.where(rng.random((300, 1)) < 0.35, [2, 1, 0], rng.integers(-3, 4, (300, 3)))
        / 256
    )
    labels = rng.choice(4, 300, p=[0.6, 0.2, 0.18, 0.02])
    rows = list(zip(rng.permutation(300).tolist(), vectors.tolist(), labels.tolist()))
    triplets = mine_hard_negatives(
        table(rows, EMBEDDINGS_SCHEMA),
        col("vec_id") % 3 == 0,
        numbers_per_tile=numbers_per_tile,
    )
    assert collect_sorted_rows(triplets) == brute_force_hard_negatives(rows, 3) != []


def test_score_window_bounds_are_inclusive(table):
    scores = {"a": [1, 100, 0, -10], "b": [96, 95, 50, 49, 0, -5, -10]}
    rows = [
        (vec_id, [x], label)
        for vec_id, (label, x) in enumerate(
            (label, x) for label in scores for x in scores[label]
        )
    ]
    embeddings = table(rows, "vec_id int, embedding array<float>, label string")
    triplets = mine_hard_negatives(embeddings, col("vec_id") == 0, MiningRule(scale=1))
    assert collect_sorted_rows(triplets) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]


def test_edge_case_rows_match_brute_force(table):
    rng = np.random.default_rng(2)
    rows = [
        (key, rng.uniform(-0.2, 1, 2 + key % 3).tolist(), key % 5)
        for key in range(-20, 70)
    ]
    rows += [
        (100, None, 1),
        (102, [1.0, None], 1),
        (104, [math.nan, 1.0], 1),
        (106, [1.0, -math.inf], 1),
    ]
    rows += [(108, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (110, [0.0, 0.0], 1)]
    rows += [rows[20], (2, [0.5, 0.5], 0), (4, None, 0)]
    rows += [
        (112, [], 1),
        (113, [], 1),
        (115, [], 2),
        (116, [3e10, 1e10 + 0.25], 2),
        (118, [1e30, -1e30], 2),
    ]
    conflicting_cols = dict.fromkeys(
        ("score", "rank", "norm", "width", "is_anchor", "first", "party"), lit("mine")
    )
    triplets = collect_sorted_rows(
        mine_hard_negatives(
            table(rows, EMBEDDINGS_SCHEMA).withColumns(conflicting_cols),
            col("vec_id") % 2 == 0,
        )
    )
    assert triplets == brute_force_hard_negatives(rows, 2)
    assert {110, 112, 116} == {anchor for anchor, *_ in triplets if anchor >= 100}


def test_empty_input_returns_no_rows(table):
    assert mine_hard_negatives(table([], EMBEDDINGS_SCHEMA), lit(True)).count() == 0


def test_job_matches_brute_force_on_full_table(spark, sample):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    assert (
        collect_sorted_rows(jobs.mine_hard_negatives(spark, sample))
        == brute_force_hard_negatives(rows, 50)
        != []
    )
