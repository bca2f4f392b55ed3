import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm import jobs, jobs_sql
from clickloom.llm.columns import text_or_empty
from clickloom.llm.quality_rules import evaluate_quality
from clickloom.llm.robust_covariance import chi_square_quantile, fit_mcd, with_distance
from clickloom.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    words_of,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def counted_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_text_statistics_match_reference_implementation(documents):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b ", "a\n", "<😀\r\n", " \n"], k=size))
        for size in range(200)
    ]
    texts += [row[1] for row in make_edge_case_rows()] + [
        "w " * 8,
        "w " * 9,
        "w " * 20_000,
    ]
    counts = collect_sorted_rows(
        documents(texts).select("doc_id", text_statistics(text_or_empty()))
    )
    assert [row[:5] for _, row in counts] == list(map(counted_by_hand, texts))


def test_chi_square_quantiles():
    assert chi_square_quantile(0.9, 2) == pytest.approx(-2 * math.log(0.1))
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_missed_by_empirical_covariance(table):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 3.0, 0], [3.0, 4.0, 1.0], [0, 1.0, 2.0]])
    clean = rng.multivariate_normal([5, -2, 0], covariance, 4_000)
    contaminated = np.vstack([clean, rng.normal([12, -9, 0], 0.3, (1_000, 3))])
    rows = [
        (group, point)
        for group, points in enumerate([clean, contaminated, np.ones((9, 3))])
        for point in points.tolist()
    ]
    points_df = table(rows, "`group` int, point array<double>")
    models_df = fit_mcd(points_df, [0.01] * 3, tolerance=1e-3)

    models = {}
    for group, centre, packed_cholesky, log_det, _ in models_df.collect():
        cholesky = np.zeros((3, 3))
        cholesky[np.tril_indices(3)] = packed_cholesky
        models[group] = np.array(centre), cholesky @ cholesky.T
        assert log_det == pytest.approx(np.linalg.slogdet(cholesky @ cholesky.T)[1])
    assert models[0][1] == pytest.approx(covariance, abs=0.35)
    assert models[1][0] == pytest.approx([5, -2, 0], abs=0.15)
    assert models[2][1] == pytest.approx(1e-4 * np.eye(3))

    def compute_squared_mahalanobis(centre, cov):
        return np.einsum(
            "ij,jk,ik->i",
            contaminated - centre,
            np.linalg.inv(cov),
            contaminated - centre,
        )

    distance_rows = (
        with_distance(points_df.filter("`group` = 1").join(models_df, "group"), 3)
        .select("distance")
        .collect()
    )
    robust_distances = compute_squared_mahalanobis(*models[1])
    empirical_distances = compute_squared_mahalanobis(
        contaminated.mean(0), np.cov(contaminated.T)
    )
    threshold = chi_square_quantile(0.999, 3)
    assert sorted(distance for (distance,) in distance_rows) == pytest.approx(
        sorted(robust_distances)
    )
    assert contaminated[np.argsort(robust_distances)[:3_750]].mean(
        axis=0
    ) == pytest.approx(models[1][0], abs=0.02)
    assert (
        (robust_distances[4_000:] > threshold).all()
        and (robust_distances[:4_000] > threshold).mean() < 0.005
        and (empirical_distances[4_000:] < threshold).all()
    )


def test_mcd_matches_exhaustive_search_on_small_groups(table):
    rng = np.random.default_rng(1)
    points_by_group = [
        np.vstack(
            [rng.normal(size=(9, 2)) @ [[1, 1], [0, 1]], rng.normal(9, 6, (3, 2))]
        )
        for _ in range(12)
    ]
    rows = [
        (group, point)
        for group, points in enumerate(points_by_group)
        for point in points.tolist()
    ]
    models_df = fit_mcd(
        table(rows, "`group` int, point array<double>"), [1e-3] * 2, tolerance=1e-6
    )
    for (_, centre, *_), points in zip(
        collect_sorted_rows(models_df), points_by_group, strict=True
    ):
        best_subset = min(
            map(np.array, combinations(points, 9)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        assert centre == pytest.approx(best_subset.mean(axis=0))


def test_rejects_outlier_that_only_violates_feature_correlation(documents):
    def generate_marked_up_text(seed, num_uppercase, num_symbols):
        words = enumerate(generate_prose(seed, 1_000).split())
        return " ".join(
            (word.upper() if i < num_uppercase else word) + "#" * (i < num_symbols)
            for i, word in words
        )

    # These marked-up texts are synthetic: uppercase and symbol counts are correlated in all but the last one.
    texts = [
        generate_marked_up_text(seed, 20 + 3 * seed, 20 + 3 * seed)
        for seed in range(100)
    ] + [generate_marked_up_text(100, 60, 280)]
    assert [
        kept
        for _, kept in collect_sorted_rows(
            evaluate_quality(documents(texts)).select("doc_id", "kept")
        )
    ] == [1] * 100 + [0]


def test_fits_separate_baseline_per_language_and_source(table, no_broadcast):
    def generate_markup(seed):
        return " ".join(f"<{word}>" for word in generate_prose(seed, 80).split())

    rows = make_document_rows(
        [
            *(generate_prose(seed, 30 + 5 * seed) for seed in range(60)),
            generate_prose(0, 20_000),
        ]
    )
    rows += make_document_rows(
        map(generate_markup, range(40)), source="code", first_id=100
    )
    rows += make_document_rows(
        [generate_prose(7, 90)], source="tiny", first_id=200
    ) + make_document_rows([generate_prose(8, 90)], "eo", first_id=201)
    rows += make_document_rows(
        [
            *(generate_low_quality_text(seed, 90) for seed in range(8)),
            generate_markup(0),
        ],
        first_id=1_000,
    )
    rows += make_document_rows([generate_prose(9, 90)], source="code", first_id=1_100)
    rows += make_document_rows(
        [generate_low_quality_text(1, 90)], source="tiny", first_id=1_200
    )
    result_df = evaluate_quality(table(rows, DOCUMENTS_SCHEMA), support=0.55).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(result_df) == [(row[0], row[0] < 1_000) for row in rows]


def test_rejects_duplicate_lines_or_repeated_words_unless_typical_for_group(table):
    def generate_lyrics(seed):
        return "\n".join([generate_prose(seed, 120), *["hiluso anbe"] * 11])

    # These texts are synthetic: repeats make up 48% of the lines in the lyrics and 29% of the words in repetitive_text.
    repetitive_text = " ".join(
        words_of(
            f"{generate_prose(70, 29)} {generate_prose(71, 142)} {generate_prose(70, 29)}"
        )
    )
    rows = make_document_rows(
        generate_prose(seed, 200) for seed in range(60)
    ) + make_document_rows(
        map(generate_lyrics, range(40)), source="songs", first_id=100
    )
    rows += make_document_rows([generate_lyrics(50), repetitive_text], first_id=1_000)
    result_df = evaluate_quality(table(rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", "base_failed", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (row[0], False, row[0] < 1_000) for row in rows
    ]


def test_edge_case_rows_are_all_evaluated(odd, documents):
    result_rows = evaluate_quality(odd).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(
        row.kept is (row.n_words >= 20) and (row.distance is None) is row.base_failed
        for row in result_rows
    )
    assert collect_sorted_rows(evaluate_quality(documents([]))) == []


def test_job_matches_reference_sql_and_labels(spark, sample):
    result_df = jobs.apply_quality_rules(spark, sample)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "RDD")
    )
    assert_matches_sql(
        result_df.drop("kept", "distance"), sample, jobs_sql.BASE_QUALITY_STATISTICS_SQL
    )
    labelled_rows = (
        result_df.filter("NOT base_failed")
        .join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) < 0.1
