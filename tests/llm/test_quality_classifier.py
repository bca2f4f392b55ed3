import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from clickloom.llm import jobs, recipe
from clickloom.llm.quality_classifier import (
    VOTE_SHARPNESS,
    REPETITION_WEIGHT,
    fit_neighbour_model,
    score_documents,
)
from clickloom.llm.terms import CONSECUTIVE_REPEAT_TERM, count_terms
from tests.llm.corpus import generate_low_quality_text, generate_prose
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"
EXAMPLES = [
    (
        generate_prose(seed, 40 + seed)
        if seed < 120
        else generate_low_quality_text(seed, seed - 60)
    )
    for seed in range(200)
]


@pytest.fixture(scope="module")
def model(documents, table):
    return fit_neighbour_model(
        documents(EXAMPLES),
        table([(doc_id, int(doc_id < 120)) for doc_id in range(200)], LABELS_SCHEMA),
    )


def collect_scores(docs, model):
    return [
        score
        for _, score in collect_sorted_rows(
            score_documents(docs, model).select("doc_id", "score")
        )
    ]


def test_scores_match_weighted_knn_vote(documents, model):
    texts = [
        generate_prose(seed, 60) + " " + generate_low_quality_text(seed, 12 + seed % 70)
        for seed in range(1_000, 1_300)
    ]
    model = model._replace(labels=np.arange(len(model.labels)) % 2)
    expected = []
    for counts in count_terms(pa.array(texts)):
        vector = np.sqrt(counts) @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(-similarities)[:9]
        expected.append(
            np.average(
                model.labels[nearest_indices],
                weights=similarities[nearest_indices] ** VOTE_SHARPNESS,
            )
        )
    assert collect_scores(documents(texts), model) == pytest.approx(expected, abs=1e-8)
    assert any(0 < score < 1 for score in expected)


def test_latent_space_matches_dense_svd(model):
    counts = count_terms(pa.array(EXAMPLES))
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    idf[CONSECUTIVE_REPEAT_TERM] *= REPETITION_WEIGHT
    tfidf = np.sqrt(counts) * idf
    components = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), full_matrices=False
    ).Vh[:48]
    expected = tfidf @ components.T
    actual = np.sqrt(counts) @ model.projection
    assert np.allclose(actual @ actual.T, expected @ expected.T)


def test_two_close_neighbours_outweigh_distant_majority_class(documents, table):
    texts = [
        generate_low_quality_text(seed, 90) if seed < 8 else generate_prose(seed, 90)
        for seed in range(70)
    ]
    model = fit_neighbour_model(
        documents(texts),
        table([(doc_id, int(doc_id >= 8)) for doc_id in range(70)], LABELS_SCHEMA),
    )
    *low_quality_scores, clean_score = collect_scores(
        documents(
            [
                *(generate_low_quality_text(seed, 90) for seed in range(100, 104)),
                generate_prose(104, 90),
            ]
        ),
        model,
    )
    assert max(low_quality_scores) < recipe.QUALITY_THRESHOLD < clean_score


def test_end_of_long_text_affects_score(documents, model):
    assert collect_scores(
        documents(
            [
                generate_prose(1, 3_000),
                generate_prose(1, 3_000) + " " + generate_low_quality_text(0, 30_000),
            ]
        ),
        model,
    ) == [1, 0]


def test_edge_case_rows_are_all_scored(odd, documents, model):
    scored_rows = score_documents(odd, model).collect()
    assert len(scored_rows) == odd.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0.6}
    assert score_documents(documents([]), model).isEmpty()


def test_fit_handles_invalid_or_conflicting_labels_and_duplicate_texts(
    documents, table
):
    labels = [
        (0, 1),
        (0, 0),
        (1, 1),
        (2, 1),
        (3, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (99, 0),
    ]
    model = fit_neighbour_model(
        documents(["a b", "c d", "c d", "e f", None]), table(labels, LABELS_SCHEMA)
    )
    assert sorted(model.labels) == [0.5, 1] and model.prior == 2.5 / 4


def test_fit_respects_max_examples_and_accepts_empty_labels(documents, table):
    docs = documents([generate_prose(seed, 20) for seed in range(30)])
    assert (
        len(
            fit_neighbour_model(
                docs,
                table([(doc_id, 1) for doc_id in range(30)], LABELS_SCHEMA),
                max_examples=7,
            ).labels
        )
        == 7
    )
    assert set(
        collect_scores(docs, fit_neighbour_model(docs, table([], LABELS_SCHEMA)))
    ) == {0.5}


def test_job_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scored_rows = collect_sorted_rows(jobs.classify_quality(spark, sample))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored_rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored_rows)
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    assert (
        np.mean(
            [
                true_labels[row[0]] == row[3]
                for row in scored_rows
                if row[1] and row[0] in true_labels
            ]
        )
        > 0.95
    )

    flipped_quality = when(recipe.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample}/documents.parquet").withColumns(
        dict.fromkeys(("lang", "source"), lit("x"))
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(jobs.classify_quality(spark, str(tmp_path))) == scored_rows
    )
