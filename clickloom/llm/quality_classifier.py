"""A k-nearest-neighbour (kNN) quality classifier based on latent semantic analysis.

A bounded sample of labelled texts is converted to TF-IDF vectors, whose truncated SVD defines the latent space
(Deerwester et al., 1990). The projection and the labelled vectors are broadcast. Each document is then compared with
every labelled vector in blocks, and its nearest neighbours vote with weights that increase steeply with cosine
similarity. Scoring takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from clickloom.functions.hashing import keyed_hash
from clickloom.llm.arrays import (
    limit_arrow_batch_size,
    to_list_array,
    to_matrix,
    slices,
)
from clickloom.llm.terms import CONSECUTIVE_REPEAT_TERM, TERMS, count_terms
from clickloom.llm.workers import frugal
from clickloom.workspace import materialize

MAX_EXAMPLES = 8_192

# Documents per block when computing cosine similarities.
ROWS_PER_BLOCK = 128

# Vote weight is cosine similarity to this power, so two close examples of a rare type outweigh many distant ones.
VOTE_SHARPNESS = 8

# Most long texts repeat a word consecutively somewhere, so IDF alone underweights the repetition term.
REPETITION_WEIGHT = 3

# Score assigned to every document when there are no labels.
DEFAULT_SCORE = 0.5


class NeighbourModel(NamedTuple):
    """A fitted kNN model. ``projection`` maps square-root term counts to latent space; ``vectors`` have unit norm."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    seed: int = 0,
) -> NeighbourModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    This limit also bounds the data collected and broadcast. ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null
    and invalid labels are ignored, as are labels for ids missing from ``docs``. Multiple labels for a document are
    averaged, and one text is kept per id. Texts with identical term counts are deduplicated into a single example,
    so a text gets one vote however many copies it has.
    """
    doc_ids = docs.select("doc_id").distinct()
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(doc_ids, "doc_id")
        .orderBy(keyed_hash(["doc_id"], seed, "examples"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    texts = (
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).drop("doc_id")
    )
    term_counts = texts.mapInArrow(_with_term_counts, "label double, terms array<int>")
    examples = term_counts.groupBy("terms").agg(
        avg("label").alias("label"), F.count("*").alias("copies")
    )
    return _fit_latent_model(
        materialize(examples.withColumn("order", xxhash64("terms"))), dimensions
    )


def score_documents(
    docs: DataFrame,
    model: NeighbourModel,
    n_neighbours: int = 9,
    output_col: str = "score",
) -> DataFrame:
    """Add or overwrite ``output_col`` with the weighted fraction of positive labels among the nearest neighbours.

    The score depends only on ``text``, which is not truncated. Examples tied with the k-th neighbour also vote. A text
    with no similar example, such as a null or empty one, gets the prior: the positive rate across all examples. All
    rows are preserved, including duplicates, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @frugal
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = NeighbourModel(*broadcast_model.value)
        for texts in batches:
            yield from (
                pa.array(
                    _compute_knn_scores(
                        count_terms(texts[block]), local_model, n_neighbours
                    )
                )
                for block in _iter_blocks(texts)
            )

    return docs.withColumn(output_col, arrow_udf(score, "double")("text"))


def _fit_latent_model(examples: DataFrame, dimensions: int) -> NeighbourModel:
    """Fit the latent space on the executors, collecting the projection and latent vectors but not the term counts.

    The bounded sample streams through one task in a fixed order, so that rounding does not depend on partitioning.
    """
    has_terms = array_max("terms") > 0
    positive_rate = expr("round(sum(label * copies) / sum(copies), 12)")
    count, prior = examples.agg(
        count_if(has_terms), coalesce(positive_rate, lit(DEFAULT_SCORE))
    ).first()
    nonempty_examples = examples.filter(has_terms).select("order", "label", "terms")
    n_components = min(dimensions, count)
    idf = _compute_idf(nonempty_examples, count)

    def iter_tfidf_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                yield block.drop_columns("terms"), _normalize_rows(
                    np.sqrt(to_matrix(block["terms"], TERMS)) * idf
                )

    @frugal
    def compute_top_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((TERMS, TERMS))
        for _, vectors in iter_tfidf_blocks(batches):
            gram += vectors.T @ vectors
        yield pa.record_batch(
            {
                "loading": np.linalg.eigh(gram)
                .eigenvectors[:, ::-1][:, :n_components]
                .ravel()
            }
        )

    loadings = (
        nonempty_examples.repartition(1)
        .sortWithinPartitions("order")
        .mapInArrow(compute_top_components, "loading double")
    )
    basis = loadings.toArrow()["loading"].to_numpy().reshape(TERMS, n_components)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in iter_tfidf_blocks(batches):
            latent = _normalize_rows(vectors @ basis)
            yield block.append_column(
                "vector",
                to_list_array(latent.ravel(), np.full(len(block), n_components)),
            )

    projected_examples = (
        nonempty_examples.mapInArrow(
            project_batches, "`order` long, label double, vector array<double>"
        )
        .toArrow()
        .sort_by("order")
    )
    vectors = to_matrix(projected_examples["vector"], n_components)
    labels = projected_examples["label"].to_numpy()
    return NeighbourModel(idf[:, None] * basis, vectors, labels, prior)


def _compute_idf(examples: DataFrame, count: int) -> np.ndarray:
    """Compute the inverse document frequency of each term across ``count`` examples."""
    present_terms = examples.select(posexplode("terms").alias("term", "uses")).filter(
        col("uses") > 0
    )
    doc_frequencies = dict(present_terms.groupBy("term").count().collect())
    idf = 1 + np.log(
        [(1 + count) / (1 + doc_frequencies.get(term, 0)) for term in range(TERMS)]
    )
    idf[CONSECUTIVE_REPEAT_TERM] *= REPETITION_WEIGHT
    return idf


def _compute_knn_scores(
    counts: np.ndarray, model: NeighbourModel, n_neighbours: int
) -> np.ndarray:
    scores = np.full(len(counts), model.prior)
    if len(model.labels):
        similarities = (
            _normalize_rows(np.sqrt(counts) @ model.projection) @ model.vectors.T
        )
        kth_index = -min(n_neighbours, len(model.labels))
        # Rounding error depends on a row's position in its block; the tolerance stops it from breaking ties.
        cutoffs = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index] - 1e-12, 1e-9
        )
        rows, neighbours = np.nonzero(similarities >= cutoffs[:, None])
        weights = similarities[rows, neighbours] ** VOTE_SHARPNESS
        total_weights = np.bincount(rows, weights, len(counts))
        np.divide(
            np.bincount(rows, weights * model.labels[neighbours], len(counts)),
            total_weights,
            scores,
            where=total_weights > 0,
        )
    return scores.round(9)


def _with_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(batch["text"]):
            counts = count_terms(batch["text"][block]).astype(np.int32)
            terms = to_list_array(counts.ravel(), np.full(len(counts), TERMS))
            yield pa.record_batch({"label": batch["label"][block], "terms": terms})


def _iter_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` bounded by both byte size and row count."""
    for chunk in slices(texts):
        for start in range(chunk.start, chunk.stop, ROWS_PER_BLOCK):
            yield slice(start, min(start + ROWS_PER_BLOCK, chunk.stop))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
