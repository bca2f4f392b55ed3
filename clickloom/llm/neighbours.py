"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample and broadcast, and every row is assigned to a leaf. For a bounded sample of
queries, a brute-force scan computes the ground truth, and the number of leaves to probe is increased until
best-bin-first traversal reaches the target recall. All queries then probe that many leaves.

Leaves are packed into cells of bounded size, with large leaves split across cells, and the queries that probe a cell
are grouped into blocks. A cell is therefore shuffled once per query block, and not at all if no query probes it. Each
(cell, block) group is processed separately, computing distances only between a query and the leaves it probes.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    forall,
    inline,
    lit,
    pmod,
    xxhash64,
)

from clickloom.concurrency import map_concurrently
from clickloom.functions.hashing import (
    hash_bucket,
    explode_buckets,
    keyed_hash,
    uniform,
)
from clickloom.llm.arrays import to_matrix
from clickloom.llm.columns import array_literal
from clickloom.llm.kmeans_tree import KMeansTree, fit_tree
from clickloom.llm.lookups import join_narrow
from clickloom.operators.ranking import top_per_group
from clickloom.operators.tables import union_all
from clickloom.sizing import compute_task_count
from clickloom.sources.tables import literal_table
from clickloom.workspace import materialize

log = logging.getLogger(__name__)

ROWS_PER_CELL = 4_096
QUERIES_PER_BLOCK = 8_192

# Number of queries per distance matrix within a task.
QUERIES_PER_BATCH = 256

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# The cells that a query probes, each with the leaves to scan in that cell.
ROUTE_LIST_TYPE = pa.list_(
    pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int64())})
)


@dataclass(frozen=True)
class TreeIndex:
    """The broadcast tree, the materialized ``rows`` (``vec_id``, ``vector``, ``leaf``), and the row count per leaf."""

    tree: Broadcast
    rows: DataFrame
    leaf_sizes: np.ndarray
    width: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against an exact scan."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with the query's own id or a
    different dimension are excluded. The score is the distance in double precision, and ties go to the smaller id.
    See ``get_valid_vectors`` for which rows are filtered out. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = map_concurrently(
        spark, lambda df: materialize(get_valid_vectors(df)), [vectors, queries]
    )

    def search_dimension(dim: int) -> DataFrame:
        index = build_index(vectors, dim)
        dim_queries = queries.filter(F.size("vector") == dim)
        if index is None:
            return empty_df
        calibration = calibrate(index, dim_queries, k, recall)
        log.info(
            "%s for %d leaves of length %d", calibration, len(index.leaf_sizes), dim
        )
        return search(index, dim_queries, k, calibration.visits)

    empty_df = literal_table(spark, [], RESULT_SCHEMA)
    dims = queries.select(F.size("vector")).distinct().collect()
    return union_all(
        map_concurrently(spark, search_dimension, [dim for (dim,) in dims])
        or [empty_df]
    )


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, keeping the smallest when an id is duplicated.

    Drops null ids, null or zero vectors, and vectors with a null or non-finite component.
    """
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    valid_vectors: DataFrame,
    dim: int,
    sample_values: int = 1 << 22,
    branching: int = 32,
    leaf_size: int = 48,
    seed: int = 0,
) -> TreeIndex | None:
    """Index all valid vectors of dimension ``dim``, or return None if there are none.

    The tree is fitted on a sample of up to ``sample_values // dim`` vectors, and ``leaf_size`` counts sampled vectors.
    """
    vectors = valid_vectors.filter(F.size("vector") == dim)
    count = vectors.count()
    if not count:
        return None
    sample = to_matrix(
        _sample_vectors(vectors, count, max(1, sample_values // dim), seed)["vector"],
        dim,
    )
    tree = fit_tree(np.unique(sample, axis=0), branching, leaf_size, seed)
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tuple(tree))

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = KMeansTree(*broadcast_tree.value).assign(
                to_matrix(batch["vector"], dim)
            )
            yield batch.append_column("leaf", pa.array(leaves))

    rows = materialize(
        vectors.mapInArrow(
            assign_leaves, "vec_id long, vector array<double>, leaf long"
        )
    )
    sizes = dict(rows.groupBy("leaf").count().collect())
    return TreeIndex(
        broadcast_tree,
        rows,
        np.array([sizes.get(leaf, 0) for leaf in range(tree.leaf_count)]),
        dim,
    )


def calibrate(
    index: TreeIndex, queries: DataFrame, k: int, recall: float, sample_size: int = 256
) -> Calibration:
    """Increase the leaves probed in steps of about 10% until up to ``sample_size`` sampled queries reach ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    sample = _sample_vectors(queries, queries.count(), sample_size, seed=1)
    dim = index.width
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_matrix(sample["vector"], dim)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["vector"], dim)
            knn = _exact_knn(
                query_ids,
                query_vectors,
                row_ids,
                vectors,
                [(np.arange(len(query_ids)), slice(None))],
                k,
            )
            yield pa.record_batch(
                knn.columns() | {"leaf": batch["leaf"].to_numpy()[knn.rows]}
            )

    candidates = index.rows.mapInArrow(
        scan, "query_id long, vec_id long, score double, leaf long"
    )
    true_leaves = defaultdict(list)
    nearest = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    for qid, leaf in nearest.select("query_id", "leaf").collect():
        true_leaves[qid].append(leaf)
    if not true_leaves:
        return Calibration(1, 1.0)

    tree = KMeansTree(*index.tree.value)
    leaf_ranks = np.concatenate(
        [
            np.argsort(list(tree.best_bins(vec)))[true_leaves[qid]]
            for qid, vec in zip(query_ids, query_vectors)
        ]
    )
    visits = 1
    while np.mean(leaf_ranks < visits) < recall:
        visits += 1 + visits // 10
    return Calibration(
        min(visits, tree.leaf_count), float(np.mean(leaf_ranks < visits))
    )


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    rows_per_cell: int = ROWS_PER_CELL,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Search the top ``visits`` leaves for each query, probing more until they cover more than ``k`` rows."""
    broadcast_tree = index.tree
    leaf_sizes = index.leaf_sizes
    dim = index.width
    first_cell, cell_count = _pack_leaves(leaf_sizes, rows_per_cell)

    def route_query(
        tree: KMeansTree, vector: np.ndarray
    ) -> list[tuple[int, list[int]]]:
        leaves_by_cell = defaultdict(list)
        num_candidates = 0
        for leaf_rank, leaf in enumerate(tree.best_bins(vector)):
            if leaf_rank >= visits and num_candidates > k:
                break
            num_candidates += leaf_sizes[leaf]
            for cell in range(first_cell[leaf], first_cell[leaf] + cell_count[leaf]):
                leaves_by_cell[cell].append(leaf)
        return list(leaves_by_cell.items())

    def add_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KMeansTree(*broadcast_tree.value)
        for batch in batches:
            for chunk in (
                batch.slice(start, QUERIES_PER_BATCH)
                for start in range(0, len(batch), QUERIES_PER_BATCH)
            ):
                routes = [
                    route_query(tree, vector)
                    for vector in to_matrix(chunk["vector"], dim)
                ]
                yield chunk.append_column("route", pa.array(routes, ROUTE_LIST_TYPE))

    def scan(probes: pa.Table, cell: pa.Table) -> pa.Table:
        return _scan_cell(probes, cell, dim, k)

    spark, leaf = queries.sparkSession, col("leaf")
    repartitioned = queries.repartition(
        compute_task_count(spark, queries.count(), least=64, most=block_queries)
    )
    schema = "vec_id long, vector array<double>, route array<struct<cell: long, leaves: array<long>>>"
    probes = materialize(repartitioned.mapInArrow(add_routes, schema)).select(
        "vec_id", "vector", inline("route")
    )
    block_counts = materialize(
        probes.groupBy("cell").agg(
            ceil(F.count("*") / block_queries).cast("int").alias("blocks")
        )
    )
    cell_offset = pmod(xxhash64("vec_id"), array_literal(cell_count, "long")[leaf])
    rows = index.rows.withColumn(
        "cell", array_literal(first_cell, "long")[leaf] + cell_offset
    )

    probes, rows = (
        join_narrow(df, block_counts.toDF("cell", "blocks"), ["cell"])
        for df in (probes, rows)
    )
    blocks = col("blocks")
    sides = probes.withColumn("block", hash_bucket("vec_id", blocks)), rows.withColumn(
        "block", explode_buckets(blocks)
    )
    num_partitions = compute_task_count(
        spark, block_counts.agg(F.sum(blocks)).first()[0] or 0, least=1, most=64
    )
    probe_groups, row_groups = (
        df.repartition(num_partitions, "cell", "block").groupBy("cell", "block")
        for df in sides
    )
    candidates = probe_groups.cogroup(row_groups).applyInArrow(
        scan, "query_id long, vec_id long, score double"
    )
    nearest = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _sample_vectors(vectors: DataFrame, count: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` of ``count`` rows, prefiltering so that each task does not emit ``size`` rows."""
    prefiltered = vectors.filter(
        uniform(["vec_id"], seed, "sample") * count < 1.1 * size + 100
    )
    return (
        prefiltered.orderBy(keyed_hash(["vec_id"], seed, "order"), "vec_id")
        .limit(size)
        .toArrow()
    )


def _pack_leaves(
    leaf_sizes: np.ndarray, rows_per_cell: int
) -> tuple[list[int], list[int]]:
    """Return each leaf's first cell and cell count. Consecutive leaves share a cell as long as they fit."""
    first_cell = []
    cell_count = []
    total_cells = 0
    current_rows = math.inf
    for size in leaf_sizes.tolist():
        cells_needed = max(1, math.ceil(size / rows_per_cell))
        if current_rows + size > rows_per_cell:
            total_cells = total_cells + cells_needed
            current_rows = 0
        current_rows += size
        first_cell.append(total_cells - cells_needed)
        cell_count.append(cells_needed)
    return first_cell, cell_count


def _scan_cell(probes: pa.Table, cell: pa.Table, dim: int, k: int) -> pa.Table:
    cell = cell.sort_by("leaf")
    row_ids = cell["vec_id"].to_numpy()
    vectors = to_matrix(cell["vector"], dim)
    row_leaves = cell["leaf"].to_numpy()

    def scan_batch(batch: pa.Table) -> pa.Table:
        query_indices = pc.list_parent_indices(batch["leaves"]).to_numpy()
        leaves = pc.list_flatten(batch["leaves"]).to_numpy()
        visits = [
            (
                query_indices[leaves == leaf],
                slice(*np.searchsorted(row_leaves, [leaf, leaf + 1])),
            )
            for leaf in np.unique(leaves)
        ]
        knn = _exact_knn(
            batch["vec_id"].to_numpy(),
            to_matrix(batch["vector"], dim),
            row_ids,
            vectors,
            visits,
            k,
        )
        return pa.table(knn.columns())

    starts = range(0, max(len(probes), 1), QUERIES_PER_BATCH)
    return pa.concat_tables(
        scan_batch(probes.slice(start, QUERIES_PER_BATCH)) for start in starts
    )


@dataclass(frozen=True)
class _SearchResult:
    query_ids: np.ndarray
    rows: np.ndarray
    row_ids: np.ndarray
    scores: np.ndarray

    def columns(self) -> dict[str, np.ndarray]:
        return {
            "query_id": self.query_ids,
            "vec_id": self.row_ids,
            "score": self.scores,
        }


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    vectors: np.ndarray,
    visits: list[tuple[np.ndarray, slice]],
    k: int,
) -> _SearchResult:
    """Find each query's exact ``k`` nearest neighbours within ``visits``, a list of (query indices, row slice) pairs.

    Matrix products approximate every squared distance within a known error bound. Exact distances are then computed
    from vector differences, only for the rows that could still be in the top ``k``.
    """
    query_norms = np.einsum("ij,ij->i", queries, queries)
    row_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_candidate = np.zeros((len(query_ids), len(row_ids)), bool)
    approx_sq_dists = np.zeros((len(query_ids), len(row_ids)))
    for query_indices, span in visits:
        is_candidate[query_indices, span] = (
            query_ids[query_indices, None] != row_ids[span]
        )
        approx_sq_dists[query_indices, span] = (
            query_norms[query_indices, None]
            + row_norms[span]
            - 2 * queries[query_indices] @ vectors[span].T
        )

    relative_error = 4 * (queries.shape[1] + 2) * np.finfo(float).eps
    result_query_ids = [np.empty(0, np.int64)]
    rows = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for i, query in enumerate(queries):
        candidates = np.flatnonzero(is_candidate[i])
        if len(candidates) > k:
            sq_dists = approx_sq_dists[i, candidates]
            errors = relative_error * (query_norms[i] + row_norms[candidates])
            candidates = candidates[
                ~(sq_dists - errors > np.partition(sq_dists + errors, k - 1)[k - 1])
            ]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort((row_ids[candidates], distances))[:k]
        result_query_ids.append(np.full(len(top_k), query_ids[i]))
        rows.append(candidates[top_k])
        scores.append(distances[top_k])
    rows = np.concatenate(rows)
    return _SearchResult(
        np.concatenate(result_query_ids), rows, row_ids[rows], np.concatenate(scores)
    )
