"""Connected components for graphs of any size and topology, using randomised contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from clickloom.llm.arrays import mix64
from clickloom.llm.lookups import join_narrow
from clickloom.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``root`` of its component, ignoring self-loops.

    In each iteration, tasks contract bounded partitions of the graph, and each node is relabelled with the
    lowest-ranked root assigned to it. Ranks are re-randomised every iteration, so a chain shrinks by a constant factor
    each time and a star collapses immediately. Each iteration is materialised to truncate the lineage.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").filter("a != b"))
    while num_edges := edges.count():
        mapping = materialize(
            _contract_edges(edges, math.ceil(num_edges / edges_per_task), len(mappings))
        )
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                join_narrow(edges, mapping.toDF(side, "root"), [side])
                .drop(side)
                .withColumnRenamed("root", side)
            )
        edges = edges.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct())

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = join_narrow(
            mapping.toDF("node", "name"), roots.toDF("name", "root"), ["name"], "left"
        )
        roots = materialize(
            joined.select("node", coalesce("root", "name").alias("root"))
        )
    return roots


def _contract_edges(edges: DataFrame, num_partitions: int, iteration: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes = np.concatenate([partition["a"].to_numpy(), partition["b"].to_numpy()])
        hashes = mix64(mix64(nodes) + np.uint64(iteration)).view(np.int64)
        ranks, first_indices, codes = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = _find_component_roots(len(ranks), *np.split(codes, 2))
        return pa.table(
            {
                "node": nodes[first_indices],
                "root": nodes[first_indices][roots],
                "rank": ranks[roots],
            }
        )

    partitioned_edges = edges.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(num_partitions))
    )
    local_roots = partitioned_edges.groupBy("part").applyInArrow(
        contract_partition, "node long, root long, rank long"
    )
    return local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find: link each edge's larger root to the smaller and compress paths until convergence."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
