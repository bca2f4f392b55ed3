"""Distributed version of the universe-partition similarity join in ``pigeonhole``.

Sets are packed into blocks of bounded size, with similar sets co-located. The index has two levels: a global table
of signature counts per block, and posting lists within each block. A set's lookup allocation, based on global
posting list lengths, determines which other blocks it probes. Candidates are generated and verified within a task,
so candidate pairs are never materialized, and arbitrarily long posting lists are split across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log2,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import to_list_array, concat_ranges, mark_run_starts
from clickloom.llm.lookups import join_narrow
from clickloom.llm.pigeonhole import (
    Block,
    SegmentedSets,
    SegmentIndex,
    Similarity,
    allocate_lookups,
    find_verified_links,
)
from clickloom.llm.shingles import sets_from_lists
from clickloom.llm.workers import frugal
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import running_totals
from clickloom.workspace import materialize

SHINGLES_PER_BLOCK = 128_000

# Per-set overhead added to the shingle count when sizing blocks. This bounds the number of sets in a block.
SET_OVERHEAD = 16

# A dense cluster is at least this many sets sharing an anchor. A view's anchors are its ``DENSE_CLUSTER_ANCHORS``
# lowest signatures.
DENSE_CLUSTER_SIZE = 64
DENSE_CLUSTER_ANCHORS = 16

LINK_COLUMNS = ("a", "b", "intersection", "union")


def find_all_links(
    sets: DataFrame,
    similarity: Similarity,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each pair of similar sets once, with columns ``a``, ``b``, ``intersection`` and ``union``.

    ``sets`` must be a materialized table with a unique ``node`` and non-empty ``shingles`` in each row.
    """
    members = sets.select(
        "node", "shingles", col("node").alias("label"), col("shingles")[0].alias("near")
    )
    return _join_blocks(members, similarity, shingles_per_block, spanning=False)


def find_spanning_links(
    sets: DataFrame,
    similarity: Similarity,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return links ``(a, b)`` that form the same connected components as ``find_all_links``.

    To avoid quadratic cost in a dense cluster of near duplicates, each member is first verified against the cluster's
    hub only. Members that match the hub are already connected, so they are not compared with each other; they are
    still compared with every other candidate.
    """
    hubs = materialize(_find_hubs(sets, similarity))
    members = join_narrow(sets, hubs, ["node"], "left").select(
        "node",
        "shingles",
        when(col("linked"), col("hub")).otherwise(col("node")).alias("label"),
        coalesce("hub", col("shingles")[0]).alias("near"),
    )
    links = _join_blocks(members, similarity, shingles_per_block, spanning=True)
    return links.select("a", "b").union(hubs.filter("linked").select("node", "hub"))


def _find_hubs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a hub to each ``node`` in a dense cluster and check whether the pair meets the similarity threshold.

    The hub is the set with the highest ``typical`` score among those ranked first for at least two of the node's anchors.
    """

    @frugal
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                segmented = SegmentedSets(
                    sets_from_lists(chunk["shingles"]), similarity
                )
                views = segmented.view[segmented.filled]
                subsets = segmented.subset[segmented.filled].view(np.int64)
                anchor_indices = concat_ranges(
                    np.flatnonzero(mark_run_starts(views)),
                    np.minimum(np.bincount(views), DENSE_CLUSTER_ANCHORS),
                )
                anchor_nodes = chunk.select(["node", "typical"]).take(
                    segmented.owner[views[anchor_indices]]
                )
                yield anchor_nodes.append_column(
                    "anchor",
                    pa.array(subsets[np.lexsort((subsets, views))[anchor_indices]]),
                )

    scored_sets = sets.select("node", "typical", "shingles")
    anchors = materialize(
        scored_sets.mapInArrow(
            extract_anchors, "node long, typical double, anchor long"
        )
    )
    leaders = anchors.groupBy("anchor").agg(
        F.max(struct("typical", "node")).alias("leader"), count("*").alias("n")
    )
    dense_anchors = join_narrow(
        anchors, leaders.filter(col("n") >= DENSE_CLUSTER_SIZE), ["anchor"]
    )
    hub_candidates = (
        dense_anchors.groupBy("node", "leader").count().filter(col("count") >= 2)
    )
    hub_assignments = materialize(
        hub_candidates.groupBy("node").agg(F.max("leader")["node"].alias("hub"))
    )

    hub_lookup = sets.select(
        col("node").alias("hub"), col("shingles").alias("hub_shingles")
    )
    hub_sets = join_narrow(
        hub_lookup, hub_assignments.select("hub").distinct(), ["hub"]
    )
    pairs = join_lookup(
        join_narrow(sets, hub_assignments, ["node"]),
        hub_sets,
        ["hub"],
        skew_like=hub_assignments,
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    is_linked = similarity.is_met(
        intersection_size, size("shingles") + size("hub_shingles") - intersection_size
    )
    return pairs.select("node", "hub", is_linked.alias("linked"))


def _join_blocks(
    members: DataFrame, similarity: Similarity, shingles_per_block: int, spanning: bool
) -> DataFrame:
    @frugal
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_members, probe_nodes in zip(batch["members"], batch["visitors"]):
                probe_block = _as_block(probe_nodes) if probe_nodes.is_valid else None
                links = np.array(
                    list(
                        find_verified_links(
                            _as_block(block_members), probe_block, similarity, spanning
                        )
                    ),
                    np.int64,
                )
                yield pa.record_batch(
                    list(links.reshape(-1, len(LINK_COLUMNS)).T), names=LINK_COLUMNS
                )

    blocks = materialize(_pack_blocks(members, shingles_per_block))
    probe_routes = _route_probes(
        blocks, materialize(_build_shared_postings(blocks, similarity)), similarity
    )
    probe_batches = _batch_probe_nodes(
        join_narrow(members, probe_routes, ["node"]), shingles_per_block
    )
    blocks_with_probes = join_lookup(probe_batches, blocks, ["block"]).unionByName(
        blocks, allowMissingColumns=True
    )
    schema = ", ".join(f"`{name}` long" for name in LINK_COLUMNS)
    return blocks_with_probes.select("members", "visitors").mapInArrow(
        verify_candidates, schema
    )


def _pack_blocks(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return one row per ``block`` with its ``members`` and ``crowd``, their common label (null if labels differ).

    Sets are packed by size band, so a frequent signature, which belongs to one band, spans few blocks.
    """
    size_band = floor(log2(size("shingles")))
    is_linked = col("label") == col("near")
    weights = members.select(
        "node",
        size_band.alias("band"),
        "near",
        is_linked.alias("linked"),
        _shingle_set_weight(),
    )
    cumulative_weights = running_totals(
        weights, ["band", "near", "linked", "node"], {"filled": "weight"}
    )
    block_assignments = cumulative_weights.select(
        "node", expr(f"(filled - weight) div {shingles_per_block}").alias("block")
    )
    cluster_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "crowd"
    )
    return (
        join_narrow(members, block_assignments, ["node"])
        .groupBy("block")
        .agg(cluster_label, _collect_nodes().alias("members"))
    )


def _build_shared_postings(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the global index of signatures that occur in multiple blocks, with one row per signature and block.

    A posting is ``inner`` if its block belongs to the dense cluster with the highest per-block count of the signature.
    """

    @frugal
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, members in enumerate(batch["members"]):
                lengths = SegmentIndex(
                    SegmentedSets(_as_block(members).sets, similarity)
                ).lengths
                columns = {
                    name: pa.repeat(batch[name][row_index], len(lengths.signatures))
                    for name in ("block", "crowd")
                }
                counts = {"subsets": lengths.subsets, "deletions": lengths.deletions}
                yield pa.record_batch(
                    columns | {"signature": lengths.signatures.view(np.int64)} | counts
                )

    signature_window = Window.partitionBy("signature")
    dominant_cluster = max_by(
        "crowd", when(col("crowd").isNotNull(), col("subsets") + col("deletions"))
    )
    totals = {
        "blocks": count("*").over(signature_window),
        "all_subsets": F.sum("subsets").over(signature_window),
        "all_deletions": F.sum("deletions").over(signature_window),
        "inner": coalesce(
            col("crowd") == dominant_cluster.over(signature_window), lit(False)
        ),
    }
    postings = blocks.mapInArrow(
        emit_postings,
        "block long, crowd long, signature long, subsets long, deletions long",
    )
    return (
        postings.withColumns(totals).filter(col("blocks") > 1).drop("blocks", "crowd")
    )


def _route_probes(
    blocks: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each ``node`` with every other ``block`` that holds part of a posting list the node must probe."""

    @frugal
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_block, members, shared_postings in zip(
                batch["block"], batch["members"], batch["shared"]
            ):
                block_requests = _allocate_and_build_requests(
                    _as_block(members), shared_postings.values, similarity
                )
                yield block_requests.append_column(
                    "source", pa.repeat(source_block, len(block_requests))
                )

    posting_stats = collect_list(
        struct("signature", "all_subsets", "all_deletions", "inner")
    ).alias("shared")
    blocks_with_stats = blocks.join(
        postings.groupBy("block").agg(posting_stats).hint("merge"), "block"
    )
    schema = (
        "signature long, deleted boolean, inner boolean, nodes array<long>, source long"
    )
    requests = blocks_with_stats.mapInArrow(emit_requests, schema)

    # All members of two inner blocks are already connected, so the join key excludes inner-inner pairs.
    target_inner_flags = when(col("inner"), lit([False])).otherwise(lit([False, True]))
    matched_requests = requests.withColumn("inner", explode(target_inner_flags)).join(
        postings, ["signature", "inner"]
    )
    posting_count = when(col("deleted"), col("deletions")).otherwise(col("subsets"))
    routes = matched_requests.filter(
        (posting_count > 0) & (col("source") != col("block"))
    ).groupBy("source", "block")
    nodes = routes.agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
    return nodes.select(explode("nodes").alias("node"), "block")


def _allocate_and_build_requests(
    block: Block, shared_postings: pa.StructArray, similarity: Similarity
) -> pa.RecordBatch:
    """Allocate lookups using global posting list lengths and build the cross-block probe requests.

    Returns one row per probed list that has entries in other blocks, along with the nodes that probe it.
    """
    segmented = SegmentedSets(block.sets, similarity)
    lengths = SegmentIndex(segmented).lengths
    shared_indices, _ = lengths.find(
        shared_postings.field("signature").to_numpy().view(np.uint64)
    )
    local_lengths = np.column_stack([lengths.subsets, lengths.deletions])
    global_lengths = local_lengths.copy()
    is_inner = np.zeros(len(local_lengths), bool)
    global_lengths[shared_indices] = np.column_stack(
        [shared_postings.field("all_subsets"), shared_postings.field("all_deletions")]
    )
    is_inner[shared_indices] = shared_postings.field("inner").to_numpy(
        zero_copy_only=False
    )

    set_indices, list_ids = allocate_lookups(
        segmented,
        lengths._replace(subsets=global_lengths[:, 0], deletions=global_lengths[:, 1]),
        True,
    )
    remote_indices = np.flatnonzero((global_lengths > local_lengths).ravel()[list_ids])
    remote_indices = remote_indices[np.argsort(list_ids[remote_indices], kind="stable")]
    requested_lists, node_counts = np.unique(
        list_ids[remote_indices], return_counts=True
    )
    columns = {
        "signature": lengths.signatures[requested_lists // 2].view(np.int64),
        "deleted": requested_lists % 2 == 1,
        "inner": is_inner[requested_lists // 2],
        "nodes": to_list_array(block.nodes[set_indices[remote_indices]], node_counts),
    }
    return pa.record_batch(columns)


def _batch_probe_nodes(probe_nodes: DataFrame, shingles_per_block: int) -> DataFrame:
    """Group the nodes that probe each ``block`` into ``visitors`` batches of roughly one block's size."""
    probe_nodes = materialize(
        probe_nodes.select("block", "node", "label", "shingles", _shingle_set_weight())
    )
    batch_counts = probe_nodes.groupBy("block").agg(
        ceil(F.sum("weight") / shingles_per_block).alias("parties")
    )
    batch_id = pmod(xxhash64("node"), col("parties")).alias("party")
    grouped = join_narrow(probe_nodes, batch_counts, ["block"]).groupBy(
        "block", batch_id
    )
    return materialize(grouped.agg(_collect_nodes().alias("visitors")).drop("party"))


def _shingle_set_weight() -> Column:
    return (size("shingles") + SET_OVERHEAD).alias("weight")


def _collect_nodes() -> Column:
    return collect_list(struct("node", "label", "shingles"))


def _as_block(members: pa.ListScalar) -> Block:
    nodes, labels, shingles = members.values.flatten()
    return Block(nodes.to_numpy(), labels.to_numpy(), sets_from_lists(shingles))
