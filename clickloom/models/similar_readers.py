"""Approximate nearest neighbour search over readers, by the cosine similarity of their word weights.

To avoid comparing all pairs, readers are sorted by weighted MinHash values, which tends to put similar readers close
together. The ordering is split into blocks of bounded size, and one matrix product gives the exact similarities within
each block. Multiple independent orderings raise the chance that a similar pair shares a block. The number needed
depends on the data, so a sample is scored against all readers and orderings are added until it meets a quality target.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from clickloom.functions.hashing import explode_buckets, uniform
from clickloom.models.top_scores import pop_top_scores
from clickloom.models.word_bags import BagPacker
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import number_rows, top_per_group
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.sizing import compute_task_count
from clickloom.workspace import materialize

log = logging.getLogger(__name__)

READERS_PER_BLOCK = 1_024
NUM_ORDERINGS = 8

# A neighbour list passes if its similarities sum to this fraction of the optimum. The target is a 90% pass rate. The
# sample must meet a higher rate, so a dataset that misses the target passes by chance less than 1% of the time.
MIN_SIMILARITY_SUM_RATIO = 0.9
SAMPLED_READERS = 256
MIN_SAMPLE_PASS_RATE = 0.95

PAIR_COLUMNS = ["user_id", "neighbor_id", "similarity"]

# A block's vectors are converted to dense form this many words at a time.
WORDS_PER_BATCH = 2_048


def similar_readers(
    weights: DataFrame,
    count: int,
    orders: int = NUM_ORDERINGS,
    block_size: int = READERS_PER_BLOCK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find up to ``count`` nearest neighbours per reader from ``(user_id, word_id, weight)`` rows.

    Returns ``(user_id, place, neighbor_id, similarity)``. Neighbour selection is approximate, but similarities are
    exact and positive. Every reader who shares a weighted word with another gets at least one neighbour. The search
    adds ``orders`` orderings at a time until a sample indicates that 90% of those readers reach 90% of their optimal
    similarity sum.
    """
    if orders < 1:
        raise ValueError(f"orders must be at least 1, not {orders}")
    weights = materialize(
        weights.filter(col("weight") > 0).select("user_id", "word_id", "weight")
    )
    packer = BagPacker.suited_to(weights)
    vectors = materialize(packer.pack(weights, "user_id"))
    search_blocks = partial(_top_neighbors_within_blocks, vectors, packer, count)
    num_readers = vectors.count()
    blocks = max(1, -(-num_readers // block_size))

    def search_orderings(offset: int) -> DataFrame:
        signatures = materialize(
            weights.groupBy("user_id").agg(_minhash_signature(offset, orders, seed))
        )
        sort_keys = signatures.select(
            "user_id",
            "draws",
            posexplode(F.slice("draws", 1, orders)).alias("order", "first"),
        )
        sort_keys = sort_keys.selectExpr(
            "user_id",
            f"order + {offset} AS turn",
            "first",
            "draws[order + 1] AS second",
        )
        numbered = number_rows(
            sort_keys,
            ["turn", "first", "second", xxhash64("user_id", "turn")],
            "number",
        ).rows
        assignments = numbered.select(
            "user_id",
            expr(f"number * {blocks} div {max(num_readers, 1)}").alias("block"),
        )
        return search_blocks(assignments, orders * blocks)

    candidate_pairs = materialize(search_orderings(0))
    fallback_pairs = search_blocks(
        _assign_fallback_blocks(weights, vectors, candidate_pairs), blocks
    )
    neighbors = _top_neighbors(candidate_pairs.union(fallback_pairs), count)
    if blocks == 1:
        return neighbors

    neighbors = materialize(neighbors)
    exact_sums = _exact_similarity_sums(weights, vectors, packer, count, blocks, seed)
    num_orderings = orders
    while not _meets_quality_target(neighbors, exact_sums, num_orderings):
        if num_orderings >= 2 * blocks:
            # At this point an all-pairs comparison costs no more than the orderings already searched.
            return _top_neighbors(
                search_blocks(_assign_all_pairs_blocks(vectors, blocks), 2 * blocks**2),
                count,
            )
        neighbors = materialize(
            _top_neighbors(
                neighbors.select(PAIR_COLUMNS).union(search_orderings(num_orderings)),
                count,
            )
        )
        num_orderings += orders
    return neighbors


def _top_neighbors(pairs: DataFrame, count: int) -> DataFrame:
    pairs = pairs.groupBy("user_id", "neighbor_id").agg(
        F.max("similarity").alias("similarity")
    )
    neighbors = top_per_group(
        pairs, ["user_id"], [desc("similarity"), "neighbor_id"], count
    )
    return neighbors.select("user_id", "place", "neighbor_id", "similarity")


def _exact_similarity_sums(
    weights: DataFrame,
    vectors: DataFrame,
    packer: BagPacker,
    count: int,
    blocks: int,
    seed: int,
) -> DataFrame:
    """Sum the exact top ``count`` similarities for a sample of the readers who share a word with another reader."""
    words = weights.select("user_id", "word_id")
    shared_words = (
        words.groupBy("word_id").count().filter("count > 1").select("word_id")
    )
    eligible_readers = (
        join_lookup(words, shared_words, ["word_id"], "left_semi")
        .select("user_id")
        .distinct()
    )
    sample = materialize(
        eligible_readers.orderBy(uniform(["user_id"], seed, "sample"), "user_id").limit(
            SAMPLED_READERS
        )
    )
    hash_assignments = vectors.select(
        "user_id", pmod(xxhash64("user_id"), lit(blocks)).alias("block")
    )
    assignments = hash_assignments.union(
        sample.withColumn("block", explode_buckets(blocks))
    ).distinct()
    candidate_pairs = _top_neighbors_within_blocks(
        vectors, packer, count, assignments, blocks
    )
    pairs = candidate_pairs.join(broadcast(sample), "user_id", "left_semi")
    return materialize(
        _top_neighbors(pairs, count)
        .groupBy("user_id")
        .agg(F.sum("similarity").alias("ideal"))
    )


def _meets_quality_target(
    neighbors: DataFrame, exact_sums: DataFrame, orders: int
) -> bool:
    sums = (
        neighbors.join(broadcast(exact_sums), "user_id")
        .groupBy("user_id", "ideal")
        .agg(F.sum("similarity").alias("sum"))
    )
    num_passed = sums.filter(
        col("sum") >= MIN_SIMILARITY_SUM_RATIO * col("ideal")
    ).count()
    num_sampled = exact_sums.count()
    log.info(
        "after %d orders, %d of %d sampled readers have a good list",
        orders,
        num_passed,
        num_sampled,
    )
    return num_passed >= MIN_SAMPLE_PASS_RATE * num_sampled


def _assign_all_pairs_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """Hash readers into buckets of half the block size, and create a block for every pair of buckets."""
    num_buckets = 2 * blocks
    assignments = vectors.select(
        "user_id", pmod(xxhash64("user_id"), lit(num_buckets)).alias("own")
    )
    assignments = assignments.withColumn("other", explode_buckets(num_buckets)).filter(
        "own != other"
    )
    return assignments.selectExpr(
        "user_id", f"least(own, other) * {num_buckets} + greatest(own, other) AS block"
    )


def _minhash_signature(offset: int, orders: int, seed: int) -> Column:
    return array(
        *(_weighted_minhash(offset + i, seed) for i in range(orders + 1))
    ).alias("draws")


def _weighted_minhash(hash_index: int, seed: int) -> Column:
    """Sample one of a reader's words with probability proportional to its squared weight, using exponential keys."""
    exponential_key = -log1p(-uniform(["word_id"], seed, f"word {hash_index}"))
    return min_by("word_id", exponential_key / (col("weight") * col("weight")))


def _assign_fallback_blocks(
    weights: DataFrame, vectors: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Assign each unmatched reader to a block with another reader who shares one of their words."""
    unmatched = vectors.select("user_id").join(candidate_pairs, "user_id", "left_anti")
    unmatched_weights = materialize(
        join_lookup(weights, unmatched, ["user_id"], "left_semi")
    )
    readers_by_word = weights.groupBy("word_id").agg(
        array(F.min("user_id"), F.max("user_id")).alias("holders")
    )
    matches = join_lookup(unmatched_weights, readers_by_word, ["word_id"]).withColumn(
        "other", explode("holders")
    )
    best_matches = (
        matches.filter("other != user_id")
        .groupBy("user_id")
        .agg(F.max(struct("weight", "other")).alias("best"))
    )
    return best_matches.selectExpr(
        "explode(array(user_id, best.other)) AS user_id", "user_id AS block"
    )


def _top_neighbors_within_blocks(
    vectors: DataFrame, packer: BagPacker, count: int, seats: DataFrame, blocks: int
) -> DataFrame:
    def find_block_neighbors(block: pa.Table) -> pa.Table:
        block = block.sort_by("user_id")
        user_ids, (rows, words, values) = block[
            "user_id"
        ].to_numpy(), packer.unit_entries(block["bag"])
        batch_ids, columns = np.divmod(
            np.unique(words, return_inverse=True)[1], WORDS_PER_BATCH
        )

        similarities = np.zeros((len(user_ids), len(user_ids)))
        for batch_id in range(batch_ids.max() + 1):
            dense = np.zeros((len(user_ids), WORDS_PER_BATCH))
            in_batch = batch_ids == batch_id
            dense[rows[in_batch], columns[in_batch]] = values[in_batch]
            similarities += dense @ dense.T
        np.fill_diagonal(similarities, 0)

        # Round to float32 so that identical vectors tie exactly, regardless of their position in the block.
        nearest, scores = pop_top_scores(
            similarities.astype(np.float32), min(count, len(user_ids))
        )
        readers, ranks = np.nonzero(scores > 0)
        pairs = [
            user_ids[readers],
            user_ids[nearest[readers, ranks]],
            scores[readers, ranks].astype(np.float64),
        ]
        return pa.table(pairs, names=PAIR_COLUMNS)

    num_partitions = compute_task_count(vectors.sparkSession, blocks, least=1, most=16)
    blocked_vectors = join_unskewed(
        vectors.select("user_id", "bag"), seats, ["user_id"]
    ).repartition(num_partitions, "block")
    return blocked_vectors.groupBy("block").applyInArrow(
        find_block_neighbors, "user_id bigint, neighbor_id bigint, similarity double"
    )
