"""Exact rankings of each user's unseen items under a factor model.

Users are partitioned into shards and items into blocks. Each task scores one shard against one block, masks seen
items, and reduces the scores locally. The user-item cross join is never materialized, and task size is independent
of the size of either table.

Blocks are ordered by descending item norm. A score is bounded by the product of the user and item norms, so users
are never shuffled to blocks that cannot improve their current top-k list or outrank their target item. Within a
block, ``top_scores`` uses the same bound to stop early.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, expr, lit, size, sqrt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.functions.hashing import hash_bucket
from clickloom.models.factors import FactorModel
from clickloom.models.top_scores import (
    MAX_SLICE_SIZE,
    ROUNDING_MARGIN,
    ItemsByNorm,
    find_seen_indices,
)
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import number_rows, top_per_group
from clickloom.operators.tiles import Tiling
from clickloom.sizing import compute_task_count
from clickloom.workspace import materialize

ITEMS_PER_BLOCK = 50_000
MIN_USERS_PER_SHARD = 2_000
MAX_USERS_PER_SHARD = 200_000
SCORES_IN_MEMORY = 1 << 21

# The total number of blocks searched grows by this factor with each pass.
BLOCK_GROWTH = 8

# Maps a non-empty user shard and a non-empty item block to batches of output columns.
TileScorer = Callable[[pa.Table, pa.Table], Iterator[list[np.ndarray]]]


def recommend(
    model: FactorModel,
    seen: DataFrame,
    count: int,
    users: DataFrame | None = None,
    block_size: int = ITEMS_PER_BLOCK,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top ``count`` items not in ``seen`` for every user in the model, or only for ``users`` if given.

    The output columns are ``(user_id, place, <item>, score)``, with ties broken by ascending item id. The ``scored``
    accumulator is incremented by the number of pairs actually scored.
    """
    if count < 1:
        raise ValueError("a recommendation list needs at least one place")
    item_col = model.item

    def select_top_in_tile(
        shard: pa.Table, item_block: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        items = ItemsByNorm(
            item_block[item_col].to_numpy(),
            _to_factor_matrix(item_block["item_factors"]),
        )
        for batch in _iter_user_batches(shard, SCORES_IN_MEMORY // MAX_SLICE_SIZE):
            factors = _to_factor_matrix(batch["user_factors"])
            thresholds = batch["bar"].to_numpy()
            ids, scores = items.best(
                factors, find_seen_indices(batch, items.ids), thresholds, count
            )
            rows, ranks = np.nonzero(scores > -np.inf)
            yield [
                batch["user_id"].to_numpy()[rows],
                ids[rows, ranks],
                scores[rows, ranks],
            ]
        if scored is not None:
            scored.add(items.scored)

    def search_blocks(
        query_users: DataFrame, num_users: int, start_block: int, num_blocks: int
    ) -> DataFrame:
        """Search up to ``num_blocks`` blocks from ``start_block``, limited per user by the ``reach`` column."""
        candidates = blocked_items.withColumn(
            "block", col("block") - start_block
        ).where(col("block").between(0, num_blocks - 1))
        blocked_seen = _seen_by_block(seen, candidates, item_col)
        tiling = Tiling(_num_shards(query_users, num_users), num_blocks)
        sides = tiling.user_side(
            query_users, blocked_seen, item_col, col("reach")
        ), tiling.item_side(candidates)
        return score_tiles(
            *sides,
            select_top_in_tile,
            f"user_id bigint, {item_col} bigint, score double",
        )

    def select_top_per_user(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["user_id"], [desc("score"), item_col], count)

    query_users, num_users = model.users, model.user_count
    if users is not None:
        query_users, num_users = (
            query_users.join(users, "user_id", "left_semi"),
            users.count(),
        )
    blocked_items, norm_bounds = _blocks_by_norm(model, block_size)
    scored_pairs, start_block = (
        search_blocks(
            query_users.withColumns({"bar": lit(-math.inf), "reach": lit(1)}),
            num_users,
            0,
            1,
        ),
        1,
    )

    while next_bounds := norm_bounds[start_block : start_block * BLOCK_GROWTH]:
        top_items = materialize(select_top_per_user(scored_pairs))
        query_users, scored_pairs = materialize(
            _filter_improvable_users(query_users, top_items, count, next_bounds)
        ), top_items.drop("place")
        num_users, num_blocks = query_users.agg(F.count("*"), F.max("reach")).first()
        if not num_users:
            break
        scored_pairs, start_block = (
            scored_pairs.unionByName(
                search_blocks(query_users, num_users, start_block, num_blocks)
            ),
            start_block * BLOCK_GROWTH,
        )
    return select_top_per_user(scored_pairs).select(
        "user_id", "place", item_col, "score"
    )


def rank_targets(
    model: FactorModel,
    seen: DataFrame,
    targets: DataFrame,
    block_size: int = ITEMS_PER_BLOCK,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the 1-based rank (``place``) of each user's single target item among that user's unseen items.

    Targets that were already seen, or whose user or item is unknown to the model, are dropped. Higher-scoring targets
    are compared with fewer items; a target scoring zero or less is compared with all of them. The ``scored``
    accumulator is incremented by the number of pairs actually scored.
    """
    item_col = model.item

    def count_higher_ranked(
        shard: pa.Table, item_block: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        items = ItemsByNorm(
            item_block[item_col].to_numpy(),
            _to_factor_matrix(item_block["item_factors"]),
        )
        for batch in _iter_user_batches(shard, SCORES_IN_MEMORY // MAX_SLICE_SIZE):
            factors = _to_factor_matrix(batch["user_factors"])
            thresholds = batch["bar"].to_numpy()
            num_higher = items.count_ahead(
                factors,
                find_seen_indices(batch, items.ids),
                thresholds,
                batch[item_col].to_numpy(),
            )
            yield [batch["user_id"].to_numpy(), num_higher]
        if scored is not None:
            scored.add(items.scored)

    join_keys = ["user_id", item_col]
    unseen_targets = targets.select(join_keys).join(
        seen.select(join_keys).distinct(), join_keys, "left_anti"
    )
    target_scores = model.predict(unseen_targets).select(
        *join_keys, col("prediction").cast("float").alias("bar")
    )
    blocked_items, norm_bounds = _blocks_by_norm(model, block_size)
    query_users = _with_candidate_block_count(
        target_scores.join(model.users, "user_id"), norm_bounds
    )
    tiling = Tiling(_num_shards(query_users, model.user_count), len(norm_bounds))
    tiled_users = tiling.user_side(
        query_users,
        _seen_by_block(seen, blocked_items, item_col),
        item_col,
        col("reach"),
    )
    counts = score_tiles(
        tiled_users,
        tiling.item_side(blocked_items),
        count_higher_ranked,
        "user_id bigint, better bigint",
    )
    return counts.groupBy("user_id").agg((F.sum("better") + 1).alias("place"))


def score_tiles(
    users: DataFrame, items: DataFrame, scorer: TileScorer, schema: str
) -> DataFrame:
    """Cogroup the user and item sides of a ``Tiling`` and apply ``scorer`` to each tile."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def score_tile(shard: pa.Table, item_block: pa.Table) -> pa.Table:
        batches = scorer(shard, item_block) if len(shard) and len(item_block) else []
        return pa.concat_tables(
            [
                arrow_schema.empty_table(),
                *(pa.table(columns, schema=arrow_schema) for columns in batches),
            ]
        )

    return (
        users.groupBy("tile")
        .cogroup(items.groupBy("tile"))
        .applyInArrow(score_tile, schema)
    )


def _blocks_by_norm(
    model: FactorModel, block_size: int
) -> tuple[DataFrame, list[float]]:
    """Return the items with a ``block`` assigned by descending norm, and an upper bound on each block's norms."""
    if model.item_count <= block_size:
        return model.items.withColumn("block", lit(0)), [sys.float_info.max]
    with_norms = model.items.withColumn("norm", _norm("item_factors"))
    numbered = number_rows(with_norms, [desc("norm"), model.item], "number").rows
    blocked_items = numbered.withColumn("block", expr(f"int(number div {block_size})"))
    norm_bounds = [
        norm * ROUNDING_MARGIN
        for _, norm in sorted(blocked_items.groupBy("block").max("norm").collect())
    ]
    return blocked_items.drop("norm", "number"), norm_bounds


def _filter_improvable_users(
    query_users: DataFrame, top_items: DataFrame, count: int, norm_bounds: list[float]
) -> DataFrame:
    """Return users whose top-k list can still improve, with a score threshold (``bar``) and block count (``reach``)."""
    thresholds = top_items.where(col("place") == count).select(
        "user_id", col("score").alias("bar")
    )
    with_thresholds = join_unskewed(
        query_users.select("user_id", "user_factors"), thresholds, ["user_id"], "left"
    )
    return _with_candidate_block_count(
        with_thresholds.fillna(-math.inf, ["bar"]), norm_bounds
    ).where("reach > 0")


def _with_candidate_block_count(
    query_users: DataFrame, norm_bounds: list[float]
) -> DataFrame:
    """Add ``reach``: the number of leading blocks whose scores could meet the user's threshold (``bar``)."""
    candidate_bounds = F.filter(
        lit(norm_bounds),
        lambda bound: (bound * col("norm")).cast("float") >= col("bar"),
    )
    return (
        query_users.withColumn("norm", _norm("user_factors"))
        .withColumn("reach", size(candidate_bounds))
        .drop("norm")
    )


def _seen_by_block(
    seen: DataFrame, blocked_items: DataFrame, item_col: str
) -> DataFrame:
    """Return the seen pairs for ``blocked_items`` with their ``block``. Skewed item keys are salted in the join."""
    return join_lookup(
        seen.select("user_id", item_col),
        blocked_items.select(item_col, "block"),
        [item_col],
    )


def _norm(factors_col: str) -> Column:
    return sqrt(
        aggregate(
            factors_col,
            lit(0.0),
            lambda acc, factor: acc + factor.cast("double") * factor,
        )
    )


def _num_shards(users: DataFrame, num_users: int) -> int:
    return compute_task_count(
        users.sparkSession, num_users, MIN_USERS_PER_SHARD, MAX_USERS_PER_SHARD
    )


def _iter_user_batches(users: pa.Table, batch_size: int) -> Iterator[pa.Table]:
    return (
        users.slice(start, batch_size) for start in range(0, len(users), batch_size)
    )


def _to_factor_matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(factors).to_numpy().astype(np.float64).reshape(len(factors), -1)
    )
