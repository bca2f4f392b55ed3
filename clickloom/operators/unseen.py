"""Find the articles a user has not visited: all of them, a random sample, or the most popular.

These operators avoid building and filtering the full user-article cross join. Their cost is proportional to the
number of visits plus the output size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from clickloom.concurrency import run_concurrently
from clickloom.functions.formatting import concat_ordered
from clickloom.functions.hashing import explode_buckets, keyed_hash
from clickloom.functions.parsing import empty_as_null, parse_identifier
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import (
    NumberedTable,
    index_ids,
    number_rows,
    top_per_group,
)
from clickloom.operators.tiles import Tiling
from clickloom.sizing import compute_task_count
from clickloom.sources.text import TAB, split_fields
from clickloom.workspace import materialize

ID_SEPARATOR = "-"

# Process articles in blocks of consecutive ids so that row size does not grow with the number of articles.
ARTICLES_PER_BLOCK = 32_768

# Bounds on the number of output rows per task.
MIN_ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 20_000_000


def unseen_pairs(
    visits: DataFrame,
    block_size: int = ARTICLES_PER_BLOCK,
    details: DataFrame | None = None,
    article_ids: DataFrame | None = None,
) -> DataFrame:
    """Return every unvisited (user, article) pair among the users and articles in the log.

    ``details`` is a narrow table with one row per article. It is joined before the article blocks are exploded, which
    avoids a join on the pairs. Passing a stored ``article_ids`` table saves one scan of the log; it must contain
    exactly the logged articles.
    """
    by_block, _ = _unseen_by_block(visits, block_size, details, article_ids)
    offsets = by_block.select(
        "user_id", "offered", explode("unseen_places").alias("place")
    )
    return offsets.select("user_id", expr("offered[place] AS article")).select(
        "user_id", "article.*"
    )


def unseen_lists(visits: DataFrame, block_size: int = ARTICLES_PER_BLOCK) -> DataFrame:
    """Return each user's ``unseen`` article count and the ids in ascending order, formatted as ``id-id-id``."""
    by_block, num_blocks = _unseen_by_block(visits, block_size)
    news_ids = transform(
        "unseen_places", lambda offset: col("offered")[offset]["news_id"]
    )
    unseen_count = size("unseen_places").cast("long")
    id_list = array_join(news_ids, ID_SEPARATOR)
    block_lists = by_block.select(
        "user_id", "block", unseen_count.alias("unseen"), id_list.alias("news_ids")
    )
    if num_blocks == 1:
        return block_lists.drop("block")
    return (
        block_lists.withColumn("news_ids", empty_as_null(col("news_ids")))
        .groupBy("user_id")
        .agg(
            F.sum("unseen").alias("unseen"),
            concat_ordered("block", "news_ids", ID_SEPARATOR).alias("news_ids"),
        )
    )


def explode_id_lists(lines: DataFrame) -> DataFrame:
    """Explode ``user<TAB>id-id-id`` lines into pairs, with each id's 1-based list position as ``place``.

    Malformed lines and ids are skipped; skipping an id does not shift the positions of later ones.
    """
    fields = split_fields(col("raw_line"), TAB)
    id_lists = lines.filter(size(fields) == 2).select(
        "line_id",
        parse_identifier(get(fields, 0)).alias("user_id"),
        get(fields, 1).alias("packed"),
    )
    exploded = id_lists.select(
        "line_id", "user_id", posexplode(split_fields(col("packed"), ID_SEPARATOR))
    )
    pairs = exploded.select(
        "line_id",
        (col("pos") + 1).alias("place"),
        "user_id",
        parse_identifier(col("col")).alias("news_id"),
    )
    return pairs.dropna(subset=["user_id", "news_id"])


def sample_unseen_pairs(
    visits: DataFrame, share: float, seed: int, block_size: int = ARTICLES_PER_BLOCK
) -> DataFrame:
    """Sample each unvisited (user, article) pair independently with probability ``share``.

    Uses gap sampling: geometrically distributed skips between sampled articles give the same distribution as one
    Bernoulli trial per article, at a cost proportional to the sample size.
    """
    if not 0 < share < 1:
        raise ValueError(
            f"the share of unseen pairs to draw must lie between 0 and 1, not {share}"
        )
    articles, num_tasks = _index_articles_and_size_tasks(visits, visits, share)
    start = col("block").cast("long") * block_size
    blocks = explode_buckets(max(1, math.ceil(articles.count / block_size)))
    user_blocks = (
        _readers(visits)
        .withColumn("block", blocks)
        .repartition(num_tasks, "user_id", "block")
    )
    sampling_ranges = user_blocks.select(
        "user_id",
        start.alias("start"),
        least(start + block_size, lit(articles.count)).alias("end"),
        keyed_hash(["user_id", "block"], seed, "unseen").alias("state"),
    )

    def sample_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user, position, end, state = (column.to_numpy() for column in batch.columns)
            position = position - 1
            state = state.view(np.uint64)
            while user.size:
                # One step of SplitMix64 (Steele, Lea and Flood, 2014), vectorized across users.
                state = state + np.uint64(0x9E3779B97F4A7C15)
                bits = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
                bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
                uniform = ((bits ^ (bits >> 31)) >> 11) / 2.0**53

                gap = np.minimum(np.log1p(-uniform) / math.log1p(-share), block_size)
                position = position + 1 + gap.astype(np.int64)
                in_range = position < end
                user = user[in_range]
                position = position[in_range]
                end = end[in_range]
                state = state[in_range]
                yield pa.record_batch({"user_id": user, "position": position})

    positions = sampling_ranges.mapInArrow(
        sample_positions, "user_id bigint, position bigint"
    )
    sampled = join_unskewed(positions, articles.rows, ["position"]).select(
        "user_id", "news_id"
    )
    return sampled.join(_seen_pairs(visits), ["user_id", "news_id"], "left_anti")


def most_popular_unseen(visits: DataFrame, count: int) -> DataFrame:
    """Return each user's top ``count`` unvisited articles by ``score``, the number of distinct visitors.

    With articles ranked by score, a user's top unseen articles are either in the overall top ``count`` or at most
    ``count`` ranks below an article the user has seen. Only those candidates are evaluated.
    """
    seen = materialize(_seen_pairs(visits))
    scores = seen.groupBy("news_id").agg(F.count("*").alias("score"))
    ranking = number_rows(scores, [desc("score"), "news_id"], "rank")

    seen_ranks = join_lookup(
        seen, ranking.rows.select("news_id", "rank"), ["news_id"]
    ).select("user_id", "rank")
    sentinel_ranks = _readers(seen).withColumn("rank", lit(-1).cast("long"))
    candidates = seen_ranks.unionByName(sentinel_ranks).withColumn(
        "step", explode_buckets(count + 1)
    )
    unseen_ranks = (
        candidates.groupBy("user_id", (col("rank") + col("step")).alias("rank"))
        .agg(F.min("step").alias("distance"))
        .filter(col("distance") > 0)
    )
    top_ranks = materialize(top_per_group(unseen_ranks, ["user_id"], ["rank"], count))
    return join_lookup(top_ranks, ranking.rows, ["rank"]).select(
        "user_id", "place", "news_id", "score"
    )


def _seen_pairs(visits: DataFrame) -> DataFrame:
    return visits.select("user_id", "news_id").distinct()


def _readers(visits: DataFrame) -> DataFrame:
    return visits.select("user_id").distinct()


def _index_articles_and_size_tasks(
    users_df: DataFrame, articles_df: DataFrame, share: float
) -> tuple[NumberedTable, int]:
    """Index the articles and compute the task count needed to generate the fraction ``share`` of user-article pairs."""
    spark = users_df.sparkSession
    articles, (num_users,) = run_concurrently(
        spark,
        lambda: index_ids(articles_df, "news_id", "position"),
        users_df.agg(approx_count_distinct("user_id")).first,
    )
    estimated_rows = num_users * articles.count * share
    return articles, compute_task_count(
        spark, estimated_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )


def _unseen_by_block(
    visits: DataFrame,
    block_size: int,
    details: DataFrame | None = None,
    article_ids: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row per user and ``block``, and the number of blocks.

    ``offered`` holds the block's articles in ascending order; ``unseen_places`` holds the offsets of unvisited ones.
    """
    users = materialize(_readers(visits))
    articles, num_tasks = _index_articles_and_size_tasks(
        users, visits if article_ids is None else article_ids, share=1.0
    )
    num_blocks = max(1, math.ceil(articles.count / block_size))
    tiling = Tiling(math.ceil(num_tasks / num_blocks), num_blocks)

    block_expr = f"int(position div {block_size}) AS block"
    offset_expr = f"int(position % {block_size}) AS place"
    article_offsets = articles.rows.selectExpr("news_id", block_expr, offset_expr)
    enriched = (
        article_offsets
        if details is None
        else article_offsets.join(details, "news_id", "left")
    )
    article = struct(*enriched.drop("block", "place").columns)
    article_blocks = enriched.groupBy("block").agg(
        sort_array(collect_list(article)).alias("offered")
    )
    seen = join_lookup(
        visits.select("user_id", "news_id"), article_offsets, ["news_id"]
    )
    tiled_users = tiling.user_side(users, seen, "place")

    user_blocks = tiled_users.join(
        tiling.item_side(article_blocks).hint("shuffle_hash"), "tile", "left"
    )
    offsets = sequence(lit(0), size("offered") - 1)
    unseen = array_except(offsets, coalesce("seen", array())).alias("unseen_places")
    return user_blocks.select("user_id", "block", "offered", unseen), num_blocks
