"""Content-based recommendations: rank each reader's unread articles by exact cosine similarity of word weights.

Joining readers to articles on word would produce a row for every word that a pair shares. Instead, each vector is
packed into one row, and pairs are scored by matrix multiplication in bounded tiles, each reduced to top-k immediately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from clickloom.concurrency import map_concurrently
from clickloom.functions.hashing import hash_bucket
from clickloom.models.recommendation import score_tiles
from clickloom.models.top_scores import find_seen_indices, pop_top_scores
from clickloom.models.word_bags import BagPacker
from clickloom.operators.ranking import top_per_group
from clickloom.operators.tiles import Tiling
from clickloom.sizing import compute_task_count
from clickloom.workspace import materialize

# A tile has about TILE_SIDE readers by TILE_SIDE articles. Vectors are densified WORDS_PER_BATCH words at a time.
TILE_SIDE = 2_048
WORDS_PER_BATCH = 1_024


def recommend_by_content(
    readers: DataFrame,
    articles: DataFrame,
    visits: DataFrame,
    count: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return up to ``count`` rows of ``(user_id, place, news_id, score)`` per reader. Ties go to the lower ``news_id``.

    ``readers`` and ``articles`` each have an id column, a ``word_id`` and a non-negative ``weight``. Only articles
    with positive cosine similarity that are not in the reader's ``visits`` are recommended.
    """
    if count < 1:
        raise ValueError("a recommendation list needs at least one place")
    readers, articles = readers.filter(col("weight") > 0), materialize(
        articles.filter(col("weight") > 0)
    )
    packer = BagPacker.suited_to(articles)

    def select_tile_top_k(
        reader_shard: pa.Table, article_block: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        article_block = article_block.sort_by("news_id")
        news_ids = article_block["news_id"].to_numpy()
        # Round to float32 so that articles with identical text tie exactly, regardless of their position in a tile.
        similarities = _cosine_similarities(
            packer, reader_shard["bag"], article_block["bag"]
        ).astype(np.float32)
        similarities[find_seen_indices(reader_shard, news_ids)] = 0
        columns, scores = pop_top_scores(similarities, min(count, len(news_ids)))
        rows, ranks = np.nonzero(scores > 0)
        yield [
            reader_shard["user_id"].to_numpy()[rows],
            news_ids[columns[rows, ranks]],
            scores[rows, ranks],
        ]

    spark = readers.sparkSession
    packed_dfs = (packer.pack(readers, "user_id"), packer.pack(articles, "news_id"))
    readers, articles = map_concurrently(spark, materialize, packed_dfs)
    n_shards = compute_task_count(
        spark, readers.count(), max(1, tile_side // 4), tile_side
    )
    tiling = Tiling(n_shards, max(1, math.ceil(articles.count() / tile_side)))
    seen_df, candidates_df = (
        df.withColumn("block", hash_bucket("news_id", tiling.blocks))
        for df in (visits, articles)
    )
    tile_inputs = tiling.user_side(readers, seen_df, "news_id"), tiling.item_side(
        candidates_df
    )
    tile_top_k_df = score_tiles(
        *tile_inputs, select_tile_top_k, "user_id bigint, news_id bigint, score double"
    )
    ranked_df = top_per_group(
        tile_top_k_df, ["user_id"], [desc("score"), "news_id"], count
    )
    return ranked_df.select("user_id", "place", "news_id", "score")


def _cosine_similarities(
    packer: BagPacker, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise cosine similarities, multiplying only over the words present on both sides."""
    sparse_entries = [packer.unit_entries(bags) for bags in (left, right)]
    shared_words = np.intersect1d(sparse_entries[0][1], sparse_entries[1][1])
    similarities = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_words), WORDS_PER_BATCH):
        batch_words = shared_words[start : start + WORDS_PER_BATCH]
        left_dense = np.zeros((len(left), len(batch_words)))
        right_dense = np.zeros((len(right), len(batch_words)))
        for dense, (rows, words, values) in zip(
            (left_dense, right_dense), sparse_entries
        ):
            in_batch = np.isin(words, batch_words)
            dense[rows[in_batch], np.searchsorted(batch_words, words[in_batch])] = (
                values[in_batch]
            )
        similarities += left_dense @ right_dense.T
    return similarities
