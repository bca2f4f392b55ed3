"""Exact BM25 ranking of an indexed corpus for a set of queries, in integers so that no order depends on rounding.

The queries are cut into blocks. A task gets one block and those posting lists of one shard that the block asks
for, and ``range_maximum`` finds each query's best documents there. A small share of the shards goes first. Their
results set, for each query, the score that a document must reach in all others, so the larger the corpus, the more
of it is passed over.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    struct,
)

from clickloom.functions.hashing import hash_bucket, explode_buckets
from clickloom.llm.arrays import utf8_bytes
from clickloom.llm.lexical_index import (
    COUNT_DTYPE,
    DOC_DTYPE,
    LexicalIndex,
    extract_terms,
)
from clickloom.llm.range_maximum import ImpactLists
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import top_per_group
from clickloom.sizing import shuffle_partitions
from clickloom.workspace import materialize

TERMS_PER_BLOCK = 100_000

# One in this many shards is searched first.
PILOT_SAMPLE_INTERVAL = 64


@dataclass(frozen=True)
class Bm25:
    """The usual parameters: ``k1`` in tenths, and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, holders: Column, index: LexicalIndex) -> Column:
        """A term's inverse document frequency, in thousandths."""
        return floor(1000 * log((2.0 * index.n_docs + 2) / (2 * holders + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """In percent. Python's integers take the product, which outgrows 64 bits on a very large corpus."""
        return (
            100
            - self.b_percent
            + (lengths.astype(object) * (self.b_percent * n_docs) // n_terms).astype(
                np.int64
            )
        )

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Saturated term counts, in millionths."""
        counts = counts.astype(np.int64)
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_factors)
        )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    count: int = 20,
    ranking: Bm25 = Bm25(),
    terms_per_block: int = TERMS_PER_BLOCK,
    pilot_every: int = PILOT_SAMPLE_INTERVAL,
) -> DataFrame:
    """Each query's ``count`` best documents with a score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A query is all terms, with repeats, of the whole ``text`` of an ``item_id``; a null id is an id like any other.
    Rows that repeat both count once, and different texts under one id are pooled. A query without a known term, such
    as a null or empty one, gets no row, so an empty table on either side gives none. Equal scores go by ascending
    ``doc_id``, nulls last. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("a ranking needs at least one place")
    texts = queries.select("item_id", "text").distinct()
    asked = materialize(
        texts.withColumn("term", explode(extract_terms(col("text"))))
        .groupBy("item_id", "term")
        .count()
    )
    blocks = max(1, math.ceil(asked.count() / terms_per_block))
    asked = asked.withColumn("block", hash_bucket("item_id", blocks))

    lists = materialize(
        join_lookup(index.lists, asked.select("term", "block").distinct(), ["term"])
    )
    rarities = lists.groupBy("term", "block").agg(
        ranking.weight(F.sum("holders"), index).alias("rarity")
    )
    weighted = join_lookup(asked, rarities.filter("rarity > 0"), ["term", "block"])
    term = struct("term", (col("count") * col("rarity")).alias("weight"))
    items = materialize(
        weighted.groupBy("block", "item_id").agg(collect_list(term).alias("terms"))
    )

    def leaders(found: DataFrame) -> DataFrame:
        return top_per_group(
            found, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], count
        )

    def found_in(is_chosen: Column, bounded_items: DataFrame) -> DataFrame:
        shards = index.shards.filter(is_chosen).withColumn(
            "block", explode_buckets(blocks)
        )
        return _search_tiles(
            index,
            shards,
            lists.filter(is_chosen),
            bounded_items,
            blocks,
            count,
            ranking,
        )

    is_pilot = hash_bucket("shard", pilot_every) == 0
    unbounded = items.withColumn("least", lit(1).cast("long"))
    if index.n_shards < pilot_every:
        found = found_in(lit(True), unbounded)
    else:
        early = materialize(leaders(found_in(is_pilot, unbounded)))
        floors = early.filter(col("place") == count).select(
            "item_id", col("score").alias("least")
        )
        bounded = join_lookup(items, floors, ["item_id"], "left").fillna(1, ["least"])
        found = early.drop("place").unionByName(found_in(~is_pilot, bounded))
    return leaders(found).select(
        "item_id", col("place").alias("rank"), "doc_id", "score"
    )


def _search_tiles(
    index: LexicalIndex,
    shards: DataFrame,
    lists: DataFrame,
    items: DataFrame,
    blocks: int,
    count: int,
    ranking: Bm25,
) -> DataFrame:
    """The best documents of every shard for every item, each with a score of the item's ``least`` or more."""
    n_docs, n_terms = index.n_docs, index.n_terms

    def search_tile(tile: pa.Table) -> pa.Table:
        header = tile.filter(tile["term"].is_null())
        doc_ids, lengths, block = (
            header[name][0].values for name in ("doc_ids", "lengths", "items")
        )
        postings = tile.filter(tile["term"].is_valid()).sort_by(
            [("holders", "descending")]
        )
        docs = _unpack_binary(postings["docs"], DOC_DTYPE)
        counts = _unpack_binary(postings["counts"], COUNT_DTYPE)
        impacts = ranking.impacts(
            counts, ranking.length_factors(lengths.to_numpy(), n_docs, n_terms)[docs]
        )
        shard = ImpactLists(postings["holders"].to_numpy(), docs, impacts, len(doc_ids))
        owners, found, scores = _search_block(
            shard, postings["term"].combine_chunks(), block, count
        )
        item_ids = block.field("item_id")
        return pa.table(
            {
                "item_id": item_ids.take(owners),
                "doc_id": doc_ids.take(found),
                "score": scores,
            }
        )

    packed = items.groupBy("block").agg(
        collect_list(struct("item_id", "least", "terms")).alias("items")
    )
    tiles = join_lookup(shards, packed, ["block"], "left").withColumn(
        "items", coalesce("items", array())
    )
    # A tile is much work for its bytes, so tiles are kept from being merged into a few tasks.
    tasks = 4 * max(
        1, min(index.n_shards * blocks, shuffle_partitions(items.sparkSession))
    )
    rows = tiles.unionByName(lists, allowMissingColumns=True)
    grouped = rows.repartition(tasks, "shard", "block").groupBy("shard", "block")
    return grouped.applyInArrow(
        search_tile, f"item_id {dict(items.dtypes)['item_id']}, doc_id long, score long"
    )


def _search_block(
    shard: ImpactLists, vocabulary: pa.Array, block: pa.StructArray, count: int
) -> np.ndarray:
    """Three rows: the number of the item in the block, that of the document in the shard, and the score."""
    terms = block.field("terms")
    least = block.field("least").to_numpy()
    lists = (
        pc.index_in(terms.flatten().field("term"), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    edges = terms.offsets.to_numpy()[1:-1] - terms.offsets[0].as_py()
    weights = terms.flatten().field("weight").to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for item, (own_lists, own_weights) in enumerate(
        zip(np.split(lists, edges), np.split(weights, edges))
    ):
        if (is_here := own_lists >= 0).any():
            docs, scores = shard.best_documents(
                own_lists[is_here], own_weights[is_here], count, least[item]
            )
            results.append(np.vstack([np.full(len(docs), item), docs, scores]))
    return np.hstack(results)


def _unpack_binary(column: pa.ChunkedArray, number_type: np.dtype) -> np.ndarray:
    return utf8_bytes(column.combine_chunks())[0].view(number_type)
