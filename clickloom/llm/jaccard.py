"""Exact n-gram Jaccard self-join and near-duplicate clustering for a corpus.

Each text is represented by its set of five-word shingles, with A to Z lower-cased; a shorter text is one shingle.
Null, empty and blank texts have empty sets and match nothing, including each other. Shingles are compared as
64-bit hashes.

Identical texts are deduplicated before the join. ``screening`` prunes texts that cannot have a match, and
``segment_join`` joins the rest. Each text's representative is selected on narrow rows to avoid grouping by full text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    size,
    struct,
    unhex,
    when,
)

from clickloom.llm.arrays import limit_arrow_batch_size, slice_text_batches
from clickloom.llm.columns import sortable_id, text_key
from clickloom.llm.components import connected_components
from clickloom.llm.lookups import join_narrow
from clickloom.llm.pigeonhole import Similarity
from clickloom.llm.screening import screen_candidates
from clickloom.llm.segment_join import (
    SHINGLES_PER_BLOCK,
    find_all_links,
    find_spanning_links,
)
from clickloom.llm.shingles import text_shingles
from clickloom.llm.workers import frugal
from clickloom.sizing import spread
from clickloom.workspace import materialize, materialize_and_clean_up

NEAR_DUPLICATE_SIMILARITY = Similarity(percent=75, width=5)


def cluster_documents(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows are identified by text, so a duplicate id may appear in two components. Rows with a null id are matched
    normally; a component containing only such rows has a null id. Texts are never truncated, empty input returns
    no rows, and columns other than id and text are ignored.
    """
    members = _assign_components(docs, similarity, block_shingles)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), count("*").alias("rows")
    )
    labelled = join_narrow(
        members, groups.filter("rows > 1 AND `group` IS NOT NULL"), ["group"], "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Texts without words never count as duplicates and are all kept.
    """
    members = _assign_components(docs, similarity, SHINGLES_PER_BLOCK).filter(
        col("group").isNotNull()
    )
    doc_counts = materialize(
        members.groupBy("group", sortable_id().alias("id"), "text_key").count()
    )
    doc_key = struct("id", "text_key")
    groups = doc_counts.groupBy("group").agg(
        F.min(doc_key).alias("first"), F.sum("count").alias("rows")
    )
    flagged = join_narrow(doc_counts, groups.filter("rows > 1"), ["group"]).withColumn(
        "stays", doc_key == col("first")
    )
    duplicate_keys = materialize(
        flagged.filter("NOT stays OR count > 1").select("id", "text_key", "stays")
    )

    keyed_docs = docs.select(
        struct("*").alias("row"), sortable_id().alias("id"), text_key()
    )
    deduplicated = join_narrow(
        keyed_docs, duplicate_keys, ["id", "text_key"], "left_anti"
    )
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = join_narrow(
            keyed_docs, retained_keys, ["id", "text_key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["id", "text_key"])
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each similar pair of distinct texts once: ``left_id``, ``right_id``, ``intersection`` and ``union``.

    Each text is identified by the smallest id among its exact duplicates, and the smaller id is on the left. The
    number of pairs is quadratic in the size of a near-duplicate cluster; ``cluster_documents`` avoids enumerating them.
    """
    members, shingle_sets = _build_members_and_sets(docs, similarity)
    ids = (
        join_narrow(members, shingle_sets.select("text_key", "node"), ["text_key"])
        .groupBy("node")
        .agg(F.min("doc_id"))
    )
    ids = materialize(ids)
    links = materialize(find_all_links(shingle_sets, similarity, block_shingles))
    for side in ("a", "b"):
        links = join_narrow(links, ids.toDF(side, f"{side}_id"), [side])
    pair_ids = array_sort(array("a_id", "b_id"))
    return links.select(
        pair_ids[0].alias("left_id"),
        pair_ids[1].alias("right_id"),
        "intersection",
        "union",
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and component (``group``, null for an empty set)."""

    def build() -> DataFrame:
        members, shingle_sets = _build_members_and_sets(docs, similarity)
        roots = connected_components(
            find_spanning_links(shingle_sets, similarity, block_shingles)
        )
        text_roots = join_narrow(
            shingle_sets.select("node", "text_key"), roots, ["node"]
        ).drop("node")
        group = when(col("n_shingles") > 0, coalesce(unhex(F.hex("root")), "text_key"))
        return (
            join_narrow(members, text_roots, ["text_key"], "left")
            .withColumn("group", group)
            .drop("root")
        )

    return materialize_and_clean_up(build)


def _build_members_and_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return a narrow row per input row, and a shingle set with a node id per distinct candidate text."""

    @frugal
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = text_shingles(batch["text"], similarity.width).to_lists()
            yield batch.drop_columns("text").append_column("shingles", shingles)

    limit_arrow_batch_size(docs.sparkSession)
    members, candidates = screen_candidates(docs, similarity)
    keyed_docs = spread(docs.select(sortable_id().alias("id"), "text"), "id").select(
        "*", text_key()
    )
    texts = join_narrow(keyed_docs, candidates, ["id", "text_key"]).select(
        "text_key", "surplus", "text"
    )
    shingle_sets = texts.mapInArrow(
        compute_shingles, "text_key binary, surplus long, shingles array<long>"
    )
    mean_surplus = (col("surplus") / size("shingles")).alias("typical")
    shingle_sets = materialize(
        shingle_sets.select(
            monotonically_increasing_id().alias("node"),
            "text_key",
            mean_surplus,
            "shingles",
        )
    )
    if shingle_sets.count() > candidates.count():
        # Rows with the same id and text can only be distinguished once they have node ids.
        first_nodes = (
            shingle_sets.groupBy("text_key")
            .agg(F.min("node").alias("node"))
            .select("node")
        )
        shingle_sets = materialize(join_narrow(shingle_sets, first_nodes, ["node"]))
    return members, shingle_sets
