"""Candidate screening, the Jaccard join's only pass over all texts: compute set sizes and prune sets that cannot match.

A segment whose subset occurs in no other text has zero probe cost. If a text has more such segments than the number
of shingles by which it may differ from a match, it has no match and needs neither indexing nor probing. This prunes
most of a corpus while shuffling only twelve bytes per segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import to_list_array, mark_run_starts, slice_text_batches
from clickloom.llm.columns import sortable_id, text_key
from clickloom.llm.pigeonhole import SegmentedSets, Similarity
from clickloom.llm.shingles import ShingleSets, text_shingles
from clickloom.llm.workers import frugal
from clickloom.sizing import shuffle_partitions, spread
from clickloom.workspace import materialize

# How many signatures a task sorts at a time, before and after the shuffle.
SIGNATURES_PER_BATCH = 750_000

# Bucket sizing estimates: the minimum bytes of prose per signature, and the per-row overhead in signatures.
BYTES_PER_SIGNATURE = 6
ROW_WEIGHT = 4

# ``need`` is set in one entry per view: the number of its subsets that must occur in other texts for a match to exist.
ENTRY_DTYPE = np.dtype(
    [("signature", np.uint64), ("view", np.int64), ("need", np.int32)]
)
NOT_SET = np.iinfo(np.int32).max

# Sentinel view ID for a signature already found to be shared before the shuffle.
MULTIPLE_HOLDERS = 0

# A narrow metadata row per document is shuffled with the signatures, so one scan of the texts produces both.
MEMBER_FIELDS = {
    "doc_id": pa.int64(),
    "text_key": pa.binary(),
    "tag": pa.int64(),
    "n_shingles": pa.int64(),
}
LIST_FIELDS = {"signatures": pa.list_(pa.int32())} | dict.fromkeys(
    ("holders", "views", "needs"), pa.list_(pa.int64())
)
BUCKET_SCHEMA = pa.schema({"bucket": pa.int64()} | LIST_FIELDS | MEMBER_FIELDS)
COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("view", "need", "shared"), pa.int64()) | MEMBER_FIELDS
)


class ScreeningResult(NamedTuple):
    """The two materialized tables produced by screening.

    ``members`` has every row's ``doc_id``, ``text_key`` and ``n_shingles``. ``suspects`` has the ``text_key`` of each
    text that may match a different one, the smallest ``id`` among its duplicates, and its ``surplus`` of shared segments.
    """

    members: DataFrame
    suspects: DataFrame


def screen_candidates(docs: DataFrame, similarity: Similarity) -> ScreeningResult:
    """Count each document's shingles and find the texts that may have a near duplicate.

    Texts are keyed by ``tag``, a 63-bit hash, and view IDs append one bit to it. Hash collisions merge counts, which
    can only add false positives.
    """
    n_rows, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    total_weight = n_rows * ROW_WEIGHT + (total_bytes or 0) / BYTES_PER_SIGNATURE
    n_buckets = max(
        4 * shuffle_partitions(docs.sparkSession),
        math.ceil(total_weight / SIGNATURES_PER_BATCH),
    )

    @frugal
    def emit_bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = np.empty(0, ENTRY_DTYPE)
        for batch in slice_text_batches(batches):
            sets = text_shingles(batch["text"], similarity.width)
            yield _pad_to_schema(
                dict(zip(batch.column_names, batch.columns), n_shingles=sets.sizes),
                BUCKET_SCHEMA,
            )
            entries = np.concatenate(
                [entries, _build_entries(sets, batch["tag"].to_numpy(), similarity)]
            )
            if len(entries) >= SIGNATURES_PER_BATCH:
                yield _pack_buckets(entries, n_buckets)
                entries = np.empty(0, ENTRY_DTYPE)
        if len(entries):
            yield _pack_buckets(entries, n_buckets)

    text_hash = shiftright(xxhash64("text"), 1).alias("tag")
    keyed_docs = spread(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id"
    ).select("*", text_key(), text_hash)
    bucketed_docs = keyed_docs.withColumn(
        "bucket", pmod(xxhash64("doc_id", "tag", spark_partition_id()), lit(n_buckets))
    )
    bucket_rows = bucketed_docs.mapInArrow(
        emit_bucket_rows, from_arrow_schema(BUCKET_SCHEMA)
    )
    counts = materialize(
        bucket_rows.groupBy("bucket").applyInArrow(
            _count_shared_signatures, from_arrow_schema(COUNTS_SCHEMA)
        )
    )

    surplus = (coalesce(F.sum("shared"), lit(0)) - F.min("need")).alias("surplus")
    candidate_views = (
        counts.where(isnotnull("view"))
        .groupBy("view")
        .agg(surplus)
        .where("surplus >= 0")
    )
    candidate_hashes = candidate_views.groupBy(shiftright("view", 1).alias("tag")).agg(
        F.max("surplus").alias("surplus")
    )
    distinct_texts = (
        counts.where("n_shingles > 0")
        .groupBy("tag", "text_key")
        .agg(F.min(sortable_id()).alias("id"))
    )
    members = counts.where(isnotnull("n_shingles")).select(
        "doc_id", "text_key", "n_shingles"
    )
    return ScreeningResult(
        members, materialize(distinct_texts.join(candidate_hashes, "tag").drop("tag"))
    )


def _build_entries(
    sets: ShingleSets, text_hashes: np.ndarray, similarity: Similarity
) -> np.ndarray:
    segmented = SegmentedSets(sets, similarity)
    views = segmented.view[segmented.filled]
    max_match_size = np.where(
        segmented.guest, segmented.top, similarity.largest_partner(segmented.size)
    )
    entries = np.empty(len(views), ENTRY_DTYPE)
    entries["signature"] = segmented.subset[segmented.filled]
    entries["view"] = (text_hashes[segmented.owner] << 1 | segmented.guest)[views]
    entries["need"] = NOT_SET
    entries["need"][mark_run_starts(views)] = np.bincount(
        views
    ) - similarity.max_difference(segmented.size, max_match_size)
    return entries


def _pack_buckets(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack entries into one row per bucket. Signatures shared within ``entries`` are counted map-side and shuffled once."""
    signatures, view_ids, is_first, is_shared = _group_by_signature(
        entries["signature"], entries["view"]
    )
    threshold_entries = entries[entries["need"] != NOT_SET]
    distinct_views, first_indices = np.unique(
        threshold_entries["view"].astype(np.uint64), return_index=True
    )
    shared_view_indices = np.searchsorted(
        distinct_views, view_ids[is_shared].view(np.uint64)
    )
    required_counts = threshold_entries["need"][first_indices] - np.bincount(
        shared_view_indices, minlength=len(distinct_views)
    )
    signatures = signatures[is_first]
    view_ids = np.where(is_shared, MULTIPLE_HOLDERS, view_ids)[is_first]

    # A signature's high bits select its bucket and its low 32 bits are shuffled. Collisions only add false positives.
    def count_per_bucket(hashes: np.ndarray) -> np.ndarray:
        return np.bincount(
            (hashes >> np.uint64(33)).astype(np.int64) * n_buckets >> 31,
            minlength=n_buckets,
        )

    n_signatures = count_per_bucket(signatures)
    n_views = count_per_bucket(distinct_views)
    nonempty_buckets = np.flatnonzero(n_signatures + n_views)
    columns = {
        "bucket": nonempty_buckets,
        "signatures": to_list_array(
            signatures.astype(np.int32), n_signatures[nonempty_buckets]
        ),
        "holders": to_list_array(view_ids, n_signatures[nonempty_buckets]),
        "views": to_list_array(
            distinct_views.view(np.int64), n_views[nonempty_buckets]
        ),
        "needs": to_list_array(required_counts, n_views[nonempty_buckets]),
    }
    return _pad_to_schema(columns, BUCKET_SCHEMA)


def _count_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Count the ``shared`` signatures per view, passing through the member rows and each view's ``need``."""
    signatures, view_ids, views, required_counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in LIST_FIELDS
    )
    _, view_ids, _, is_shared = _group_by_signature(signatures, view_ids)
    matched_views, shared_counts = np.unique(view_ids[is_shared], return_counts=True)
    members = {
        name: bucket[name].filter(bucket["n_shingles"].is_valid()).combine_chunks()
        for name in MEMBER_FIELDS
    }
    parts = (
        members,
        {"view": views, "need": required_counts},
        {"view": matched_views, "shared": shared_counts},
    )
    return pa.Table.from_batches(_pad_to_schema(part, COUNTS_SCHEMA) for part in parts)


def _pad_to_schema(
    columns: Mapping[str, np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch matching ``schema``, filling missing columns with nulls."""
    n_rows = max(map(len, columns.values()))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _group_by_signature(
    signatures: np.ndarray, view_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort both arrays by signature. Flag each signature's first entry, and all entries of signatures in multiple views."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    view_ids = view_ids[order]
    is_first = mark_run_starts(signatures)
    run_ids = np.cumsum(is_first)
    is_shared = np.zeros(len(run_ids) + 1, bool)
    is_shared[run_ids[mark_run_starts(view_ids) & ~is_first]] = True
    return signatures, view_ids, is_first, is_shared[run_ids]
