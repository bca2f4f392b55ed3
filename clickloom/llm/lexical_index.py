"""An inverted index of a corpus, sharded by document so that posting lists stay bounded as the corpus grows.

A term is a run of letters, digits and non-ASCII characters, with A to Z lower-cased. Each task indexes its own
partition, so building the index requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    translate,
)

from clickloom.llm.arrays import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
    utf8_bytes,
)
from clickloom.sizing import spread
from clickloom.sources.tables import write_table
from clickloom.workspace import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Storage types for a posting list's shard-local document indices and term frequencies.
DOC_DTYPE = np.dtype("<u2")
COUNT_DTYPE = np.dtype("<u4")

DOCS_PER_SHARD = 1 << 8 * DOC_DTYPE.itemsize
POSTINGS_PER_SHARD = 3_000_000

INDEX_SCHEMA = "shard long, term string, holders long, docs binary, counts binary, doc_ids array<long>, lengths array<long>"


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized table with a row per shard and term, plus a null-term header row listing each shard's documents.

    ``n_docs`` is the number of documents with at least one term, and ``n_terms`` is their total term occurrences.
    """

    rows: DataFrame
    n_shards: int
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, rows: DataFrame) -> LexicalIndex:
        term_count = aggregate(
            "lengths", lit(0).cast("long"), lambda total, length: total + length
        )
        totals = (
            rows.filter(isnotnull("lengths"))
            .agg(count("*"), F.sum(size("lengths")), F.sum(term_count))
            .first()
        )
        return cls(rows, *(total or 0 for total in totals))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        return cls.of(spark.read.schema(INDEX_SCHEMA).parquet(path))

    @property
    def lists(self) -> DataFrame:
        return self.rows.filter(isnotnull("term")).select(
            "shard", "term", "holders", "docs", "counts"
        )

    @property
    def shards(self) -> DataFrame:
        """Each shard's ``doc_ids`` (ascending, nulls last) and document ``lengths``, measured in terms."""
        return self.rows.filter(isnotnull("lengths")).select(
            "shard", "doc_ids", "lengths"
        )


class _Postings(NamedTuple):
    """A batch of documents and their postings: parallel arrays of ``vocabulary`` index, document index and count."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def extract_terms(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(TERM_PATTERN),
        0,
    )


def build_index(
    docs: DataFrame, path: str | None = None, docs_per_shard: int = DOCS_PER_SHARD
) -> LexicalIndex:
    """Index each full ``text`` by ``doc_id``, writing the index to ``path`` or a scratch table.

    Every row is a document, including duplicates and rows with a null id. Null and empty texts have no terms and are
    not counted. Long texts are never truncated or split across shards. Empty input produces an empty index.
    Other columns are ignored.
    """
    if not 0 < docs_per_shard <= DOCS_PER_SHARD:
        raise ValueError(f"a shard holds from 1 to {DOCS_PER_SHARD} documents")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for texts in slice_text_batches(batches):
            for start in range(0, len(texts), docs_per_shard):
                batch = texts.slice(start, docs_per_shard)
                is_full = sum(len(part.docs) for part in parts) >= POSTINGS_PER_SHARD
                if (
                    is_full
                    or sum(len(part.lengths) for part in parts) + len(batch)
                    > docs_per_shard
                ):
                    yield from _build_shard_rows(shard, parts)
                    parts = []
                if not parts:
                    shard = batch["position"][0]
                parts.append(_build_postings(batch))
        yield from _build_shard_rows(shard, parts)

    limit_arrow_batch_size(docs.sparkSession)
    texts = spread(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    rows = texts.withColumn("position", monotonically_increasing_id()).mapInArrow(
        index_partition, INDEX_SCHEMA
    )
    return LexicalIndex.of(write_table(rows, path) if path else materialize(rows))


def _build_postings(batch: pa.RecordBatch) -> _Postings:
    ascii_map = np.array(
        [
            ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20
            for byte in range(128)
        ],
        np.uint8,
    )
    content, offsets = utf8_bytes(batch["text"])
    normalised = np.concatenate([ascii_map, np.arange(128, 256, dtype=np.uint8)])[
        content
    ]
    words = split_words(
        pa.LargeStringArray.from_buffers(
            len(batch), pa.py_buffer(offsets), pa.py_buffer(normalised)
        )
    )

    lengths = np.bincount(words.owners, minlength=len(batch))
    has_terms = lengths > 0
    keys, counts = np.unique(
        words.codes.astype(np.int64) * len(batch) + words.owners, return_counts=True
    )
    terms, row_indices = np.divmod(keys, len(batch))
    docs = (np.cumsum(has_terms) - 1)[row_indices].astype(DOC_DTYPE)
    doc_ids = batch["doc_id"].filter(has_terms)
    lengths = lengths[has_terms]
    return _Postings(
        doc_ids,
        lengths,
        words.vocabulary,
        terms.astype(np.int32),
        docs,
        counts.astype(COUNT_DTYPE),
    )


def _build_shard_rows(
    shard: pa.Scalar, parts: list[_Postings]
) -> Iterator[pa.RecordBatch]:
    """Merge per-batch postings into one shard, reindexing the documents in id order."""
    if not any(len(part.lengths) for part in parts):
        return
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    doc_maps = np.split(
        np.argsort(id_order), np.cumsum([len(part.lengths) for part in parts])
    )
    term_maps = np.split(
        np.asarray(vocabulary.indices, np.int64),
        np.cumsum([len(part.vocabulary) for part in parts]),
    )

    part_maps = zip(parts, term_maps, doc_maps)
    keys = np.concatenate(
        [
            term_map[part.terms] * DOCS_PER_SHARD + doc_map[part.docs]
            for part, term_map, doc_map in part_maps
        ]
    )
    order = np.argsort(keys)
    doc_freqs = np.bincount(keys // DOCS_PER_SHARD)
    docs = keys.astype(DOC_DTYPE)[order]
    counts = np.concatenate([part.counts for part in parts])[order]

    def pack_by_term(values: np.ndarray) -> pa.Array:
        offsets = (lengths_to_offsets(doc_freqs) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(doc_freqs),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    terms = vocabulary.dictionary.cast(pa.string())
    lengths = np.concatenate([part.lengths for part in parts])
    posting_lists = pa.table(
        {
            "term": terms,
            "holders": doc_freqs,
            "docs": pack_by_term(docs),
            "counts": pack_by_term(counts),
        }
    )
    header_offsets = [0, len(doc_ids)]
    header_columns = {"doc_ids": doc_ids.take(id_order), "lengths": lengths[id_order]}
    header = pa.table(
        {
            name: pa.ListArray.from_arrays(header_offsets, values)
            for name, values in header_columns.items()
        }
    )
    rows = pa.concat_tables([posting_lists, header], promote_options="default")
    yield from rows.add_column(0, "shard", pa.repeat(shard, len(rows))).to_batches(
        10_000
    )
