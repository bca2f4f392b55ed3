"""Deduplicate text by normalizing and hashing units, grouping by digest and keeping the first occurrence of each.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's digest, so fixed-length
sliding windows of words are compared too. One digest per word would be larger than the text itself, so this takes two
passes. Each window selects a fingerprint based only on its content (winnowing; Schleimer et al., 2003), and adjacent
windows with the same fingerprint form one unit, called a segment. Identical windows have identical fingerprints, so
they fall either in identical segments, which the first pass resolves, or in ``contested`` segments, which share a
fingerprint but differ, as at the boundaries of a duplicate. The second pass hashes every window of those segments.

Units are compared as word sequences using 128-bit digests, after Unicode compatibility normalization and lowercasing.
The high 64 bits of a segment's digest are its fingerprint. Only digests and positions are grouped. Positions are
offsets into the original text, so spans can be removed without tokenizing it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    first,
    inline,
    length,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from clickloom.llm.arrays import (
    Words,
    rebatch_arrays,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
    split_words,
    slice_text_batches,
    word_offsets,
)
from clickloom.llm.columns import let, sortable_id
from clickloom.llm.lookups import join_narrow
from clickloom.sizing import spread
from clickloom.workspace import materialize

SEPARATORS = {"line": r"\n", "paragraph": r"\n[\x20\x09\x0B-\x0D]*\n"}

# Each task deduplicates this many units locally, so it shuffles a common digest once rather than once per document.
UNITS_PER_BATCH = 500_000

DIGEST_COLUMNS = ("high", "low")
DOCUMENT_KEYS = ("id", "text_hash")
OCCURRENCE_KEYS = (*DOCUMENT_KEYS, "place")
PRECEDENCE_COLUMNS = ("rank", *OCCURRENCE_KEYS)

# ``place`` packs a unit's start offset, in code points, into the high 32 bits and its length into the low 32 bits.
# ``words`` counts a line's words that contain a letter or digit, and is ``PASSAGE_MARKER`` for a segment or window.
UNIT_DTYPE = np.dtype(
    [(name, np.int64) for name in (*DIGEST_COLUMNS, *PRECEDENCE_COLUMNS, "words")]
)
PASSAGE_MARKER = -1

SPAN_LIST_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("occurrences", pa.int64())])
)

UTF32_BYTES = 4
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class DedupUnits:
    """The units of text to compare during deduplication.

    Lines or paragraphs with fewer than ``min_words`` words are skipped; by default, one word is enough.
    Duplicate passages of at least ``passage_words`` words are detected at any position and removed in full. Set it to
    None to compare only whole lines or paragraphs.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 1
    passage_words: int | None = 40


@dataclass(frozen=True)
class DedupExemptions:
    """Rules for keeping duplicate lines or paragraphs, applied after counting. Nothing is exempt by default.

    ``marks`` exempts units with no letter or digit, such as closing braces in code. Units with fewer than
    ``under_words`` words containing a letter or digit are exempt if they occur fewer than ``under_occurrences`` times,
    which separates short phrases that recur by chance from boilerplate. An exempt line is still removed if it is part
    of a duplicate passage.
    """

    marks: bool = False
    under_words: int = 0
    under_occurrences: int = 10

    def applies(self) -> Column:
        is_short_and_rare = (col("words") < self.under_words) & (
            col("occurrences") < self.under_occurrences
        )
        return is_short_and_rare | (lit(self.marks) & (col("words") == 0))


def remove_duplicate_spans(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    rank: Column | None = None,
    sparing: DedupExemptions = DedupExemptions(),
) -> DataFrame:
    """Remove all but the first occurrence of each unit from ``text``, and add ``removed_spans`` and ``removed_chars``.

    Occurrences are ordered by their document's integer ``rank`` if given, then by ``doc_id`` (nulls last in both),
    then by position, so duplicates within a document are removed too. Each span has a ``start`` and ``end`` in code
    points of the original text and includes trailing whitespace. A span of whole duplicate lines or paragraphs has
    their ``kind`` and the corpus-wide ``occurrences`` of the least frequent one. Any other span has the kind
    ``passage`` and a null count, since each of its windows may be duplicated in a different place.

    All rows and other columns are preserved; the two new columns replace existing columns of the same name. Null and
    empty texts are unchanged. Rows with the same id and text count as one document and get the same result. Long
    texts are not truncated, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keys = [sortable_id().alias("id"), xxhash64("text").alias("text_hash")]
    doc_rank = (
        lit(0)
        if rank is None
        else coalesce(rank.cast("long"), lit(np.iinfo(np.int64).max))
    )
    texts = spread(
        docs.select(*keys, doc_rank.cast("long").alias("rank"), "text"), "id"
    )
    duplicate_spans = _find_duplicate_spans(texts, units, sparing)

    def add_span_kind(span: Column) -> Column:
        kind = when(span["occurrences"].isNull(), "passage").otherwise(units.kind)
        return span.withField("kind", kind)

    joined = join_narrow(
        docs.select(struct("*").alias("row"), *keys),
        duplicate_spans,
        DOCUMENT_KEYS,
        "left",
        size("repeats"),
    )
    original_text = col("row.text")
    spans = coalesce("repeats", array().cast(from_arrow_type(SPAN_LIST_TYPE)))
    removed_chars = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    result = (
        col("row")
        .withField(
            "text",
            when(col("repeats").isNull(), original_text).otherwise(
                _remove_spans(original_text, col("repeats"))
            ),
        )
        .withField("removed_spans", transform(spans, add_span_kind))
        .withField("removed_chars", removed_chars)
    )
    return joined.select(inline(array(result)))


def _find_duplicate_spans(
    texts: DataFrame, units: DedupUnits, sparing: DedupExemptions
) -> DataFrame:
    """Return one row per document with duplicates, listing the spans to remove in ``repeats``."""
    marked = materialize(
        _mark_duplicate_units(texts, lambda batch: _find_units(batch, units)).where(
            "repeated OR contested"
        )
    )
    duplicates = marked.where("repeated")
    is_passage = col("words") == PASSAGE_MARKER
    to_remove = _with_occurrence_counts(duplicates.where(~is_passage)).where(
        ~sparing.applies()
    )
    if units.passage_words:
        candidate_spans = _merge_spans_by_document(
            marked.where("NOT repeated").withColumn("occurrences", lit(0)), "spans"
        )
        candidate_docs = join_narrow(
            texts, candidate_spans, DOCUMENT_KEYS, "inner", size("spans")
        )
        windows = _mark_duplicate_units(
            candidate_docs, lambda batch: _find_windows(batch, units.passage_words)
        )
        passages = duplicates.where(is_passage).union(windows.where("repeated"))
        to_remove = to_remove.select(*OCCURRENCE_KEYS, "occurrences").union(
            passages.select(*OCCURRENCE_KEYS, lit(0))
        )
    return _merge_spans_by_document(to_remove, "repeats")


def _with_occurrence_counts(duplicate_lines: DataFrame) -> DataFrame:
    """Return each distinct duplicate occurrence with its line's total count, including the first occurrence."""
    duplicates = duplicate_lines.select(
        *DIGEST_COLUMNS, *OCCURRENCE_KEYS, "words"
    ).distinct()
    return join_narrow(
        duplicates,
        duplicates.groupBy(*DIGEST_COLUMNS).agg((count("*") + 1).alias("occurrences")),
        DIGEST_COLUMNS,
    )


def _merge_spans_by_document(marked: DataFrame, output_column: str) -> DataFrame:
    """Merge each document's units into spans. Each unit needs an ``occurrences`` value, which is 0 if not counted."""
    start = shiftright("place", 32)
    span = struct(
        start.alias("start"),
        (start + col("place") % (1 << 32)).alias("end"),
        "occurrences",
    )
    merge_udf = arrow_udf(_merge_spans, from_arrow_type(SPAN_LIST_TYPE))
    return marked.groupBy(*DOCUMENT_KEYS).agg(
        merge_udf(collect_list(span)).alias(output_column)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted spans from a text.

    The text is sliced as UTF-32, because UTF-8 would require scanning from the start for every slice. Each slice is
    prefixed with a byte order mark for the decoder to strip, which preserves any BOM that is part of the text.
    """

    def concat_retained_slices(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = encoded.substr(
                (start * UTF32_BYTES + 1).cast("int"),
                ((end - start) * UTF32_BYTES).cast("int"),
            )
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text).cast("long"))
        return concat_ws("", zip_with(starts, ends, decode_slice))

    return let(encode(text, "UTF-32"), concat_retained_slices)


def _mark_duplicate_units(
    texts: DataFrame, extract_units: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Extract units and add the ``repeated`` and ``contested`` flags.

    A unit is ``repeated`` unless it is the first occurrence of its digest, and ``contested`` if a different unit shares
    its fingerprint. Digests are retained only for lines and paragraphs.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_arrays(
            map(extract_units, slice_text_batches(batches)), UNITS_PER_BATCH
        ):
            yield from _mark_local_duplicates(chunk).to_batches(100_000)

    schema_fields = [
        *(f"`{name}` long" for name in UNIT_DTYPE.names),
        "repeated boolean",
        "contested boolean",
    ]
    marked = texts.mapInArrow(process_partition, ", ".join(schema_fields))
    fingerprint_window = Window.partitionBy("high").orderBy("low", *PRECEDENCE_COLUMNS)
    fingerprint_window = fingerprint_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digests_differ = F.min("low").over(fingerprint_window) != F.max("low").over(
        fingerprint_window
    )
    marked = marked.withColumn(
        "contested", F.max("contested").over(fingerprint_window) | digests_differ
    )
    first_occurrence = first(struct(*OCCURRENCE_KEYS)).over(
        Window.partitionBy(*DIGEST_COLUMNS)
        .orderBy(*PRECEDENCE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_duplicate = col("repeated") | (first_occurrence != struct(*OCCURRENCE_KEYS))
    salt = when(col("repeated"), col("id").bitwiseXOR(col("text_hash"))).otherwise(0)
    digest_parts = {"high": col("high").bitwiseXOR(salt), "low": col("low")}
    digest = [
        when(col("words") != PASSAGE_MARKER, part).alias(name)
        for name, part in digest_parts.items()
    ]
    return marked.select(
        *digest, *OCCURRENCE_KEYS, "words", is_duplicate.alias("repeated"), "contested"
    )


class _BatchOffsets(NamedTuple):
    """Code point offsets of a batch's words and texts, and the number of words before each text."""

    words_at: np.ndarray
    texts_at: np.ndarray
    document_starts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _BatchOffsets:
        word_starts, text_starts = word_offsets(batch["text"])
        return cls(word_starts, text_starts, np.searchsorted(word_starts, text_starts))


def _find_units(batch: pa.RecordBatch, units: DedupUnits) -> np.ndarray:
    words = split_words(
        pc.split_pattern_regex(
            batch["text"].fill_null(""), SEPARATORS[units.kind]
        ).flatten()
    )
    word_hashes = _hash_words(words)
    offsets = _BatchOffsets.of(batch)

    line_starts = lengths_to_offsets(np.bincount(words.owners))
    eligible_lines = np.flatnonzero(np.diff(line_starts) >= max(units.min_words, 1))
    line_units = _hash_units(
        batch,
        word_hashes,
        offsets,
        line_starts[eligible_lines],
        line_starts[eligible_lines + 1],
    )
    has_alphanumeric = pc.match_substring_regex(words.vocabulary, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    line_units["words"] = np.bincount(
        words.owners[has_alphanumeric[words.codes]], minlength=len(line_starts)
    )[eligible_lines]
    if not units.passage_words or len(word_hashes) < units.passage_words:
        return line_units
    starts, ends, fingerprints = _winnow(
        word_hashes, offsets.document_starts, units.passage_words
    )
    segments = _hash_units(batch, word_hashes, offsets, starts, ends)
    segments["high"] = fingerprints.view(np.int64)
    return np.concatenate([line_units, segments])


def _find_windows(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` words within each text's ``spans``."""
    offsets = _BatchOffsets.of(batch)
    spans = batch["spans"].flatten()
    text_starts = offsets.texts_at[pc.list_parent_indices(batch["spans"]).to_numpy()]
    span_starts, span_ends = (
        offsets.words_at.searchsorted(text_starts + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    starts = concat_ranges(
        span_starts, np.maximum(span_ends - span_starts - window_size + 1, 0)
    )
    return _hash_units(
        batch,
        _hash_words(split_words(batch["text"])),
        offsets,
        starts,
        starts + window_size,
    )


def _hash_words(words: Words) -> np.ndarray:
    """Normalize and hash each word."""
    normalized = words._replace(
        vocabulary=pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    )
    return normalized.vocabulary_hashes()[words.codes]


def _hash_units(
    batch: pa.RecordBatch,
    word_hashes: np.ndarray,
    offsets: _BatchOffsets,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Build a hashed unit for each range. ``starts`` and ``ends`` are word indices into the whole batch."""
    units = np.empty(len(starts), UNIT_DTYPE)
    hash_buffer = memoryview(word_hashes)
    doc_indices = np.searchsorted(offsets.document_starts, starts, side="right") - 1
    digests = b"".join(
        xxh3_128_digest(hash_buffer[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    units["high"], units["low"] = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    char_starts = offsets.words_at[starts]
    char_ends = np.minimum(offsets.words_at[ends], offsets.texts_at[doc_indices + 1])
    units["place"], units["words"] = (
        char_starts - offsets.texts_at[doc_indices]
    ) << 32 | (char_ends - char_starts), PASSAGE_MARKER
    for name in ("rank", *DOCUMENT_KEYS):
        units[name] = batch[name].to_numpy()[doc_indices]
    return units


def _winnow(
    word_hashes: np.ndarray, document_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and fingerprints of the segments.

    A window's fingerprint is its minimum n-gram hash, where n is three quarters of the window size.
    """
    ngram_size = window - window // 4
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    ngram_hashes = mix64(prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
    min_offsets = sliding_window_view(ngram_hashes, window - ngram_size + 1).argmin(
        axis=1
    )
    window_starts = concat_ranges(
        document_starts[:-1], np.maximum(np.diff(document_starts) - window + 1, 0)
    )
    min_positions = window_starts + min_offsets[window_starts]
    run_starts = np.flatnonzero(mark_run_starts(min_positions))
    starts = window_starts[run_starts]
    return (
        starts,
        starts + np.diff(run_starts, append=len(window_starts)) + window - 1,
        ngram_hashes[min_positions[run_starts]],
    )


def _mark_local_duplicates(units: np.ndarray) -> pa.Table:
    """Flag ``repeated`` and ``contested`` units within a batch, and salt all but one per fingerprint to avoid skew."""
    order = np.lexsort(
        [units[name] for name in reversed((*DIGEST_COLUMNS, *PRECEDENCE_COLUMNS))]
    )

    def find_first_in_group(*key_names: str) -> np.ndarray:
        is_first = mark_run_starts(*(units[name][order] for name in key_names))
        first_indices = np.empty_like(order)
        first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
        return first_indices

    first_by_digest = find_first_in_group(*DIGEST_COLUMNS)
    first_by_fingerprint = find_first_in_group("high")
    is_duplicate = np.logical_or.reduce(
        [units[name] != units[name][first_by_digest] for name in OCCURRENCE_KEYS]
    )
    digests_differ = units["low"] != units["low"][first_by_fingerprint]
    # Only the first unit keeps its fingerprint, so it propagates the ``contested`` flag to units from other tasks.
    is_contested = digests_differ.copy()
    is_contested[first_by_fingerprint[digests_differ]] = True
    units["high"][digests_differ] ^= units["low"][digests_differ]
    # Salt known duplicates by document. Only lines still need their digest, for counting occurrences.
    for name in DIGEST_COLUMNS:
        units[name][is_duplicate & (units["words"] == PASSAGE_MARKER)] = 0
    units["high"][is_duplicate] ^= (units["id"] ^ units["text_hash"])[is_duplicate]
    return pa.table(
        {name: units[name] for name in UNIT_DTYPE.names}
        | {"repeated": is_duplicate, "contested": is_contested}
    )


def _merge_spans(units: pa.Array) -> pa.Array:
    """Merge each document's overlapping and adjacent units. Spans fully covered by counted lines get their minimum count."""
    doc_indices = pc.list_parent_indices(units).to_numpy()
    starts, ends, occurrences = (
        field.to_numpy().astype(np.int64) for field in units.flatten().flatten()
    )
    order = np.lexsort([starts, doc_indices])
    starts = starts[order]
    ends = ends[order]
    occurrences = occurrences[order]
    previous_max_end = np.append(-1, np.maximum.accumulate(doc_indices << 32 | ends))[
        :-1
    ]
    run_starts = np.flatnonzero((doc_indices << 32 | starts) > previous_max_end)

    is_line = occurrences > 0
    span_ends = np.maximum.reduceat(ends, run_starts)
    is_passage = (
        np.add.reduceat((ends - starts) * is_line, run_starts)
        < span_ends - starts[run_starts]
    )
    min_occurrences = np.minimum.reduceat(
        np.where(is_line, occurrences, np.iinfo(np.int64).max), run_starts
    )
    fields = (
        pa.array(starts[run_starts]),
        pa.array(span_ends),
        pa.array(min_occurrences, mask=is_passage),
    )
    offsets = pa.array(
        lengths_to_offsets(np.bincount(doc_indices[run_starts], minlength=len(units))),
        pa.int32(),
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(fields, fields=list(SPAN_LIST_TYPE.value_type)),
    )
