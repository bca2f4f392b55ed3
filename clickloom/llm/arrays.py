"""Vectorised helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

# Word-level operations need about 20x the text size in memory, so tasks process texts in slices of this size.
SLICE_BYTES = 1 << 20

MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words in text order. ``owners`` indexes the source texts and ``codes`` the ``vocabulary``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``MAX_BATCH_BYTES`` unless the session already sets a limit. Results are unaffected.

    With Spark's default, a batch of texts uses tens of megabytes of off-heap memory in both the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(pieces.flatten(), "")
    encoded = pieces.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(pieces).filter(is_word)
    return Words(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes``. Texts are never split, so a slice may exceed that by one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(lengths) - lengths) // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about ``target_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], target_bytes)
    )


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``min_size`` elements. The last may be smaller."""
    pending: list[np.ndarray] = []
    for array in arrays:
        pending.append(array)
        if sum(map(len, pending)) >= min_size:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their start offsets, ending with the total length."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and text start offsets in code points of the concatenated texts. Both end with the total length."""
    data, text_starts = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary & np.append(~is_space, True))
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    return starts - np.searchsorted(
        continuations, starts
    ), text_starts - np.searchsorted(continuations, text_starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dim)
