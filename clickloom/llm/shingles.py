"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
    split_words,
)


class ShingleSets(NamedTuple):
    """A batch of shingle sets, stored as set sizes and a flat array of hashes sorted ascending within each set."""

    sizes: np.ndarray
    hashes: np.ndarray

    def to_lists(self) -> pa.Array:
        return to_list_array(self.hashes.view(np.int64), self.sizes)


def sets_from_lists(lists: pa.Array) -> ShingleSets:
    return ShingleSets(
        pc.list_value_length(lists).to_numpy().astype(np.int64),
        lists.flatten().to_numpy().view(np.uint64),
    )


def text_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return the shingle set of each text after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    return shingle_sets(
        words.vocabulary_hashes()[words.codes],
        np.bincount(words.owners, minlength=len(texts)),
        width,
    )


def shingle_sets(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> ShingleSets:
    """Return the distinct hashed ``width``-word shingles per text. Shorter texts yield one shingle, and empty texts none."""
    offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    hashes = word_hashes[starts]
    for step in range(1, width):
        hashes = np.where(
            starts + step < ends,
            mix64(hashes) ^ word_hashes.take(starts + step, mode="clip"),
            hashes,
        )

    for text_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(word_counts)), shingle_counts)
    is_first = mark_run_starts(text_indices, hashes)
    return ShingleSets(
        np.bincount(text_indices[is_first], minlength=len(word_counts)),
        hashes[is_first],
    )
