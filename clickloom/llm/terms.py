"""Hashed term counts that capture a text's writing style and vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import mark_run_starts, mix64, split_words, utf8_bytes
from clickloom.llm.shingles import shingle_sets

WORD_TERMS = 512
SHAPE_TERMS = 509
REPETITION_TERMS = 3
TERMS = WORD_TERMS + SHAPE_TERMS + REPETITION_TERMS
CONSECUTIVE_REPEAT_TERM = TERMS - 1

PHRASE_WORDS = 4


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return one row of ``TERMS`` counts for each full text.

    Each word is counted once by its hash and once by its word shape. The last three terms count distinct phrases,
    phrases that repeat an earlier one, and consecutive word repeats.
    """
    words = split_words(texts)
    hashes = words.vocabulary_hashes()

    def count_hashed_terms(keys: np.ndarray, n_terms: int) -> np.ndarray:
        flat_indices = (
            words.owners * n_terms
            + (keys % np.uint64(n_terms)).astype(np.int64)[words.codes]
        )
        return np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
            len(texts), n_terms
        )

    word_counts = np.bincount(words.owners, minlength=len(texts))
    n_distinct_phrases = shingle_sets(
        hashes[words.codes], word_counts, PHRASE_WORDS
    ).sizes
    n_repeated_phrases = np.maximum(
        word_counts - PHRASE_WORDS + 1 - n_distinct_phrases, 0
    )
    n_consecutive_repeats = np.bincount(
        words.owners[~mark_run_starts(words.owners, words.codes)], minlength=len(texts)
    )
    shape_counts = count_hashed_terms(_hash_word_shapes(words.vocabulary), SHAPE_TERMS)
    return np.column_stack(
        [
            count_hashed_terms(hashes, WORD_TERMS),
            shape_counts,
            n_distinct_phrases,
            n_repeated_phrases,
            n_consecutive_repeats,
        ]
    )


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last two bytes.

    The classes are lowercase (including non-ASCII bytes), uppercase and digit. Any other byte is its own class.
    """
    char_classes = np.arange(256)
    for first, last, char_class in (
        ("a", "z", "a"),
        ("\x80", "\xff", "a"),
        ("A", "Z", "A"),
        ("0", "9", "0"),
    ):
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    word_bytes, offsets = utf8_bytes(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    positions = (first, (first + last + 1) // 2, np.maximum(first, last - 1), last)
    return mix64(
        sum(
            char_classes[word_bytes[position]] << 8 * byte_index
            for byte_index, position in enumerate(positions)
        )
    )
