"""Counts over the words and lines of whole texts, in built-in functions only and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.columns import WORD_PATTERN, let, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, the words within any 8-word window that occurs more than once;
    ``n_lines`` with a word; and ``n_upper_words``, the runs of two or more capitals.
    """

    def of_words(words: Column) -> Column:
        def of_lines(lines: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": length(concat_ws("", words)),
                "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": _repeated_words(words),
                "n_lines": size(lines),
                "n_upper_words": regexp_count(text, lit(r"\p{Lu}{2,}")),
            }
            return struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )

        return let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), of_lines
        )

    return let(extract_words(text), of_words)


def _repeated_words(words: Column) -> Column:
    """Hashes of the windows rule out most texts in linear time. The others have their windows sorted and compared."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def may_repeat(hashes: Column) -> Column:
        windows = transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )
        return size(array_distinct(windows)) <= size(words) - REPEAT_WINDOW

    def window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["words"].isin(
                get(ordered, place - 1)["words"], get(ordered, place + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = transform(
            found,
            lambda start, place: least(
                start - get(found, place - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    count = let(let(sort_array(transform(starts, window)), repeated_starts), covered)
    hashed = transform(words, lambda word: xxhash64(word))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(let(hashed, may_repeat), count)
        .otherwise(0)
    )
