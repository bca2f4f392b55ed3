"""Tokenize and tag text with the lexicon or a custom segmenter, and filter out stop words and noise.

A *tokenizer* maps a text column to a column of ``TOKENS_TYPE``. It can be any built-in expression or UDF;
``pattern_tokenizer`` and ``python_tokenizer`` build the two common kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from clickloom.functions.parsing import is_full_match
from clickloom.operators.dictionary import align_to_offsets, with_slots, with_words
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.sizing import spread
from clickloom.sources.tables import literal_table
from clickloom.workspace import materialize

# start_at is a 1-based code point offset. A null tag falls back to the lexicon's tags.
TOKENS_TYPE = "array<struct<start_at: int, word: string, tag: string>>"
ARROW_TOKENS_TYPE = pa.list_(
    pa.struct({"start_at": pa.int32(), "word": pa.string(), "tag": pa.string()})
)

# Part-of-speech tags with no topical meaning: particles, interjections, adverbs, punctuation, foreign words.
STOP_TAGS = ("x", "zg", "uj", "ul", "e", "d", "uz", "y", "w", "en")

# Accented vowels, which end up as standalone tokens in phonetic transcriptions.
ACCENTED_VOWELS = ("ê", "é", "è", "á", "à", "í", "ü", "ú")

# Noise tokens: a single letter, digit or space, a two-digit number, a percentage or a decimal.
NOISE_PATTERN = r"[a-zA-Z0-9\sμξγπрукнвш]|\d\d|\d*%|\d*\.\d*%?"
DELETE_CHARACTER = "\x7f"

# Texts per call to a Python segmenter. Limits memory use, since each token allocates several objects.
TEXT_BATCH_SIZE = 256

Tokenizer = Callable[[Column], Column]

# Returns the (word, tag) pairs of each text in a batch, in reading order. The tag may be None.
BatchSegmenter = Callable[[list[str]], Iterable[Iterable[tuple[str, str | None]]]]


@dataclass(frozen=True, eq=False)
class Segmenter:
    """Tokenizes text and filters stop words. Uses lexicon matching when no ``tokenizer`` is given.

    Methods take a DataFrame with a ``body`` column and preserve its other columns. Null or empty text yields no words.
    They use outer generators; otherwise Spark would push a non-empty filter down to the scan and tokenize twice.
    """

    lexicon: DataFrame
    tokenizer: Tokenizer | None = None
    stop_words: Sequence[str] = ()
    stop_tags: Sequence[str] = STOP_TAGS

    def kept_words(self, texts: DataFrame) -> DataFrame:
        """Return each ``word`` that passes the filters, deduplicated by word, tag and the non-``body`` columns.

        Without a tokenizer, only lexicon words are returned.
        """
        flagged = self._judged(self._words(texts).distinct(), join_unskewed)
        return flagged.filter("kept").select(*texts.drop("body").columns, "word")

    def count_words(self, texts: DataFrame) -> DataFrame:
        """Return the ``count`` of occurrences that pass the filters, grouped by word and the non-``body`` columns."""
        group_cols = [*texts.drop("body").columns, "word"]
        counts = self._judged(
            materialize(self._words(texts).groupBy(*group_cols, "tag").count())
        )
        return (
            counts.filter("kept").groupBy(group_cols).agg(F.sum("count").alias("count"))
        )

    def tag_words(self, texts: DataFrame) -> DataFrame:
        """Return one row per token with ``start_at``, ``word``, ``tags`` and the ``listed`` and ``kept`` flags.

        Without a tokenizer, each run of letters between lexicon matches is also a token.
        """
        passthrough_cols = texts.drop("body").columns
        if self.tokenizer:
            words = self._judged(self._tokens(texts))
        else:
            slots = with_slots(texts, self.lexicon).select(
                *passthrough_cols, posexplode_outer("slots").alias("slot", "word")
            )
            tokens = slots.filter("word != ''").select(
                *passthrough_cols, expr("slot + 1 AS start_at"), "word", _null_tag()
            )
            words = self._judged(tokens).filter(
                col("listed") | col("word").rlike(r"^\p{L}")
            )
        return words.select(
            *passthrough_cols, "start_at", "word", "listed", "tags", "kept"
        )

    def _words(self, texts: DataFrame) -> DataFrame:
        if self.tokenizer:
            return self._tokens(texts).drop("start_at")
        matches = with_words(texts, self.lexicon).withColumn(
            "word", explode_outer("words")
        )
        return matches.filter("word != ''").select(
            *texts.drop("body").columns, "word", _null_tag()
        )

    def _tokens(self, texts: DataFrame) -> DataFrame:
        tokens = spread(texts, "body").withColumn("body", self.tokenizer(col("body")))
        return tokens.select(*texts.drop("body").columns, inline_outer("body")).filter(
            "word != ''"
        )

    def _judged(
        self, words: DataFrame, join_fn: Callable[..., DataFrame] = join_lookup
    ) -> DataFrame:
        """Join the lexicon and set ``kept`` to false for noise, custom or lexicon stop words, and any stop tag."""
        stop_words = literal_table(
            words.sparkSession, zip(self.stop_words), "word string"
        )
        lexicon_entries = self.lexicon.selectExpr(
            "word", "tag", "is_stop", "true AS listed"
        )
        lookup = (
            lexicon_entries.union(
                stop_words.selectExpr("word", "NULL", "true", "false")
            )
            .groupBy("word")
            .agg(
                sort_array(collect_set("tag")).alias("tags"),
                bool_or("is_stop").alias("is_stop"),
                bool_or("listed").alias("listed"),
            )
        )
        word = col("word")
        stop_tags = lit(list(self.stop_tags)).cast("array<string>")
        tags = coalesce(when(isnotnull("tag"), array("tag")), "tags", array())
        is_noise = is_full_match(word, NOISE_PATTERN) | word.startswith(
            DELETE_CHARACTER
        )
        is_dropped = (
            col("is_stop").eqNullSafe(True) | arrays_overlap(tags, stop_tags) | is_noise
        )
        output_cols = {
            "listed": col("listed").eqNullSafe(True),
            "tags": tags,
            "kept": ~is_dropped,
        }
        return join_fn(words, lookup, ["word"], "left").withColumns(output_cols)


def pattern_tokenizer(patterns: Mapping[str, str]) -> Tokenizer:
    """Build a JVM-side tokenizer from one regex per tag. Earlier patterns take precedence at each position.

    Patterns must not use lookarounds that reach outside the matched token.
    """
    combined_pattern = "|".join(
        [*(f"(?:{pattern})" for pattern in patterns.values()), "(?s:.)"]
    )

    def build_token(word: Column, offset: Column) -> Column:
        tags = (
            when(is_full_match(word, pattern), tag) for tag, pattern in patterns.items()
        )
        tag = when(word != "", coalesce(*tags))
        return struct(
            (offset + 1).alias("start_at"), word.alias("word"), tag.alias("tag")
        )

    def tokenize(text: Column) -> Column:
        # Each match must end after the previous one, so a zero-length match cannot skip a character.
        matches = regexp_extract_all(text, lit(rf"(?:{combined_pattern})(?!\G)"), 0)
        return F.filter(
            transform(align_to_offsets(matches), build_token),
            lambda token: token["tag"].isNotNull(),
        )

    return tokenize


def python_tokenizer(load_segmenter: Callable[[], BatchSegmenter]) -> Tokenizer:
    """Wrap a Python segmenter in an Arrow UDF. ``load_segmenter`` runs once per task, so it can load a model.

    Each token is searched for after the previous one. A token that is not found (e.g. normalised) gets a null offset.
    """

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment = load_segmenter()
        for batch in batches:
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                texts = batch.slice(start, TEXT_BATCH_SIZE).fill_null("").to_pylist()
                tokens = (
                    _locate_tokens(text, words)
                    for text, words in zip(texts, segment(texts), strict=True)
                )
                yield pa.array(list(map(list, tokens)), ARROW_TOKENS_TYPE)

    return arrow_udf(tokenize, TOKENS_TYPE)


def _locate_tokens(
    text: str, words: Iterable[tuple[str, str | None]]
) -> Iterator[tuple[int | None, str, str | None]]:
    search_start = 0
    for word, tag in words:
        offset = text.find(word, search_start)
        if offset >= 0:
            search_start = offset + len(word)
        yield offset + 1 or None, word, tag


def _null_tag() -> Column:
    return lit(None).cast("string").alias("tag")
