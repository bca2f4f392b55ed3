"""Dictionary matching and word segmentation for text without spaces between words.

Small dictionaries are inlined into the query plan. Large ones are joined to the texts' substrings instead. Both
strategies give the same result and run entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clickloom.operators.joins import join_lookup
from clickloom.sizing import spread
from clickloom.workspace import materialize

# Size limits for inlining a dictionary into the query plan: as one predicate per term, and as a single regex.
MAX_INLINE_TERMS = 256
MAX_PATTERN_WORDS = 50_000

# The regex trie branches on this many leading characters and then lists the suffixes as flat alternatives, so that
# patterns can be built and matched for words of any length.
TRIE_DEPTH = 12


def find_mentioned_codes(
    texts: DataFrame, key: str, terms: DataFrame, max_inline: int = MAX_INLINE_TERMS
) -> DataFrame:
    """For each ``(key, body)`` row, return the ascending ``codes`` of the ``(term, code)`` entries found in its body.

    Nested and overlapping matches are included.
    """
    terms = terms.filter(col("term") != "").select("term", "code")
    collected_terms = terms.take(max_inline + 1)
    if len(collected_terms) <= max_inline:
        code_exprs = [
            when(col("body").contains(term), code) for term, code in collected_terms
        ]
        matched_codes = array(*code_exprs).cast("array<int>")
        return texts.select(
            key, sort_array(array_distinct(array_compact(matched_codes))).alias("codes")
        )

    texts = materialize(texts)
    mentions = _find_occurrences(texts, terms).select(key, "code")
    keys_and_mentions = texts.select(key).unionByName(
        mentions, allowMissingColumns=True
    )
    return keys_and_mentions.groupBy(key).agg(
        sort_array(collect_set("code")).alias("codes")
    )


def with_words(
    texts: DataFrame, lexicon: DataFrame, max_pattern: int = MAX_PATTERN_WORDS
) -> DataFrame:
    """Add ``words``: each ``body`` segmented into lexicon words, in reading order. Null means no words.

    Uses forward maximum matching: scan left to right, take the longest word that starts at the current
    character, and skip the character if no word starts there.
    """
    if pattern := _lexicon_pattern(lexicon, max_pattern):
        return spread(texts, "body").withColumn(
            "words", regexp_extract_all("body", lit(pattern), 0)
        )
    return (
        _with_matches(texts, lexicon)
        .withColumn("words", col("matches.term"))
        .drop("matches")
    )


def with_slots(
    texts: DataFrame, lexicon: DataFrame, max_pattern: int = MAX_PATTERN_WORDS
) -> DataFrame:
    """Add ``slots``: for each code point of ``body``, the token that starts there, or an empty string inside a token.

    Tokens are the words from ``with_words``, the runs of letters between them, and each remaining character.
    """
    if pattern := _lexicon_pattern(lexicon, max_pattern):
        tokens = regexp_extract_all(
            "body", lit(rf"{pattern}|\p{{L}}(?:(?!{pattern})\p{{L}})*+|(?s:.)"), 0
        )
        return spread(texts, "body").withColumn("slots", align_to_offsets(tokens))

    def build_match_slots(match: Column, index: Column) -> Column:
        previous = get("matches", index - 1)
        gap_length = match["start"] - coalesce(
            previous["start"] + length(previous["term"]), lit(0)
        )
        return concat(
            array_repeat(lit(None).cast("string"), gap_length),
            align_to_offsets(array(match["term"])),
        )

    matched_slots = coalesce(flatten(transform("matches", build_match_slots)), array())
    unmatched_chars = zip_with(
        split("body", ""),
        matched_slots,
        lambda character, slot: nvl2(slot, lit(" "), character),
    )
    unmatched_slots = align_to_offsets(
        regexp_extract_all(array_join(unmatched_chars, ""), lit(r"\p{L}+|(?s:.)"), 0)
    )
    slots = zip_with(
        matched_slots, unmatched_slots, lambda word, fallback: coalesce(word, fallback)
    )
    return _with_matches(texts, lexicon).withColumn("slots", slots).drop("matches")


def align_to_offsets(tokens: Column) -> Column:
    """Pad consecutive tokens with empty strings so that each token's index equals its code point offset in the text."""
    return flatten(
        transform(
            tokens,
            lambda token: concat(array(token), _empty_strings(length(token) - 1)),
        )
    )


def _empty_strings(count: Column) -> Column:
    return array_repeat(lit(""), count)


def _terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.select(col("word").alias("term")).filter(col("term") != "")


def _lexicon_pattern(lexicon: DataFrame, max_words: int) -> str | None:
    """Return a regex matching the longest word at a position, or None if the lexicon exceeds ``max_words``."""
    collected_terms = _terms(lexicon).limit(max_words + 1).toArrow()["term"].to_pylist()
    if len(collected_terms) > max_words:
        return None
    return (
        _build_trie_pattern(sorted(set(collected_terms)), TRIE_DEPTH)
        if collected_terms
        else "(?!)"
    )


def _with_matches(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``matches``, an array of ``(start, term)``, using join-based forward maximum matching."""
    texts_with_id = materialize(
        texts.withColumn("text_id", monotonically_increasing_id())
    )
    matches = _find_occurrences(
        texts_with_id.select("text_id", "body"), _terms(lexicon).distinct()
    )
    longest_matches = matches.groupBy("text_id", "start").agg(
        F.max("term").alias("term")
    )
    matches_by_text = longest_matches.groupBy("text_id").agg(
        sort_array(collect_list(struct("start", "term"))).alias("matches")
    )
    return texts_with_id.join(
        matches_by_text.withColumn("matches", _drop_overlapping_matches()),
        "text_id",
        "left",
    ).drop("text_id")


def _drop_overlapping_matches() -> Column:
    """Scan ``matches`` left to right, dropping any that overlap the last match kept.

    The accumulator is copied at every step, so it stores a one-character flag per match rather than the terms.
    """

    def flag_match(acc: Column, match: Column) -> Column:
        should_keep = match["start"] >= acc["resume_at"]
        resume_at = when(should_keep, match["start"] + length(match["term"])).otherwise(
            acc["resume_at"]
        )
        keep_flags = concat(acc["verdicts"], when(should_keep, "y").otherwise("n"))
        return struct(resume_at.alias("resume_at"), keep_flags.alias("verdicts"))

    keep_flags = aggregate(
        "matches", expr("struct(0 AS resume_at, '' AS verdicts)"), flag_match
    )["verdicts"]
    masked_matches = zip_with(
        "matches", split(keep_flags, ""), lambda match, flag: when(flag == "y", match)
    )
    return array_compact(masked_matches)


def _build_trie_pattern(words: Sequence[str], depth: int) -> str:
    """Build a longest-match regex from sorted, distinct words.

    The trie structure keeps the matching cost nearly independent of the number of words.
    """
    if not depth or len(words) == 1:
        return (
            f"(?:{'|'.join(map(_escape_regex, sorted(words, key=len, reverse=True)))})"
        )
    branches = [
        (first_char, [word[1:] for word in group])
        for first_char, group in groupby(words, lambda word: word[:1])
    ]
    return (
        f"(?:{_build_alternation(branches, depth)})"
        if words[0]
        else f"(?:{_build_alternation(branches[1:], depth)})?"
    )


def _build_alternation(branches: Sequence[tuple[str, list[str]]], depth: int) -> str:
    """Build a regex alternation over trie branches.

    Alternatives are tried sequentially, so long lists are bisected with a lookahead on the next character.
    """
    if len(branches) <= 4:
        return "|".join(
            _escape_regex(first_char) + _build_trie_pattern(suffixes, depth - 1)
            for first_char, suffixes in branches
        )
    lower = branches[: len(branches) // 2]
    upper = branches[len(branches) // 2 :]
    return rf"(?=[\x00-{_escape_regex(lower[-1][0])}])(?:{_build_alternation(lower, depth)})|{_build_alternation(upper, depth)}"


def _escape_regex(word: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in word)


def _find_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per term occurrence: the text's non-``body`` columns, ``start`` and the term's columns.

    At each position, only the lengths of terms starting with that character are tried.
    """
    term_lengths = terms.groupBy(left("term", lit(1)).alias("initial")).agg(
        collect_set(length("term")).alias("lengths")
    )
    max_term_length = terms.agg(F.max(length("term"))).first()[0] or 1
    windows = regexp_extract_all("body", lit(f"(?s)(?=(.{{1,{max_term_length}}}))."))
    positions = texts.select("*", posexplode(windows).alias("start", "window")).drop(
        "body"
    )
    candidates = (
        join_lookup(
            positions.withColumn("initial", left("window", lit(1))),
            term_lengths,
            ["initial"],
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("window"))
        .select(
            *texts.drop("body").columns, "start", left("window", "length").alias("term")
        )
    )
    return join_lookup(candidates, terms, ["term"])
