"""Detect license texts and notices in documents using patience alignment against templates.

A text is aligned with a template in both directions from an anchor position. Coverage is the fraction of the
template's words that align. Short templates are anchored at any occurrence of one of their anchor words, and full
license texts where many shared trigrams agree on an offset. This detects a license anywhere in a text of any length,
even if it is reflowed, wrapped in comment markers, lightly edited or included twice. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from clickloom.llm.arrays import limit_arrow_batch_size
from clickloom.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from clickloom.llm.patience import align

# Treat a version number such as 2.1 as a single word.
LICENSE_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")

# Templates longer than this are located by trigrams, since they would have too many anchor words.
LONG_TEMPLATE_WORDS = 120

# "All rights reserved" within this many code points of a license is treated as that license's copyright line.
MAX_COPYRIGHT_DISTANCE = 400

MATCH_FIELDS = {
    "license": "string",
    "category": "string",
    "coverage": "double",
    "start": "int64",
    "end": "int64",
}
MATCH_LIST_TYPE = pa.list_(pa.struct(MATCH_FIELDS | {"overridden": "bool"}))


class Match(NamedTuple):
    """A detected license, with start and end offsets in code points."""

    license: str
    category: str
    coverage: float
    start: int
    end: int
    overridden: bool = False


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches`` in text order, plus the governing match's ``license``, ``category`` and ``coverage``.

    The governing match has the most restrictive category, with ties broken by highest coverage, then earliest position.
    "All rights reserved" next to a license is marked ``overridden`` and cannot govern. Texts without a match, including
    null and empty texts, get an empty list, a null license and category, and a coverage of 0. All rows and other columns
    are preserved, so empty input gives empty output. The four new columns replace existing columns of the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanner = Scanner(
        standard_templates() if templates is None else templates, min_coverage
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(
            pc.utf8_lower(texts), scanner.cue_pattern
        ).to_pylist()
        return pa.array(
            [
                scanner.scan(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ],
            MATCH_LIST_TYPE,
        )

    matches = col("license_matches")
    ranked_matches = transform(
        F.filter(matches, lambda match: ~match["overridden"]),
        lambda match: struct(
            array_position(lit(list(CATEGORIES)), match["category"]),
            match["coverage"],
            -match["start"],
            match.alias("match"),
        ),
    )
    governing_match = array_max(ranked_matches)["match"]
    summary_columns = {name: governing_match[name] for name in ("license", "category")}
    scanned = docs.withColumn(
        "license_matches",
        arrow_udf(scan_batch, from_arrow_type(MATCH_LIST_TYPE))("text"),
    )
    return scanned.withColumns(
        summary_columns | {"coverage": coalesce(governing_match["coverage"], lit(0.0))}
    )


class Scanner:
    """Matches individual texts against license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.min_coverage = min_coverage
        self.by_cue = defaultdict(list)
        self.long_ones = []
        distinctive_words = set()
        for template in templates:
            words = _words(template.text)
            keywords = _words(template.keywords)
            if not words or not set(keywords) <= set(words):
                raise ValueError(
                    f"a {template.license} template needs a text that holds all of its keywords"
                )
            if len(words) > LONG_TEMPLATE_WORDS:
                self.long_ones.append(_LongTemplate(template, words, set(keywords)))
                distinctive_words |= _select_distinctive_words(words, min_coverage)
            else:
                for anchor in _select_anchor_positions(words, keywords, min_coverage):
                    self.by_cue[words[anchor]].append(
                        (template, words, anchor, set(keywords))
                    )
        alternation = "|".join(
            map(re.escape, sorted(distinctive_words.union(self.by_cue)))
        ).replace("licens", "licen[cs]")
        self.cue_pattern = rf"(?:^|[^a-z])(?:{alternation})(?:[^a-z]|$)"

    def scan(self, text: str) -> list[Match]:
        """Return the matches in ``text``, ranking competing ones by aligned minus missing words, then by shortest span."""
        words, candidates = _words(text), []
        for (
            text_pos,
            template,
            template_words,
            anchor,
            keywords,
        ) in self._starting_points(words):
            if aligned := self._aligned(
                words, text_pos, template_words, anchor, keywords
            ):
                score = (
                    2 * len(aligned) - len(template_words),
                    len(aligned) / len(template_words),
                    aligned[0] - aligned[-1],
                )
                candidates.append((score, aligned, template))
        if not candidates:
            return []

        spans = [word.span() for word in LICENSE_WORD_PATTERN.finditer(text)]
        matched_positions = set()
        matches = []
        for (_, coverage, _), aligned, template in sorted(
            candidates, key=lambda candidate: candidate[0], reverse=True
        ):
            if 2 * len(matched_positions.intersection(aligned)) < len(aligned):
                matched_positions.update(aligned)
                start = spans[aligned[0]][0]
                end = spans[aligned[-1]][1]
                matches.append(
                    Match(template.license, template.category, coverage, start, end)
                )
        return _mark_overridden(sorted(matches, key=lambda match: match.start))

    def _starting_points(
        self, words: list[str]
    ) -> Iterator[tuple[int, Template, list[str], int, set[str]]]:
        yield from (
            (text_pos, *entry)
            for text_pos, word in enumerate(words)
            for entry in self.by_cue.get(word, ())
        )
        counts = Counter(words)
        for candidate in self.long_ones:
            min_words = self.min_coverage * len(candidate.words)
            if (
                len(words) >= min_words
                and (candidate.counts & counts).total() >= min_words
            ):
                yield from (
                    (
                        text_pos,
                        candidate.template,
                        candidate.words,
                        anchor,
                        candidate.keywords,
                    )
                    for text_pos, anchor in candidate.locate(words)
                )

    def _aligned(
        self,
        words: list[str],
        text_pos: int,
        template_words: list[str],
        anchor: int,
        keywords: set[str],
    ) -> list[int]:
        """Return the aligned text positions with the anchor at ``text_pos``, or an empty list if there is no match."""
        prefix = template_words[:anchor]
        suffix = template_words[anchor + 1 :]
        start = max(0, text_pos - _max_match_length(prefix))
        end = text_pos + 1 + _max_match_length(suffix)
        window_words = set(words[start:end])
        if (
            not keywords <= window_words
            or sum(word in window_words for word in template_words)
            / len(template_words)
            < self.min_coverage
        ):
            return []
        aligned = [
            text_pos - 1 - i
            for i, _ in reversed(align(words[start:text_pos][::-1], prefix[::-1]))
        ]
        aligned += [
            text_pos,
            *(text_pos + 1 + i for i, _ in align(words[text_pos + 1 : end], suffix)),
        ]
        is_match = len(aligned) / len(
            template_words
        ) >= self.min_coverage and keywords <= {words[i] for i in aligned}
        return aligned if is_match else []


class _LongTemplate:
    """A full license text, with its word counts and the position of each trigram that occurs exactly once."""

    def __init__(self, template: Template, words: list[str], keywords: set[str]):
        self.template = template
        self.words = words
        self.keywords = keywords
        self.counts = Counter(words)

    @cached_property
    def phrases(self) -> dict[tuple[str, ...], int]:
        trigram_counts = Counter(_trigrams(self.words))
        return {
            trigram: i
            for i, trigram in enumerate(_trigrams(self.words))
            if trigram_counts[trigram] == 1
        }

    def locate(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield a (text position, template position) pair for each candidate occurrence of the template.

        Within one occurrence, shared trigrams have nearly the same offset from their positions in the template.
        """
        pairs = [
            (text_pos, self.phrases[trigram])
            for text_pos, trigram in enumerate(_trigrams(words))
            if trigram in self.phrases
        ]
        while pairs:
            offset, _ = Counter(
                text_pos - anchor for text_pos, anchor in pairs
            ).most_common(1)[0]
            pairs_at_offset = [
                (text_pos, anchor)
                for text_pos, anchor in pairs
                if text_pos - anchor == offset
            ]
            yield pairs_at_offset[len(pairs_at_offset) // 2]
            pairs = [
                (text_pos, anchor)
                for text_pos, anchor in pairs
                if 3 * abs(text_pos - anchor - offset) > len(self.words)
            ]


def _trigrams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(words, words[1:], words[2:])


def _select_distinctive_words(
    template_words: list[str], min_coverage: float
) -> set[str]:
    """Select enough of a template's longest words that every match must contain at least one."""
    selected, remaining = set(), len(template_words)
    for word, count in sorted(
        Counter(template_words).items(), key=lambda item: -len(item[0])
    ):
        if remaining / len(template_words) < min_coverage:
            break
        selected.add(word)
        remaining -= count
    return selected


def _mark_overridden(matches: list[Match]) -> list[Match]:
    """Mark "All rights reserved" as overridden in each group of nearby matches that also contains a license."""
    groups: list[list[Match]] = []
    for match in matches:
        if (
            not groups
            or match.start
            > max(previous.end for previous in groups[-1][-2:]) + MAX_COPYRIGHT_DISTANCE
        ):
            groups.append([])
        groups[-1].append(match)
    licensed = {
        match
        for group in groups
        if any(other.license != ALL_RIGHTS_RESERVED for other in group)
        for match in group
    }
    return [
        match._replace(
            overridden=match.license == ALL_RIGHTS_RESERVED and match in licensed
        )
        for match in matches
    ]


def _select_anchor_positions(
    template_words: list[str], keywords: list[str], min_coverage: float
) -> list[int]:
    """Select template positions such that every match contains at least one.

    A single keyword is enough, but bare numbers are too common to search for. Without a usable keyword, select one more
    word than a match may omit. Long words that occur once in the template are preferred, as they are likely the rarest.
    """
    if non_numeric_keywords := [
        keyword for keyword in keywords if not keyword[0].isdigit()
    ]:
        return [template_words.index(non_numeric_keywords[0])]
    num_anchors = sum(
        num_aligned / len(template_words) >= min_coverage
        for num_aligned in range(1, len(template_words) + 1)
    )
    return sorted(
        range(len(template_words)),
        key=lambda i: (
            template_words.count(template_words[i]),
            -len(template_words[i]),
        ),
    )[:num_anchors]


def _max_match_length(template_words: Sequence[str]) -> int:
    """Return the maximum length of a match in words, allowing for inserted names and numbering."""
    return len(template_words) + (len(template_words) + 1) // 3


def _words(text: str) -> list[str]:
    """Tokenize into lowercase words, normalizing the spelling of "license" and stripping ".0" from versions."""
    return [
        word.lower().replace("licenc", "licens").removesuffix(".0")
        for word in LICENSE_WORD_PATTERN.findall(text)
    ]
