"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) positions of matching words, ascending in both sequences.

    The common prefix and suffix are matched first. Remaining words that occur exactly once on each side are
    candidate anchors, and their longest increasing subsequence is kept. Every gap between two anchors is then
    aligned in the same way, since a word that is common overall may be unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, tmpl_start, tmpl_end = gaps.pop()
        while (
            text_start < text_end
            and tmpl_start < tmpl_end
            and text[text_start] == template[tmpl_start]
        ):
            pairs.append((text_start, tmpl_start))
            text_start = text_start + 1
            tmpl_start = tmpl_start + 1
        while (
            text_start < text_end
            and tmpl_start < tmpl_end
            and text[text_end - 1] == template[tmpl_end - 1]
        ):
            text_end, tmpl_end = text_end - 1, tmpl_end - 1
            pairs.append((text_end, tmpl_end))
        if text_start == text_end or tmpl_start == tmpl_end:
            continue

        text_positions, tmpl_positions = _unique_word_positions(
            text, text_start, text_end
        ), _unique_word_positions(template, tmpl_start, tmpl_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, tmpl_positions[word])
                for word, pos in text_positions.items()
                if word in tmpl_positions
            ]
        )
        if anchors:
            pairs += anchors
            bounds = zip(
                [(text_start - 1, tmpl_start - 1), *anchors],
                [*anchors, (text_end, tmpl_end)],
            )
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1]) for left, right in bounds
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    piles: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(piles, pair[1], key=lambda top: top[1])
        predecessors[pair] = piles[pile - 1] if pile else None
        piles[pile : pile + 1] = [pair]

    subsequence = []
    pair = piles[-1] if piles else None
    while pair is not None:
        subsequence.append(pair)
        pair = predecessors[pair]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    positions: dict[str, int | None] = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
