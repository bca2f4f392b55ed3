"""The universe-partition filter for Jaccard joins (Deng, Li, Wen and Feng, VLDB 2015), on one block of sets.

Sets whose sizes share a power of two form a band, and each band hashes the universe of shingles into its own number
of segments. Two similar sets differ in at most H shingles. Spend H + 1 units on the segments of one of them: a
segment with one unit is looked up as it is, and a segment with two also within one deletion. A set that no lookup
finds differs by at least as many shingles as there were units, so it is not similar. That holds for any
allocation, and so the units go where the lists to read are shortest.

A pair is compared in the band of its smaller set. A set is therefore indexed in its own band, and probes both that
band and, as a guest, the one below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
)
from clickloom.llm.shingles import ShingleSets


@dataclass(frozen=True)
class Similarity:
    """Texts link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more."""

    percent: int = 75
    width: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be 50 to 100, and width at least 1")

    def is_met(self, intersection, union):
        """For numbers, arrays and columns alike."""
        return 100 * intersection >= self.percent * union

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """In how many shingles similar sets of these sizes can differ."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent


class SegmentedSets:
    """Sets cut into segments. A *view* is one set under the segments of one band.

    Per view: its ``owner`` set, that set's ``size``, the band's largest size ``top``, and whether it is a ``guest``.
    Per segment: its ``view``, the signature of its ``subset``, and whether that is ``filled``.
    Per shingle of a view: its ``segment``, and the signature of that segment's subset after its ``deletion``.
    """

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        homes = np.flatnonzero(sets.sizes)
        tops = (1 << np.frexp(sets.sizes[homes])[1].astype(np.int64)) - 1
        reaches_down = sets.sizes[homes] <= similarity.largest_partner(tops // 2)
        self.similarity = similarity
        self.owner = np.concatenate([homes, homes[reaches_down]])
        self.top = np.concatenate([tops, tops[reaches_down] // 2])
        self.guest = np.arange(len(self.owner)) >= len(homes)
        self.size = sets.sizes[self.owner]

        # Half as many again as the band's largest pair needs, so that empty and common subsets can be avoided.
        counts = (
            3
            * (
                similarity.max_difference(
                    self.top, similarity.largest_partner(self.top)
                )
                + 1
            )
            // 2
        )
        firsts = lengths_to_offsets(counts)[:-1]
        self.view = np.repeat(np.arange(len(counts)), counts)
        shingles = sets.hashes[
            concat_ranges(lengths_to_offsets(sets.sizes)[self.owner], self.size)
        ]
        places = (shingles >> np.uint64(33)).astype(np.int64) * np.repeat(
            counts, self.size
        ) >> 31
        self.segment = np.repeat(firsts, self.size) + places

        # A signature is a sum, so a deletion is a subtraction.
        self._terms = mix64(shingles)
        self.subset = mix64(
            np.repeat((self.top << 32) - firsts, counts) + np.arange(len(self.view))
        )
        np.add.at(self.subset, self.segment, self._terms)
        self.filled = np.zeros(len(self.view), bool)
        self.filled[self.segment] = True

    @property
    def deletion(self) -> np.ndarray:
        return self.subset[self.segment] - self._terms


class PostingListLengths(NamedTuple):
    """For signatures in ascending order, how many indexed sets hold each as a subset and as a deletion."""

    signatures: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray

    def find(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each signature, and whether it is really there."""
        places = np.minimum(
            np.searchsorted(self.signatures, signatures), len(self.signatures) - 1
        )
        return places, self.signatures[places] == signatures


class Lookups(NamedTuple):
    """The lists that probing sets read. Signature number n has list 2n for subsets and 2n + 1 for deletions."""

    owners: np.ndarray
    lists: np.ndarray


class SegmentIndex:
    """Inverted lists over the subsets and one-deletion neighbourhoods of a block of sets.

    Signatures that only guests hold are listed too, with empty lists.
    """

    def __init__(self, partition: SegmentedSets):
        signatures = np.concatenate([partition.subset, partition.deletion])
        views = np.concatenate([partition.view, partition.view[partition.segment]])
        distinct, numbers = np.unique(signatures, return_inverse=True)
        is_indexed = ~partition.guest[views]
        lists = (2 * numbers + (np.arange(len(views)) >= len(partition.view)))[
            is_indexed
        ]
        self._counts = np.bincount(lists, minlength=2 * len(distinct))
        self._starts = lengths_to_offsets(self._counts)
        self._holders = partition.owner[views[is_indexed]][np.argsort(lists)]
        self.lengths = PostingListLengths(
            distinct, self._counts[0::2], self._counts[1::2]
        )

    def holders(self, lists: np.ndarray) -> np.ndarray:
        """The distinct sets on any of the lists."""
        return np.flatnonzero(
            np.bincount(
                self._holders[concat_ranges(self._starts[lists], self._counts[lists])]
            )
        )


def allocate_lookups(
    probes: SegmentedSets, lengths: PostingListLengths, is_indexed: bool
) -> Lookups:
    """Spend each view's units on its cheapest lookups. With ``is_indexed``, the lists hold the probes too."""
    subset_at, has_subset = lengths.find(probes.subset)
    deletion_at, has_deletion = lengths.find(probes.deletion)
    segments = len(probes.view)
    first = lengths.subsets[subset_at] * has_subset - (
        is_indexed & ~probes.guest[probes.view]
    )
    one_less = np.bincount(
        probes.segment, lengths.subsets[deletion_at] * has_deletion, segments
    )
    second = lengths.deletions[subset_at] * has_subset + one_less

    # A second unit needs the first. Where it is the cheaper one, both are priced at their mean and stay in order.
    mean = (first + second) / 2
    prices = np.column_stack(
        [np.minimum(first, mean), np.maximum(second, mean)]
    ).ravel()
    by_price = np.lexsort((prices, np.repeat(probes.view, 2)))
    units = (
        probes.similarity.max_difference(
            probes.size, np.minimum(probes.size, probes.top)
        )
        + 1
    )
    spent = np.zeros(2 * segments, bool)
    spent[
        by_price[concat_ranges(2 * np.flatnonzero(mark_run_starts(probes.view)), units)]
    ] = True

    once = spent[0::2]
    twice = spent[1::2]
    owners = probes.owner[probes.view]
    wanted = np.concatenate(
        [once & has_subset, twice & has_subset, twice[probes.segment] & has_deletion]
    )
    return Lookups(
        np.concatenate([owners, owners, owners[probes.segment]])[wanted],
        np.concatenate([2 * subset_at, 2 * subset_at + 1, 2 * deletion_at])[wanted],
    )


class Block(NamedTuple):
    """Sets that are not empty, with unique ``nodes``. Those with equal ``labels`` are known to be connected."""

    nodes: np.ndarray
    labels: np.ndarray
    sets: ShingleSets


def find_verified_links(
    block: Block, visitors: Block | None, similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Link ``visitors``, or else the block's own sets, to smaller sets of the block: both nodes, intersection, union.

    With ``spanning``, sets that are connected already are not compared, and only links that connect more are given.
    """
    probes = visitors or block
    partition = SegmentedSets(block.sets, similarity)
    index = SegmentIndex(partition)
    lookups = allocate_lookups(
        SegmentedSets(probes.sets, similarity) if visitors else partition,
        index.lengths,
        not visitors,
    )
    lookup_ends = lengths_to_offsets(
        np.bincount(lookups.owners, minlength=len(probes.nodes))
    )
    lists_by_probe = np.split(
        lookups.lists[np.argsort(lookups.owners)], lookup_ends[1:-1]
    )
    shingles_by_probe = np.split(
        probes.sets.hashes, lengths_to_offsets(probes.sets.sizes)[1:-1]
    )

    overlaps = _OverlapCounter(block.sets)
    sizes = block.sets.sizes
    labels = np.concatenate([block.labels, probes.labels])
    for probe, (node, lists, shingles) in enumerate(
        zip(probes.nodes, lists_by_probe, shingles_by_probe)
    ):
        size = len(shingles)
        label = labels[len(sizes) + probe]
        found = index.holders(lists)
        is_smaller = (sizes[found] < size) | (
            (sizes[found] == size) & (block.nodes[found] < node)
        )
        found = found[
            is_smaller
            & similarity.is_met(sizes[found], size)
            & (labels[found] != label)
        ]
        if not len(found):
            continue
        shared = overlaps.count(shingles, found)
        union = size + sizes[found] - shared
        linked = np.flatnonzero(similarity.is_met(shared, union))
        if spanning:
            joined, firsts = np.unique(labels[found[linked]], return_index=True)
            labels[np.isin(labels, joined)] = label
            linked = linked[firsts]
        for link in linked:
            yield node, block.nodes[found[link]], shared[link], union[link]


class _OverlapCounter:
    """Exact intersection sizes between any set and chosen sets of a block."""

    def __init__(self, sets: ShingleSets):
        self.universe, self.codes = np.unique(sets.hashes, return_inverse=True)
        self.sizes = sets.sizes
        self.starts = lengths_to_offsets(sets.sizes)

    def count(self, shingles: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.universe, shingles)
        is_held = np.zeros(len(self.universe), bool)
        is_held[places[self.universe.take(places, mode="clip") == shingles]] = True
        hits = is_held[
            self.codes[concat_ranges(self.starts[chosen], self.sizes[chosen])]
        ]
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[chosen])[:-1], dtype=np.int64
        )
