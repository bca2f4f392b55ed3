"""Top-k integer inner product search within score windows, pruned by the spherical triangle inequality.

If two vectors make angles a and b with a reference direction, the angle between them lies between |a - b| and
a + b. The cosines of those limits, multiplied by both norms, bound their inner product. Each window is checked against
block-level bounds first and per-vector bounds second, and exact scores are computed only where the ranges overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

ROWS_PER_BLOCK = 256
WINDOWS_PER_BATCH = 512

# Integer sums are exact in float64 below DOUBLE_EXACT_LIMIT. Scores below MAX_SCORE are guaranteed to fit in int64.
DOUBLE_EXACT_LIMIT = 2.0**52
MAX_SCORE = 1 << 62

NO_SCORE = -MAX_SCORE - 1


class Vectors(NamedTuple):
    """Integer vectors of equal dimension, with their norms and their angles to each reference direction."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(column[rows] for column in self))


# Returns a boolean mask of eligible pairs, with one row per anchor and one column per candidate vector.
EligibilityFilter = Callable[[Vectors, Vectors], np.ndarray]


def fit_reference_directions(
    sample: np.ndarray, count: int, refinements: int = 8
) -> np.ndarray:
    """Fit unit-length centroids to the sample using spherical k-means with farthest-first initialization.

    The bounds are valid for any directions; a better fit only makes them tighter.
    """
    points = normalize_rows(sample)
    directions = points[:1]
    max_similarity = points @ points[0]
    while len(directions) < count:
        directions = np.vstack([directions, points[max_similarity.argmin()]])
        max_similarity = np.maximum(max_similarity, points @ directions[-1])
    for _ in range(refinements):
        sums = directions.copy()
        np.add.at(sums, (points @ directions.T).argmax(axis=1), points)
        directions = normalize_rows(sums)
    return directions


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero vectors have no direction, so they map to the first basis vector."""
    vectors = vectors.astype(np.float64)
    vectors[~vectors.any(axis=1), :1] = 1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_angles(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return float32 angles to each direction, truncating or zero-padding directions to the vector dimension."""
    resized = np.zeros((len(directions), vectors.shape[1]))
    resized[:, : directions.shape[1]] = directions[:, : vectors.shape[1]]
    return np.arccos(
        np.clip(normalize_rows(vectors) @ normalize_rows(resized).T, -1, 1)
    ).astype(np.float32)


def compute_block_bounds(
    norms: np.ndarray, angles: np.ndarray, block: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper score bounds over all of ``block`` for each anchor, given its norm and angles."""
    block_min = block.angles.min(axis=0)
    block_max = block.angles.max(axis=0)
    tolerance = _cosine_tolerance(block)
    min_angle = np.maximum(angles - block_max, block_min - angles).max(
        axis=1, initial=0
    )
    max_angle = np.minimum(angles + block_max, 2 * np.pi - angles - block_min).min(
        axis=1, initial=np.pi
    )
    norm_products = np.outer([block.norms.min(), block.norms.max()], norms)
    lower = norm_products * (np.cos(max_angle) - tolerance)
    upper = norm_products * (np.cos(min_angle) + tolerance)
    return np.floor(lower.min(axis=0)), np.ceil(upper.max(axis=0))


def compute_pair_bounds(
    anchors: Vectors, block: Vectors, reference: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper score bounds for every (anchor, block vector) pair, using one reference direction.

    By the angle addition formula, each bound is a product of matrices with three columns: cosine, sine and tolerance.
    """

    def build_factors(vectors: Vectors, tolerance: float) -> np.ndarray:
        angles = vectors.angles[:, reference]
        return vectors.norms * np.stack(
            [np.cos(angles), np.sin(angles), np.full(len(angles), tolerance)]
        )

    left = build_factors(anchors, _cosine_tolerance(block)).T
    right = build_factors(block, 1.0)
    return (left * [1, -1, -1]) @ right, left @ right


class WindowSearch:
    """Tracks the top ``count`` scores and their ids for each score window, bounded by ``lows`` and ``highs``.

    ``owners`` holds each window's anchor index. Ties go to the smaller id. ``scored`` counts computed inner products.
    """

    def __init__(
        self,
        anchors: Vectors,
        owners: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
    ):
        self.anchors = anchors
        self.owners = owners
        self.lows = lows.copy()
        self.highs = highs
        self.scores = np.full((len(owners), count), NO_SCORE)
        self.ids = np.zeros((len(owners), count), np.int64)
        self.scored = 0

    def offer(self, vectors: Vectors, eligible: EligibilityFilter) -> None:
        """Score candidates, starting with each anchor's own cluster, since filling a window raises its lower bound."""
        clusters = self.anchors.angles.argmin(axis=1)
        blocks = list(_iter_blocks(vectors))
        for same_cluster in (True, False):
            for reference, rows in blocks:
                block = vectors.take(rows)
                anchor_rows = np.flatnonzero((clusters == reference) == same_cluster)
                lower = np.full(len(clusters), np.inf)
                upper = np.full(len(clusters), -np.inf)
                bounds = compute_block_bounds(
                    self.anchors.norms[anchor_rows],
                    self.anchors.angles[anchor_rows],
                    block,
                )
                lower[anchor_rows], upper[anchor_rows] = bounds
                windows = np.flatnonzero(
                    (upper[self.owners] >= self.lows)
                    & (lower[self.owners] <= self.highs)
                )
                for start in range(0, len(windows), WINDOWS_PER_BATCH):
                    self._score(
                        windows[start : start + WINDOWS_PER_BATCH],
                        block,
                        reference,
                        eligible,
                    )

    def _score(
        self,
        windows: np.ndarray,
        block: Vectors,
        reference: int,
        eligible: EligibilityFilter,
    ) -> None:
        anchors = self.anchors.take(self.owners[windows])
        lower, upper = compute_pair_bounds(anchors, block, reference)
        lows = self.lows[windows, None]
        highs = self.highs[windows, None]
        overlaps = (
            (upper >= lows.astype(float))
            & (lower <= highs.astype(float))
            & eligible(anchors, block)
        )
        rows = np.flatnonzero(overlaps.any(axis=1))
        columns = np.flatnonzero(overlaps.any(axis=0))
        if not len(rows):
            return
        scores = _inner_products(anchors.take(rows), block.take(columns))
        self.scored += scores.size
        valid = (
            overlaps[rows][:, columns]
            & (scores >= lows[rows])
            & (scores <= highs[rows])
        )
        matched = valid.any(axis=1)
        self._keep_best(
            windows[rows[matched]],
            np.where(valid[matched], scores[matched], NO_SCORE),
            block.ids[columns],
        )

    def _keep_best(
        self, windows: np.ndarray, scores: np.ndarray, ascending_ids: np.ndarray
    ) -> None:
        count = self.scores.shape[1]
        rows = np.arange(len(windows))
        all_scores = np.tile(self.scores[windows], 2)
        all_ids = np.tile(self.ids[windows], 2)
        for rank in range(count):
            best = scores.argmax(axis=1)
            all_scores[:, rank], all_ids[:, rank] = (
                scores[rows, best],
                ascending_ids[best],
            )
            scores[rows, best] = NO_SCORE
        top_k = np.lexsort((all_ids, -all_scores))[:, :count]
        self.scores[windows], self.ids[windows] = (
            all_scores[rows[:, None], top_k],
            all_ids[rows[:, None], top_k],
        )
        self.lows[windows] = np.maximum(self.lows[windows], self.scores[windows, -1])


def _iter_blocks(vectors: Vectors) -> Iterator[tuple[int, np.ndarray]]:
    """Yield blocks of rows with the same nearest reference and similar angles to it, each sorted by id."""
    clusters = vectors.angles.argmin(axis=1)
    for reference in np.unique(clusters):
        rows = np.flatnonzero(clusters == reference)
        rows = rows[np.argsort(vectors.angles[rows, reference])]
        for start in range(0, len(rows), ROWS_PER_BLOCK):
            block_rows = rows[start : start + ROWS_PER_BLOCK]
            yield reference, block_rows[np.argsort(vectors.ids[block_rows])]


def _cosine_tolerance(vectors: Vectors) -> float:
    """Bound a cosine's rounding error: arccos can amplify an error e to about sqrt(e), and float32 adds more."""
    dimension = vectors.components.shape[1]
    return 8 * np.sqrt((dimension + 2) * np.finfo(np.float64).eps) + 8 * float(
        np.finfo(np.float32).eps
    )


def _inner_products(left: Vectors, right: Vectors) -> np.ndarray:
    if left.norms.max() * right.norms.max() < DOUBLE_EXACT_LIMIT:
        return (
            left.components.astype(np.float64) @ right.components.astype(np.float64).T
        ).astype(np.int64)
    return np.where(
        np.outer(left.norms, right.norms) < MAX_SCORE,
        left.components @ right.components.T,
        NO_SCORE,
    )
