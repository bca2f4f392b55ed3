"""Per-user top-k scoring and target item ranking within a single tile of items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Items are scored in slices that double in size up to the maximum, so the first pruning thresholds are cheap to get.
INITIAL_SLICE_SIZE = 64
MAX_SLICE_SIZE = 1_024

# Rounding to single precision can push a score above the product of the norms by up to this factor.
ROUNDING_MARGIN = 1 + 1e-6


def find_seen_indices(
    users: pa.Table, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``users`` row index and ``item_ids`` index of each ``seen`` item, skipping ids not in ``item_ids``."""
    user_indices = np.repeat(
        np.arange(len(users)),
        pc.list_value_length(users["seen"]).fill_null(0).to_numpy(),
    )
    item_indices = (
        pc.index_in(pc.list_flatten(users["seen"]), pa.array(item_ids))
        .fill_null(-1)
        .to_numpy()
    )
    return user_indices[item_indices >= 0], item_indices[item_indices >= 0]


def pop_top_scores(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``count`` scores, masking them in place with ``-inf``.

    Ties go to the lower column index. Rows with too few scores are padded with ``-inf``.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(rows), count), np.int64)
    values = np.empty((len(rows), count), scores.dtype)
    for rank in range(count):
        columns[:, rank] = best_columns = scores.argmax(axis=1)
        values[:, rank] = scores[rows, best_columns]
        scores[rows, best_columns] = -np.inf
    return columns, values


class ItemsByNorm:
    """Exact maximum inner product search with norm-based pruning (Teflioudi et al., 2015).

    An inner product is bounded by the product of the two norms. Items are therefore scanned in descending norm order,
    and a user is pruned once that bound falls below the lowest score in the user's top-k list.
    """

    def __init__(self, item_ids: np.ndarray, factors: np.ndarray):
        norms = np.linalg.norm(factors, axis=1)
        order = np.argsort(-norms, kind="stable")
        self.slices = list(_iter_growing_slices(len(norms)))
        self.ceilings = [
            norms[order[item_slice.start]] * ROUNDING_MARGIN
            for item_slice in self.slices
        ]
        for item_slice in self.slices:
            order[item_slice] = order[item_slice][
                np.argsort(item_ids[order[item_slice]])
            ]
        self.ids = item_ids[order]
        self.factors = factors[order]
        self.scored = 0

    def best(
        self,
        user_factors: np.ndarray,
        seen: tuple[np.ndarray, np.ndarray],
        thresholds: np.ndarray,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each user's top ``count`` unseen items scoring at least the user's threshold.

        ``seen`` holds paired indices into ``user_factors`` and ``self.ids``. Ties go to the smaller id, and unfilled
        positions score ``-inf``.
        """
        ids = np.zeros((len(user_factors), count), np.int64)
        scores = np.full((len(user_factors), count), -np.inf, np.float32)
        norms = np.linalg.norm(user_factors, axis=1)
        active = np.arange(len(user_factors))
        for item_slice, norm_bound in zip(self.slices, self.ceilings):
            thresholds = np.maximum(thresholds, scores[:, -1])
            active = active[
                (norms[active] * norm_bound).astype(np.float32) >= thresholds[active]
            ]
            if not len(active):
                break
            products = self._products(user_factors, active, item_slice, seen)
            has_candidate = products.max(axis=1) >= thresholds[active]
            update_rows, (columns, values) = active[has_candidate], pop_top_scores(
                products[has_candidate], min(count, products.shape[1])
            )
            values[values < thresholds[update_rows, None]] = -np.inf
            all_ids = np.hstack([ids[update_rows], self.ids[item_slice][columns]])
            all_scores = np.hstack([scores[update_rows], values])
            top_indices = np.lexsort((all_ids, -all_scores))[:, :count]
            ids[update_rows], scores[update_rows] = (
                np.take_along_axis(merged, top_indices, 1)
                for merged in (all_ids, all_scores)
            )
        return ids, scores

    def count_ahead(
        self,
        user_factors: np.ndarray,
        seen: tuple[np.ndarray, np.ndarray],
        target_scores: np.ndarray,
        target_ids: np.ndarray,
    ) -> np.ndarray:
        """Count the unseen items ranked ahead of each user's target item.

        Ties go to the smaller id. The target need not be in ``self.ids``.
        """
        num_ahead = np.zeros(len(user_factors), np.int64)
        norms = np.linalg.norm(user_factors, axis=1)
        active = np.arange(len(user_factors))
        for item_slice, norm_bound in zip(self.slices, self.ceilings):
            active = active[
                (norms[active] * norm_bound).astype(np.float32) >= target_scores[active]
            ]
            if not len(active):
                break
            products = self._products(user_factors, active, item_slice, seen)
            ids = self.ids[item_slice]
            target_score = target_scores[active, None]
            target_id = target_ids[active, None]
            num_ahead[active] += (
                ((products > target_score) & (ids != target_id))
                | ((products == target_score) & (ids < target_id))
            ).sum(axis=1)
        return num_ahead

    def _products(
        self,
        user_factors: np.ndarray,
        active: np.ndarray,
        item_slice: slice,
        seen: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Score one slice of items for the active users, masking seen items with ``-inf``."""
        # Rounding to the factors' own precision makes items with equal factors tie exactly.
        products = (user_factors[active] @ self.factors[item_slice].T).astype(
            np.float32
        )
        self.scored += products.size
        user_indices, item_indices = (
            indices[(seen[1] >= item_slice.start) & (seen[1] < item_slice.stop)]
            for indices in seen
        )
        is_active = np.isin(user_indices, active)
        products[
            np.searchsorted(active, user_indices[is_active]),
            item_indices[is_active] - item_slice.start,
        ] = -np.inf
        return products


def _iter_growing_slices(num_items: int) -> Iterator[slice]:
    start, size = 0, INITIAL_SLICE_SIZE
    while start < num_items:
        yield slice(start, min(start + size, num_items))
        start = start + size
        size = min(2 * size, MAX_SLICE_SIZE)
