"""Distributed dense matrices with any number of rows, and column orthogonalisation.

Uses the one-sided block Jacobi method. Columns are split into panels of bounded width, and each rotation is computed
from the triangular factor of one or two panels, so no local matrix grows with the input. A matrix that fits in one
panel needs a single rotation; otherwise pairs of panels are rotated until all columns are orthogonal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, concat, expr, lit, posexplode

from clickloom.concurrency import map_concurrently
from clickloom.operators.matrix import multiply_rows, triangular_factor
from clickloom.sizing import stored

PANEL_COLUMNS = 1_024

# Norms and inner products below this tolerance, relative to the largest column norm, are rounding noise.
NOISE_TOLERANCE = 1e-14

# Maximum absolute cosine at which two columns are considered orthogonal.
ORTHOGONALITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ThinMatrix:
    """A matrix of ``(row_id, row_values)`` rows with a fixed ``width``. Missing rows are implicitly zero."""

    rows: DataFrame
    width: int

    @staticmethod
    def side_by_side(parts: Sequence[ThinMatrix]) -> ThinMatrix:
        part_dfs = (
            part.rows.toDF("row_id", f"part{i}") for i, part in enumerate(parts)
        )
        joined = reduce(
            lambda left, right: left.join(right.hint("merge"), "row_id", "full"),
            part_dfs,
        )
        arrays = (
            coalesce(f"part{i}", array_repeat(lit(0.0), part.width))
            for i, part in enumerate(parts)
        )
        return ThinMatrix(
            joined.select("row_id", concat(*arrays).alias("row_values")),
            sum(part.width for part in parts),
        )

    def columns(self, start: int, count: int) -> ThinMatrix:
        """Return up to ``count`` columns, beginning at index ``start``."""
        if start == 0 and count >= self.width:
            return self
        values = F.slice("row_values", start + 1, count)
        return ThinMatrix(
            self.rows.withColumn("row_values", values), min(count, self.width - start)
        )

    def picked(self, indices: Sequence[int], divisors: np.ndarray) -> ThinMatrix:
        """Select the columns at ``indices``, dividing source column ``i`` by ``divisors[i]``."""
        values = expr(
            f"array({', '.join(f'row_values[{i}] / {divisors[i]:.17e}' for i in indices)})"
        )
        return ThinMatrix(
            self.rows.withColumn("row_values", values.cast("array<double>")),
            len(indices),
        )

    def times(self, local_matrix: np.ndarray) -> ThinMatrix:
        return ThinMatrix(multiply_rows(self.rows, local_matrix), local_matrix.shape[1])

    def lengths(self) -> np.ndarray:
        squared_norms = (
            self.rows.select(posexplode("row_values"))
            .groupBy("pos")
            .agg(expr("sum(col * col)"))
        )
        return np.sqrt([total for _, total in sorted(squared_norms.collect())])

    def stored(self) -> ThinMatrix:
        return ThinMatrix(stored(self.rows), self.width)


@dataclass(frozen=True)
class SingularTriplets:
    """Orthonormal columns (``units``), their original norms (``lengths``, descending) and the companion's columns."""

    units: ThinMatrix
    lengths: np.ndarray
    companion: ThinMatrix

    def leading(self, count: int) -> SingularTriplets:
        return SingularTriplets(
            self.units.columns(0, count),
            self.lengths[:count],
            self.companion.columns(0, count),
        )

    def transposed(self) -> SingularTriplets:
        return SingularTriplets(self.companion, self.lengths, self.units)


def orthogonalise(
    matrix: ThinMatrix,
    companion: ThinMatrix,
    cutoff: float,
    panel_columns: int = PANEL_COLUMNS,
) -> SingularTriplets:
    """Orthogonalise the columns of ``matrix``, applying the same rotations to a ``companion`` of equal width.

    Columns whose norm is at most ``cutoff`` times the largest are dropped. If the matrix is A times an orthonormal
    companion, the result is the singular value decomposition of A restricted to the companion's span.
    """

    def init_panel(start: int) -> _Panel:
        rows = matrix.columns(start, panel_columns).stored()
        basis = companion.columns(start, panel_columns)
        return _rotate_panels(
            rows, basis, triangular_factor(rows.rows, rows.width), rows.width
        )[0]

    if matrix.width > panel_columns:
        matrix, companion = matrix.stored(), companion.stored()
    panels = map_concurrently(
        matrix.rows.sparkSession, init_panel, range(0, matrix.width, panel_columns)
    )
    panels = _run_jacobi_sweeps(panels, panel_columns)
    norms = np.concatenate([np.empty(0), *(panel.lengths for panel in panels)])
    order = np.argsort(-norms, kind="stable")[
        : np.sum(norms > cutoff * norms.max(initial=0.0))
    ]
    if len(panels) == 1:
        rotation = panels[0].rotation[:, order]
        unit_vectors, companion = panels[0].rows.times(rotation / norms[order]), panels[
            0
        ].basis.times(rotation)
    else:
        rows, basis = _concat_panels(panels) if panels else (matrix, companion)
        unit_vectors, companion = rows.picked(order, norms), basis.picked(
            order, np.ones(len(norms))
        )
    return SingularTriplets(unit_vectors, norms[order], companion)


def orthonormal_basis(
    matrix: ThinMatrix, cutoff: float, panel_columns: int = PANEL_COLUMNS
) -> ThinMatrix:
    """Return a materialized orthonormal basis of the column space.

    The loss of orthogonality is roughly the rounding error divided by ``cutoff``.
    """
    matrix = matrix.stored()
    return orthogonalise(matrix, matrix, cutoff, panel_columns).units.stored()


@dataclass(frozen=True)
class _Panel:
    """A column block whose ``rotation`` has not yet been applied to ``rows`` or ``basis``.

    ``rows`` times ``rotation`` has orthogonal columns with norms ``lengths``.
    """

    rows: ThinMatrix
    basis: ThinMatrix
    rotation: np.ndarray
    lengths: np.ndarray


def _rotate_panels(
    rows: ThinMatrix, basis: ThinMatrix, r_factor: np.ndarray, first_width: int
) -> list[_Panel]:
    """Split the orthogonalised columns into two panels, largest norms first. Numerically zero columns are dropped."""
    _, norms, rotation = np.linalg.svd(r_factor, full_matrices=False)
    panel_indices = np.split(
        np.flatnonzero(norms > NOISE_TOLERANCE * norms.max(initial=0.0)), [first_width]
    )
    return [
        _Panel(rows, basis, rotation[indices].T, norms[indices])
        for indices in panel_indices
    ]


def _concat_panels(panels: Sequence[_Panel]) -> tuple[ThinMatrix, ThinMatrix]:
    rows = ThinMatrix.side_by_side(
        [panel.rows.times(panel.rotation) for panel in panels]
    )
    return rows, ThinMatrix.side_by_side(
        [panel.basis.times(panel.rotation) for panel in panels]
    )


def _run_jacobi_sweeps(panels: list[_Panel], panel_columns: int) -> list[_Panel]:
    """Sweep over all panel pairs until convergence. Pairs with the same index sum are disjoint and run concurrently."""

    def rotate_pair(pair: tuple[int, int]) -> bool:
        first, second = (panels[i] for i in pair)
        if not len(first.lengths) or not len(second.lengths):
            return False
        rows, basis = (matrix.stored() for matrix in _concat_panels([first, second]))
        split = len(first.lengths)
        r_factor = triangular_factor(rows.rows, rows.width)
        max_norms = np.maximum.outer(first.lengths, second.lengths)
        tolerance = (
            ORTHOGONALITY_TOLERANCE * np.outer(first.lengths, second.lengths)
            + 10 * NOISE_TOLERANCE * max_norms.max() * max_norms
        )
        if (np.abs(r_factor[:, :split].T @ r_factor[:, split:]) <= tolerance).all():
            return False
        panels[pair[0]], panels[pair[1]] = _rotate_panels(
            rows, basis, r_factor, panel_columns
        )
        return True

    any_rotated = True
    while any_rotated:
        panels, any_rotated = [panel for panel in panels if len(panel.lengths)], False
        pairs = list(combinations(range(len(panels)), 2))
        for index_sum in sorted(set(map(sum, pairs))):
            disjoint_pairs = [pair for pair in pairs if sum(pair) == index_sum]
            any_rotated |= any(
                map_concurrently(
                    panels[0].rows.rows.sparkSession, rotate_pair, disjoint_pairs
                )
            )
    return panels
