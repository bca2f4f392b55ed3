"""Sparse matrix SVD whose cost scales with the number of singular vectors rather than the number of columns.

The matrix is only ever multiplied by thin blocks of vectors. A random projection sketches its range (Halko, Martinsson
and Tropp, 2011). A rank-deficient sketch spans the whole range, so one more product completes the decomposition.
Otherwise, a full SVD doubles the sketch size, and a truncated SVD extends its basis with the residuals of its leading
vectors (block Lanczos iteration with restarts).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, expr, lit, transform

from clickloom.concurrency import map_concurrently
from clickloom.models.thin_matrix import (
    PANEL_COLUMNS,
    ThinMatrix,
    SingularTriplets,
    orthogonalise,
    orthonormal_basis,
)
from clickloom.operators.joins import join_lookup
from clickloom.operators.matrix import sum_vectors
from clickloom.workspace import materialize_and_clean_up

FIRST_SKETCH = 32

# Sketch directions with a magnitude up to this fraction of the largest are treated as rounding noise.
SKETCH_NOISE = 1e-12

# A new direction is added to a basis only if at least this fraction of it is orthogonal to the basis.
INDEPENDENCE_TOLERANCE = 1e-6

# A pair of singular vectors has converged when its residual is within this fraction of the largest singular value.
RESIDUAL_TOLERANCE = 5e-7

BLOCKS_PER_RESTART = 5

# Each matrix row is partitioned across tasks in chunks of this many columns.
COLUMNS_PER_CHUNK = 1 << 16


def identity_matrix(spark: SparkSession, width: int) -> ThinMatrix:
    one_hot = transform(
        array_repeat(lit(0), width), lambda _, i: (i == col("id")).cast("double")
    )
    row_ids = spark.range(width, numPartitions=1 + width // PANEL_COLUMNS)
    return ThinMatrix(row_ids.select("id", one_hot).toDF("row_id", "row_values"), width)


def singular_triplets(
    cells: DataFrame,
    cutoff: float,
    components: int | None = None,
    panel_columns: int = PANEL_COLUMNS,
) -> SingularTriplets:
    """Compute U, the singular values above ``cutoff`` times the largest, and V from materialized ``cells``.

    If ``components`` is set, only that many leading triplets are returned. V has a row for every column from 0 to
    the maximum ``col_id``.
    """
    spark, (max_col_id,) = cells.sparkSession, cells.agg(F.max("col_id")).first()
    width = 0 if max_col_id is None else max_col_id + 1
    size = max(FIRST_SKETCH, 2 * (components or 0))
    decompose = partial(orthogonalise, cutoff=cutoff, panel_columns=panel_columns)
    orthonormalise = partial(orthonormal_basis, panel_columns=panel_columns)

    while size < width:
        # Orthonormalise twice because the first pass leaves low-magnitude directions slightly non-orthogonal.
        left = orthonormalise(
            orthonormalise(_sketch(cells, size), SKETCH_NOISE), INDEPENDENCE_TOLERANCE
        )
        if left.width < size or components:
            break
        size *= 2
    else:
        return decompose(_sketch(cells, width), identity_matrix(spark, width)).leading(
            components or width
        )

    right = _multiply_block(cells, "row_id", left)
    if left.width < size:
        svd = decompose(right, left).transposed().leading(components or size)
    else:
        initial_basis = orthonormalise(
            orthonormalise(right, SKETCH_NOISE), INDEPENDENCE_TOLERANCE
        )
        svd = _refine(cells, initial_basis, components, decompose, orthonormalise)
    all_col_ids = ThinMatrix(
        spark.range(width).select("id", array().cast("array<double>")), 0
    )
    return SingularTriplets(
        svd.units, svd.lengths, ThinMatrix.side_by_side([all_col_ids, svd.companion])
    )


def _refine(
    cells: DataFrame,
    basis: ThinMatrix,
    count: int,
    decompose: Callable[..., SingularTriplets],
    orthonormalise: Callable[..., ThinMatrix],
) -> SingularTriplets:
    """Extend an orthonormal basis for the right singular vectors until the leading ``count`` have converged."""
    block_size, converged = basis.width, False

    def extend_basis() -> DataFrame:
        nonlocal basis, converged
        svd = decompose(_multiply_block(cells, "col_id", basis), basis)
        num_retained = (
            basis.width
            if basis.width < BLOCKS_PER_RESTART * block_size
            else 2 * block_size
        )
        u, basis = map_concurrently(
            cells.sparkSession,
            ThinMatrix.stored,
            [svd.leading(block_size).units, svd.leading(num_retained).companion],
        )
        residuals = _residuals(
            _multiply_block(cells, "row_id", u), svd.lengths[:block_size], basis
        ).stored()
        residual_norms = residuals.lengths()
        unconverged = np.flatnonzero(
            residual_norms > RESIDUAL_TOLERANCE * svd.lengths[0]
        )
        if converged := not (unconverged < count).any():
            basis = basis.columns(0, count)
        else:
            basis = orthonormalise(
                ThinMatrix.side_by_side(
                    [basis, residuals.picked(unconverged, residual_norms)]
                ),
                INDEPENDENCE_TOLERANCE,
            )
        return basis.rows

    while not converged:
        basis = ThinMatrix(materialize_and_clean_up(extend_basis), basis.width)
    return decompose(_multiply_block(cells, "col_id", basis), basis)


def _residuals(products: ThinMatrix, sigma: np.ndarray, v: ThinMatrix) -> ThinMatrix:
    """Return ``A^T U - V diag(sigma)``, given ``A^T U`` as ``products``."""
    joined = ThinMatrix.side_by_side([products, v.columns(0, products.width)]).rows
    scales = lit(sigma.tolist())
    values = transform(
        scales,
        lambda scale, i: joined.row_values[i]
        - scale * joined.row_values[i + products.width],
    )
    return ThinMatrix(joined.withColumn("row_values", values), products.width)


def _sketch(cells: DataFrame, size: int) -> ThinMatrix:
    """Multiply the matrix by a projection whose first ``size`` rows are the identity and whose other rows are random.

    A matrix with at most ``size`` columns therefore keeps its values.
    """

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        columns, inverse_indices = np.unique(batch["col_id"], return_inverse=True)
        projection = np.where(
            columns[:, None] < size,
            columns[:, None] == np.arange(size),
            _random_projection_rows(columns, size),
        )
        return batch["entry_value"].to_numpy()[:, None] * projection[inverse_indices]

    partitioned = cells.repartition(
        "row_id", expr(f"col_id div {COLUMNS_PER_CHUNK}")
    ).sortWithinPartitions("row_id")
    return ThinMatrix(sum_vectors(partitioned, compute_terms, size), size)


def _random_projection_rows(columns: np.ndarray, size: int) -> np.ndarray:
    """Return a row of pseudorandom values in [-1, 1] per column, deterministic across tasks (SplitMix64 finaliser)."""
    bits = (columns.astype(np.uint64)[:, None] << 32) + np.arange(
        1, size + 1, dtype=np.uint64
    )
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64) / 2.0**63


def _multiply_block(cells: DataFrame, side: str, block: ThinMatrix) -> ThinMatrix:
    """Multiply by a materialized block with one vector per id of ``side``, returning one per id of the other side."""
    width = block.width
    other_side = "row_id" if side == "col_id" else "col_id"

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        vectors = batch["row_values"].flatten().to_numpy().reshape(len(batch), width)
        return batch["entry_value"].to_numpy()[:, None] * vectors

    entries = cells.selectExpr(
        f"bigint({side}) AS id", f"bigint({other_side}) AS row_id", "entry_value"
    )
    return ThinMatrix(
        sum_vectors(
            join_lookup(entries, block.rows.toDF("id", "row_values"), ["id"]),
            compute_terms,
            width,
        ),
        width,
    )
