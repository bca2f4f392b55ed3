"""Compute the largest singular values of a sparse matrix of any shape, using block Lanczos iteration with restarts.

The Gram matrix is quadratic in size and is never formed: the entries are only joined to a thin block of vectors. The
Krylov basis and its images under the Gram matrix are stored in a table with one row per matrix column. Only that
table's triangular factor is collected to the driver; it preserves all inner products among the few hundred vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr

from clickloom.functions.hashing import uniform
from clickloom.operators.joins import join_lookup
from clickloom.operators.matrix import multiply_rows, triangular_factor
from clickloom.operators.sampling import DEFAULT_SEED
from clickloom.sources.tables import write_table
from clickloom.workspace import scratch_folder

# Singular values up to this fraction of the largest are indistinguishable from rounding noise and are dropped.
RANK_TOLERANCE = 1e-6

VECTORS_PER_VALUE = 4
BLOCKS_PER_RESTART = 6
RESIDUAL_TOLERANCE = 5e-4
MAX_PASSES = 300


def leading_singular_values(cells: DataFrame, count: int) -> list[float]:
    """Return the ``count`` largest singular values of a sparse matrix.

    ``cells`` is a materialized table with one ``(row_id, col_id, entry_value)`` row per cell. The basis grows by one
    block per pass until the residuals bound the relative error of every squared singular value.
    """
    if cells.isEmpty():
        return []
    block_size = VECTORS_PER_VALUE * count
    scratch_dir = scratch_folder(cells.sparkSession)
    initial_values = array(
        *(
            uniform(["row_id"], DEFAULT_SEED, f"start {i}") - 0.5
            for i in range(block_size)
        )
    )
    vectors = (
        cells.select(col("col_id").alias("row_id"))
        .distinct()
        .withColumn("row_values", initial_values)
    )
    num_retained, num_new = 0, block_size

    for _ in range(MAX_PASSES):
        # Each row holds the retained vectors, their images, and the new vectors. Append the new vectors' images.
        vectors = write_table(vectors, f"{scratch_dir}/vectors")
        block = vectors.withColumn(
            "row_values", F.slice("row_values", 2 * num_retained + 1, num_new)
        )
        left_block = write_table(
            _multiply_block(cells, "col_id", block, num_new), f"{scratch_dir}/rows"
        )
        images = _multiply_block(cells, "row_id", left_block, num_new).toDF(
            "row_id", "images"
        )
        extended = vectors.join(images, "row_id").select(
            "row_id", concat("row_values", "images").alias("row_values")
        )
        krylov_table = write_table(extended, f"{scratch_dir}/table")

        # Below, each vector is a column of coefficients. Multiplying by ``r_factor`` recovers norms and inner products.
        r_factor = triangular_factor(krylov_table, 2 * (num_retained + num_new))
        old, old_images, new, new_images = np.split(
            np.eye(2 * (num_retained + num_new)),
            [num_retained, 2 * num_retained, 2 * num_retained + num_new],
            1,
        )
        basis = np.hstack([old, new])
        basis_images = np.hstack([old_images, new_images])
        coefficients = _orthonormal_basis_coefficients(r_factor @ basis)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (r_factor @ basis @ coefficients).T
            @ (r_factor @ basis_images @ coefficients)
        )
        eigenvalues = eigenvalues[::-1].clip(min=0)
        coefficients = coefficients @ eigenvectors[:, ::-1]
        basis = basis @ coefficients
        basis_images = basis_images @ coefficients

        residuals = (basis_images - basis * eigenvalues)[:, :block_size]
        residual_norms = np.linalg.norm(r_factor @ residuals, axis=0)
        unconverged = residual_norms > np.maximum(
            RESIDUAL_TOLERANCE * eigenvalues[:block_size],
            0.1 * RANK_TOLERANCE**2 * eigenvalues[0],
        )
        if not unconverged[:count].any():
            return np.sqrt(
                eigenvalues[:count][
                    eigenvalues[:count] > RANK_TOLERANCE**2 * eigenvalues[0]
                ]
            ).tolist()

        directions = residuals[:, unconverged] / residual_norms[unconverged]
        directions = directions @ _orthonormal_basis_coefficients(r_factor @ directions)
        num_retained = (
            len(eigenvalues)
            if len(eigenvalues) < BLOCKS_PER_RESTART * block_size
            else 2 * block_size
        )
        vectors = multiply_rows(
            krylov_table,
            np.hstack(
                [basis[:, :num_retained], basis_images[:, :num_retained], directions]
            ),
        )
        num_new = directions.shape[1]
    raise ArithmeticError(
        f"the singular values did not settle within {MAX_PASSES} passes"
    )


def _multiply_block(
    cells: DataFrame, side: str, block: DataFrame, width: int
) -> DataFrame:
    """Multiply the matrix by a block with one vector per id of ``side``, returning one per id of the other side."""
    joined = join_lookup(cells, block.withColumnRenamed("row_id", side), [side])
    sums = expr(
        f"array({', '.join(f'sum(entry_value * row_values[{i}])' for i in range(width))}) AS row_values"
    )
    return joined.groupBy(
        col("row_id" if side == "col_id" else "col_id").alias("row_id")
    ).agg(sums)


def _orthonormal_basis_coefficients(vectors: np.ndarray) -> np.ndarray:
    """Return the coefficients that transform ``vectors`` into an orthonormal basis of their span."""
    _, singular_values, vt = np.linalg.svd(vectors, full_matrices=False)
    independent = singular_values > 1e-6 * singular_values[0]
    return vt[independent].T / singular_values[independent]
