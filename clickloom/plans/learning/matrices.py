"""Jobs that assemble a sparse matrix, compute its SVD and validate the decomposition."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, mode, size

from clickloom.models.svd import Decomposition, FactorFolders, decompose, decompose_rows
from clickloom.operators import matrix
from clickloom.sources.inputs import read_input
from clickloom.sources.text import (
    export_delimited,
    read_lines,
    read_plain_lines,
    write_lines,
)
from clickloom.workspace import materialize, output_folder

# Cutoffs relative to the largest singular value. Smaller components are dropped as insignificant or as rounding error.
SIGNIFICANCE_THRESHOLD = 1e-6
FULL_RANK_TOLERANCE = 1e-14

logger = logging.getLogger(__name__)


def matrix_row_vectors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assemble the entries into dense rows, write them as space-separated text, and read them back."""
    path = f"{output_folder(spark, output, 'matrix_row_vectors')}/dense_rows"
    entries = _read_entries(spark, source)
    rows = matrix.row_vectors(matrix.sum_cells(entries), matrix.matrix_width(entries))
    write_lines(rows, matrix.format_dense_row(" "), path)
    return matrix.parse_dense_rows(read_plain_lines(spark, path), " ")


def svd_factors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    components: int | None = None,
    u_output: str | None = None,
    sigma_output: str | None = None,
    v_output: str | None = None,
) -> DataFrame:
    """Compute the SVD, write U, the singular values and V, and return every entry of the singular vectors.

    Factors are written to the ``u``, ``sigma`` and ``v`` subdirectories of ``output`` or of a per-factor override.
    """
    folder = output_folder(spark, output, "svd_factors")
    folders = FactorFolders(
        f"{u_output or folder}/u",
        f"{sigma_output or folder}/sigma",
        f"{v_output or folder}/v",
    )
    decompose(
        materialize(matrix.sum_cells(_read_entries(spark, source))),
        SIGNIFICANCE_THRESHOLD,
        components,
    ).write(folders)
    return Decomposition.read(spark, folders).loadings()


def svd_dense_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    width: int | None = None,
) -> DataFrame:
    """Compute the SVD of a matrix stored as text, one space-separated row per line, and write its factors.

    ``source`` is a file or a directory of files. Row ids are 0-based line numbers. Lines without exactly ``width``
    finite numbers (default: the most common row length) are skipped without renumbering the remaining rows.
    """
    folder = output_folder(spark, output, "svd_dense_rows")
    folders = FactorFolders(f"{folder}/u", f"{folder}/sigma", f"{folder}/v")
    rows = materialize(matrix.parse_bare_rows(read_lines(spark, source))).dropna()
    row_length = size("row_values")
    width = width or rows.agg(mode(row_length, deterministic=True)).first()[0] or 0
    decompose_rows(
        rows.filter(row_length == width), width, SIGNIFICANCE_THRESHOLD
    ).write(folders)
    return Decomposition.read(spark, folders).loadings()


def svd_reconstruct(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    components: int | None = None,
) -> DataFrame:
    """Write the SVD factors, reconstruct the matrix from them, and return each cell's original and reconstructed value.

    At full rank this validates the factors. With fewer ``components`` it gives the best low-rank approximation.
    """
    folder = output_folder(spark, output, "svd_reconstruct")
    folders = FactorFolders(f"{folder}/u", f"{folder}/sigma", f"{folder}/v")
    original = materialize(matrix.sum_cells(_read_entries(spark, source)))
    decompose(original, FULL_RANK_TOLERANCE, components).write(folders)

    joined = (
        Decomposition.read(spark, folders)
        .multiply_back()
        .join(original, ["row_id", "col_id"], "left")
    )
    cells = materialize(
        joined.selectExpr(
            "row_id", "col_id", "coalesce(entry_value, 0D) AS original", "rebuilt"
        )
    )
    max_error_df = cells.agg(
        F.max(F.abs(col("original") - col("rebuilt"))).alias("difference")
    )
    (max_error,) = export_delimited(
        max_error_df, f"{folder}/largest_difference"
    ).first()
    logger.info("the rebuilt matrix differs from the original by at most %s", max_error)
    return cells


def _read_entries(spark: SparkSession, source: str) -> DataFrame:
    return matrix.filter_valid_entries(read_input(spark, source, "matrix_entries"))
