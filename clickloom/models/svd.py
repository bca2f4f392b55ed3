"""Singular value decomposition (SVD) of sparse and dense matrices, with factor I/O and matrix reconstruction."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from clickloom.concurrency import run_concurrently
from clickloom.functions.hashing import hash_bucket, explode_buckets
from clickloom.models.range_finder import identity_matrix, singular_triplets
from clickloom.models.thin_matrix import (
    PANEL_COLUMNS,
    ThinMatrix,
    SingularTriplets,
    orthogonalise,
)
from clickloom.operators.matrix import format_dense_row, parse_dense_rows
from clickloom.sources.tables import literal_table
from clickloom.sources.text import (
    TAB,
    read_delimited,
    read_plain_lines,
    write_delimited,
    write_lines,
)

# Target number of rows of U and of V per tile when reconstructing the matrix.
TILE_ROWS = 2_048

SIGMA_SCHEMA = "component int, sigma double"


@dataclass(frozen=True)
class FactorFolders:
    """Storage paths of the three SVD factors."""

    u: str
    sigma: str
    v: str


@dataclass(frozen=True)
class Decomposition:
    """SVD factors: one loading vector per matrix row (U) and column (V), and singular values in descending order."""

    u: DataFrame
    sigma: list[float]
    v: DataFrame

    @classmethod
    def of(cls, triplets: SingularTriplets) -> Decomposition:
        return cls(
            triplets.units.rows, triplets.lengths.tolist(), triplets.companion.rows
        )

    def write(self, folders: FactorFolders) -> None:
        """Write the three factors as tab-separated lines, each prefixed with its row, component or column number."""
        spark = self.u.sparkSession
        sigma_df = literal_table(spark, enumerate(self.sigma, 1), SIGMA_SCHEMA)
        run_concurrently(
            spark,
            lambda: write_lines(self.u, format_dense_row(TAB), folders.u),
            lambda: write_delimited(sigma_df.coalesce(1), folders.sigma),
            lambda: write_lines(self.v, format_dense_row(TAB), folders.v),
        )

    @classmethod
    def read(cls, spark: SparkSession, folders: FactorFolders) -> Decomposition:
        sigma = [
            row.sigma
            for row in sorted(
                read_delimited(spark, folders.sigma, SIGMA_SCHEMA).collect()
            )
        ]
        u, v = (
            parse_dense_rows(read_plain_lines(spark, folder), TAB)
            for folder in (folders.u, folders.v)
        )
        return cls(u, sigma, v)

    def loadings(self) -> DataFrame:
        """Return one row per singular vector entry: ``(side, vector_id, component, sigma, loading)``."""
        factors = self.u.withColumn("side", lit("U")).unionByName(
            self.v.withColumn("side", lit("V"))
        )
        entries = factors.select(
            "side", "row_id", posexplode("row_values").alias("position", "loading")
        )
        return entries.select(
            "side",
            col("row_id").alias("vector_id"),
            (col("position") + 1).alias("component"),
            get(lit(self.sigma).cast("array<double>"), "position").alias("sigma"),
            "loading",
        )

    def multiply_back(self, tile_rows: int = TILE_ROWS) -> DataFrame:
        """Reconstruct every cell of ``U @ diag(sigma) @ V.T`` as ``(row_id, col_id, rebuilt)``."""
        sigma = np.array(self.sigma)

        def to_matrix(vectors: pa.Table) -> np.ndarray:
            return (
                pc.list_flatten(vectors["row_values"])
                .to_numpy()
                .reshape(len(vectors), len(sigma))
            )

        def multiply_tile(u_tile: pa.Table, v_tile: pa.Table) -> pa.Table:
            cells = to_matrix(u_tile) * sigma @ to_matrix(v_tile).T
            row_ids, col_ids = np.meshgrid(
                u_tile["row_id"], v_tile["row_id"].cast(pa.int32()), indexing="ij"
            )
            return pa.table(
                {
                    "row_id": row_ids.ravel(),
                    "col_id": col_ids.ravel(),
                    "rebuilt": cells.ravel(),
                }
            )

        row_counts = run_concurrently(self.u.sparkSession, self.u.count, self.v.count)
        num_shards, num_blocks = (
            max(1, math.ceil(count / tile_rows)) for count in row_counts
        )
        u = self.u.withColumn("shard", hash_bucket("row_id", num_shards)).withColumn(
            "block", explode_buckets(num_blocks)
        )
        v = self.v.withColumn("shard", explode_buckets(num_shards)).withColumn(
            "block", hash_bucket("row_id", num_blocks)
        )
        tiles = u.groupBy("shard", "block").cogroup(v.groupBy("shard", "block"))
        return tiles.applyInArrow(
            multiply_tile, "row_id bigint, col_id int, rebuilt double"
        )


def decompose(
    materialized_cells: DataFrame,
    cutoff: float,
    components: int | None = None,
    panel_columns: int = PANEL_COLUMNS,
) -> Decomposition:
    """Compute the SVD of a matrix with one entry per cell, keeping singular values above ``cutoff`` times the largest.

    The cost scales with the rank or, if given, the number of leading ``components``. Empty columns add no cost
    and get zero loadings.
    """
    if components is not None and components < 1:
        raise ValueError("a decomposition needs at least one component")
    return Decomposition.of(
        singular_triplets(materialized_cells, cutoff, components, panel_columns)
    )


def decompose_rows(
    materialized_rows: DataFrame,
    width: int,
    cutoff: float,
    panel_columns: int = PANEL_COLUMNS,
) -> Decomposition:
    """Compute the SVD of a matrix of dense rows of the given width. See ``decompose`` for ``cutoff``."""
    basis = identity_matrix(materialized_rows.sparkSession, width)
    return Decomposition.of(
        orthogonalise(
            ThinMatrix(materialized_rows, width), basis, cutoff, panel_columns
        )
    )
