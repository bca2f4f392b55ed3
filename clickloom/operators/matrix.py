"""Operations on distributed matrices stored as ``(row_id, col_id, entry_value)`` entries or dense row vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    forall,
    get,
    lit,
    map_from_entries,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from clickloom.functions.parsing import DECIMAL_PATTERN, is_finite, is_full_match
from clickloom.sources.text import split_fields

# Target number of R-factor cells per merge, which determines the fan-in of the tree reduction.
CELLS_PER_MERGE = 1 << 22

# Target number of vector elements a task generates per batch for summation.
TERMS_PER_BATCH = 1 << 20

VECTOR_SCHEMA = "row_id bigint, row_values array<double>"


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null ``row_id``, a non-negative ``col_id`` and a finite value."""
    return entries.filter(
        col("row_id").isNotNull() & (col("col_id") >= 0) & is_finite(col("entry_value"))
    )


def sum_cells(entries: DataFrame) -> DataFrame:
    """Sum duplicate entries to produce one entry per cell."""
    return entries.groupBy("row_id", "col_id").agg(
        F.sum("entry_value").alias("entry_value")
    )


def matrix_width(entries: DataFrame) -> int:
    """Return the number of columns: the maximum ``col_id`` plus one, or 0 for an empty matrix."""
    max_col_id = entries.agg(F.max("col_id")).first()[0]
    return 0 if max_col_id is None else max_col_id + 1


def row_vectors(cells: DataFrame, width: int) -> DataFrame:
    """Build a dense ``row_values`` array per row from unique cells. Each row collects at most ``width`` entries."""
    sparse_rows = cells.groupBy("row_id").agg(
        map_from_entries(collect_list(struct("col_id", "entry_value"))).alias("cells")
    )
    zeros = array_repeat(lit(0.0), width)
    values = transform(
        zeros, lambda zero, col_id: coalesce(try_element_at("cells", col_id), zero)
    )
    return sparse_rows.select("row_id", values.alias("row_values"))


def format_dense_row(separator: str) -> Column:
    """Serialize a row's id and values as delimited text. Values round-trip without loss of precision."""
    return concat_ws(separator, "row_id", col("row_values").cast("array<string>"))


def parse_dense_rows(lines: DataFrame, separator: str) -> DataFrame:
    """Parse lines produced by ``format_dense_row`` into row vectors."""
    fields = lines.select(split_fields(col("raw_line"), separator).alias("fields"))
    values = F.slice("fields", 2, size("fields")).cast("array<double>")
    return fields.select(
        get("fields", 0).cast("long").alias("row_id"), values.alias("row_values")
    )


def parse_bare_rows(lines: DataFrame) -> DataFrame:
    """Parse space-separated finite decimals, using ``line_id`` as the row id. Invalid lines get null values."""
    tokens = lines.select(
        "line_id", regexp_extract_all("raw_line", lit("[^ ]+"), 0).alias("tokens")
    )
    values = col("tokens").cast("array<double>")
    is_numeric = (size("tokens") > 0) & forall(
        "tokens", lambda token: is_full_match(token, DECIMAL_PATTERN)
    )
    parsed = when(is_numeric, when(forall(values, is_finite), values))
    return tokens.select(col("line_id").alias("row_id"), parsed.alias("row_values"))


def multiply_rows(df: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    """Multiply every row vector by a local matrix. The caller must ensure it is small enough to broadcast."""
    bc_matrix = df.sparkSession.sparkContext.broadcast(local_matrix)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _vectors_to_batch(
                batch["row_id"],
                _batch_to_vectors(batch, len(bc_matrix.value)) @ bc_matrix.value,
            )

    return df.mapInArrow(multiply, VECTOR_SCHEMA)


def sum_vectors(
    df: DataFrame,
    to_vectors: Callable[[pa.RecordBatch], np.ndarray],
    width: int,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Map each row to a vector of length ``width`` with ``to_vectors``, sum by ``row_id`` and apply ``finalize``.

    Vectors are partially aggregated in batches before the shuffle, leaving one per id if the input is sorted. The
    partial sums are then streamed in id order, so no task has to hold all of an id's vectors in memory.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, TERMS_PER_BATCH // max(width, 1))
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        return (
            _vectors_to_batch(*sums)
            for sums in _running_sums((c["row_id"], to_vectors(c)) for c in chunks)
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["row_id"], _batch_to_vectors(batch, width)) for batch in batches
        )
        return (
            _vectors_to_batch(ids, finalize(sums))
            for ids, sums in _running_sums(chunks)
        )

    partial_sums = df.mapInArrow(pre_aggregate, VECTOR_SCHEMA)
    return (
        partial_sums.repartition("row_id")
        .sortWithinPartitions("row_id")
        .mapInArrow(merge_sums, VECTOR_SCHEMA)
    )


def triangular_factor(
    stored_rows: DataFrame, width: int, merge_cells: int = CELLS_PER_MERGE
) -> np.ndarray:
    """Compute the R factor, at most ``width`` by ``width``, using tall-skinny QR (TSQR; Demmel et al., 2012).

    Each partition computes a local R factor, and the factors are merged by tree reduction. Unlike the Gram matrix,
    R does not square the condition number, so small singular values stay accurate.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, width))
        for batch in batches:
            block = batch["row_values"].flatten().to_numpy().reshape(len(batch), width)
            r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
        yield pa.record_batch(
            {"row_values": pa.array(list(r_factor), pa.list_(pa.float64()))}
        )

    schema = "row_values array<double>"
    r_factors = stored_rows.select("row_values").mapInArrow(compute_r_factor, schema)
    num_partitions = stored_rows.rdd.getNumPartitions()
    fan_in = max(2, merge_cells // width**2)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        r_factors = r_factors.repartition(num_partitions).mapInArrow(
            compute_r_factor, schema
        )
    stacked = (
        r_factors.toArrow()["row_values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, width)
    )
    return np.linalg.qr(stacked, mode="r")


def _running_sums(
    chunks: Iterator[tuple[pa.Array, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum each chunk's vectors by id. The largest id is carried over, as it may continue in the next chunk."""
    carry = None
    for ids, vectors in chunks:
        ids = ids.to_numpy()
        if carry:
            ids = np.concatenate([carry[0], ids])
            vectors = np.vstack([carry[1], vectors])
        order = np.argsort(ids, kind="stable")
        ids, group_starts = np.unique(ids[order], return_index=True)
        sums = np.add.reduceat(vectors[order], group_starts)
        yield ids[:-1], sums[:-1]
        carry = ids[-1:], sums[-1:]
    if carry:
        yield carry


def _batch_to_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["row_values"].flatten().to_numpy().reshape(len(batch), width)


def _vectors_to_batch(
    ids: pa.Array | np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.record_batch(
        {
            "row_id": ids,
            "row_values": pa.ListArray.from_arrays(offsets, vectors.ravel()),
        }
    )
