"""Convert DataFrame rows to Spark ML vectors without leaving the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline_outer,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import index_ids
from clickloom.sources.feature_files import SPARSE_COLUMNS
from clickloom.workspace import materialize


def dense_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a dense vector, treating nulls as 0."""
    values = ", ".join(f"coalesce(double(`{name}`), 0D)" for name in columns)
    return array_to_vector(expr(f"array({values})"))


def sparse_width(examples: DataFrame) -> int:
    """Return the vector size needed to hold every sparse example, at least 1."""
    (max_index,) = examples.agg(F.max(array_max("feature_indices"))).first()
    return (max_index or 0) + 1


def with_trained_features(examples: DataFrame, is_training: Column) -> DataFrame:
    """Build a sparse ``features`` vector from only the indices present in the training set, reindexed from 0.

    Tree models process every vector position, so a single high index must not inflate the vector size. The
    non-feature columns must uniquely identify each example.
    """
    passthrough_columns = examples.drop(*SPARSE_COLUMNS).columns
    entries = examples.select(
        *passthrough_columns, inline_outer(arrays_zip(*SPARSE_COLUMNS))
    )
    training_index = index_ids(
        entries.filter(is_training).dropna(subset="feature_indices"),
        "feature_indices",
        "position",
    )
    entry = when(
        col("position").isNotNull(),
        expr("struct(int(position) AS position, feature_values)"),
    )
    indexed_entries = join_lookup(
        entries, training_index.rows, ["feature_indices"], "left"
    )
    regrouped = indexed_entries.groupBy(passthrough_columns).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    reindexed = regrouped.selectExpr(
        *passthrough_columns,
        "entries.position AS feature_indices",
        "entries.feature_values",
    )
    return with_sparse_vectors(reindexed, max(training_index.count, 1))


def with_sparse_vectors(examples: DataFrame, num_features: int) -> DataFrame:
    """Replace the index and value columns of sparse examples with a sparse ``features`` vector.

    No built-in function creates one, so the examples are written in the Parquet layout of ``VectorUDT`` and read back
    with that type.
    """
    passthrough_df = examples.drop(*SPARSE_COLUMNS)
    vector_struct = expr(
        f"named_struct('type', 0Y, 'size', {num_features}, 'indices', feature_indices, 'values', feature_values)"
    )
    read_schema = StructType(list(passthrough_df.schema)).add("features", VectorUDT())
    return materialize(
        examples.select(*passthrough_df.columns, vector_struct.alias("features")),
        read_schema,
    )
