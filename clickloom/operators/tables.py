"""Generic DataFrame validations and transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)


class ValidationError(RuntimeError):
    """Raised when a stored result fails post-write validation."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def profile_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count, distinct count and null count, computed in a single scan."""
    profiles = [
        struct(
            lit(column).alias("key_column"),
            count("*").alias("row_count"),
            count_distinct(column).alias("distinct_keys"),
            count_if(isnull(column)).alias("null_keys"),
        )
        for column in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    count_as: str = "copies",
    min_count: int = 2,
) -> DataFrame:
    """Return keys that occur at least ``min_count`` times, with their row count and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_as), *agg_exprs)
        .filter(col(count_as) >= min_count)
    )


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``ValidationError`` if there are duplicate keys."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate:
        raise ValidationError(
            f"{description} must be unique, but {duplicate.asDict()} is not"
        )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching ``condition``. As in SQL DELETE, rows where the condition is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``condition``. All expressions are evaluated on the original values."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def would_change(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> Column:
    """Return a boolean column that is true where ``update_where`` would change at least one value."""
    unchanged = (
        value.cast(df.schema[name].dataType).eqNullSafe(col(name))
        for name, value in assignments.items()
    )
    return when(condition, ~reduce(and_, unchanged, lit(True))).otherwise(False)


def split_into_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into non-overlapping, equal-width ranges that span the integer column ``sequence_col``."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_seq, max_seq = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return []
    bounds = sorted(
        {
            min_seq + (max_seq - min_seq + 1) * batch // num_batches
            for batch in range(num_batches + 1)
        }
    )
    return [
        df.filter(col(sequence_col).between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]
