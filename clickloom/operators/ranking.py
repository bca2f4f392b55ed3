"""Global ranks, dense IDs and running totals that avoid a single-partition sort of the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from clickloom.sizing import shuffle_partitions, stored
from clickloom.workspace import materialize

# Up to this N, the global top N is computed by merging the top N of each partition.
SMALL_TOP_N_THRESHOLD = 10_000

# Approximate number of top-N rows sampled to estimate the cutoff when N is large.
CUTOFF_SAMPLE_SIZE = 1_000

# ``monotonically_increasing_id`` stores the row position in these low bits and the partition ID in the upper bits.
POSITION_BITS = 33

Order = Sequence[Column | str]


@dataclass(frozen=True)
class NumberedTable:
    """A materialized DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    rows: DataFrame, order: Order, name: str, start: int = 0
) -> NumberedTable:
    """Assign consecutive global row numbers according to ``order``.

    Rows are range-partitioned, sorted and materialized. Each row number is the row's position within its partition
    plus the row count of all preceding partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    table = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    table = table.withColumn("_range", shiftright("_id", POSITION_BITS).cast("int"))
    offsets = _range_offsets(table, {name: lit(1)})[name]
    position = col("_id").bitwiseAND((1 << POSITION_BITS) - 1)
    numbered_df = table.withColumn(name, _offset_of_range(offsets) + position + start)
    return NumberedTable(numbered_df.drop("_id", "_range"), offsets[-1])


def index_ids(rows: DataFrame, column: str, name: str) -> NumberedTable:
    """Assign zero-based indices to the distinct values of ``column`` in ascending order."""
    return number_rows(rows.select(column).distinct(), [column], name)


def running_totals(
    rows: DataFrame, order: Order, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add inclusive cumulative sums. ``sum_cols`` maps each output name to an integer input column."""
    table = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets = _range_offsets(table, sum_cols)
    window_spec = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_exprs = {
        name: _offset_of_range(offsets[name]) + F.sum(column).over(window_spec)
        for name, column in sum_cols.items()
    }
    return table.withColumns(sum_exprs).drop("_range")


def top_rows(rows: DataFrame, keys: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows by ascending ``keys``, with a 1-based rank in ``place``.

    Negate a score to rank it in descending order. For a large ``count`` the result is still exact: only rows up to
    a cutoff are sorted, after verifying that the cutoff retains enough rows.
    """
    if count <= SMALL_TOP_N_THRESHOLD:
        return (
            rows.orderBy(*keys)
            .limit(count)
            .withColumn("place", row_number().over(Window.orderBy(*keys)))
        )
    ranked_df = number_rows(
        _prefilter_top_rows(stored(rows), keys, count), keys, "place", start=1
    ).rows
    return ranked_df.filter(col("place") <= count).withColumn(
        "place", col("place").cast("int")
    )


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank in ``place``.

    Avoids sorting a whole group in one task. Spark applies small limits per partition before the shuffle; larger
    limits are first applied to salted subgroups.
    """

    def take_top_n(candidates: DataFrame, *salt: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols, *salt).orderBy(*order))
        return candidates.withColumn("place", rank).filter(col("place") <= count)

    spark = rows.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_n(
            rows, pmod(xxhash64(*rows.columns), lit(shuffle_partitions(spark)))
        )
    return take_top_n(rows)


def _prefilter_top_rows(rows: DataFrame, keys: Order, count: int) -> DataFrame:
    """Return a small superset of the top ``count`` rows, using a sampled cutoff verified by a row count."""
    sort_key = struct(
        *(
            (col(key) if isinstance(key, str) else key).alias(f"key{index}")
            for index, key in enumerate(keys)
        )
    )
    sample = rows.select(sort_key.alias("key")).sample(
        CUTOFF_SAMPLE_SIZE / count, seed=0
    )
    sample_limit = CUTOFF_SAMPLE_SIZE * 5 // 4
    while (
        len(top_samples := sample.orderBy("key").limit(sample_limit).collect())
        == sample_limit
    ):
        cutoff = struct(*map(lit, top_samples[-1].key)).cast(
            sample.schema["key"].dataType
        )
        candidates = rows.filter(sort_key <= cutoff)
        if candidates.count() >= count:
            return candidates
        sample_limit *= 2
    return rows


def _range_offsets(
    table: DataFrame, sum_cols: Mapping[str, Column | str]
) -> dict[str, list[int]]:
    """Return each column's exclusive prefix sums over the range partitions, followed by its grand total.

    Only one row per partition is collected to the driver.
    """
    sums = (
        table.groupBy("_range")
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .collect()
    )
    sums_by_partition = {row["_range"]: row for row in sums}
    ordered_sums = [
        sums_by_partition.get(partition_id)
        for partition_id in range(max(sums_by_partition, default=0) + 1)
    ]
    return {
        name: list(
            accumulate((row[name] if row else 0 for row in ordered_sums), initial=0)
        )
        for name in sum_cols
    }


def _offset_of_range(offsets: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
