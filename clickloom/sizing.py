"""Size estimates for choosing between broadcast and shuffle joins, and for setting partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clickloom.workspace import materialize

# Below this many bytes per core, Spark reads a table into fewer partitions than there are cores.
SMALL_BYTES_PER_CORE = 4 << 20

MAX_BROADCAST_ROWS = 4_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows``, which has few rows per key, is within ``spark.sql.autoBroadcastJoinThreshold``.

    The planner goes by compressed bytes, and a distinct key can take as little as one. So a table whose bytes
    leave room for too many rows is also counted.
    """
    size_bytes = _estimated_bytes(rows)
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_bytes <= threshold and (
        size_bytes <= MAX_BROADCAST_ROWS or rows.count() <= MAX_BROADCAST_ROWS
    )


def measured(rows: DataFrame) -> DataFrame:
    """Return ``rows``, materialized if that is needed to determine whether it can be broadcast.

    The planner knows the size of a materialized table, but greatly overestimates a filtered or aggregated one.
    """
    return rows if fits_broadcast(rows) else stored(rows)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, unless it is already a table scan or a simple projection of one."""
    plan = _get_optimized_plan(rows)
    if plan.nodeName() == "Project":
        columns = (
            plan.projectList().apply(i) for i in range(plan.projectList().size())
        )
        if all(
            (column.child() if column.nodeName() == "Alias" else column)
            .children()
            .isEmpty()
            for column in columns
        ):
            plan = plan.child()
    return rows if plan.children().isEmpty() else materialize(rows)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, work: float, least: int, most: int) -> int:
    """Return the number of tasks for ``work`` units, with no more than ``most`` units per task.

    Uses as many cores as can each get about ``least`` units. Adaptive query execution sizes tasks by input bytes,
    which underestimates stages that explode rows or are CPU-intensive.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, math.ceil(work / least))
    return max(1, usable_cores, math.ceil(work / most))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large ones have enough partitions."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if _estimated_bytes(rows) < num_cores * SMALL_BYTES_PER_CORE
        else rows
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
