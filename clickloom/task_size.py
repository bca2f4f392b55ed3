"""Keep task sizes bounded as a job's input grows.

Spark partitions scans and shuffles by compressed size. Rows of mostly zero counts expand by 30x or more in a hash
table or a sort, so with the default partition sizes, task memory grows with the log until tasks spill.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clickloom.sizing import shuffle_partitions
from clickloom.sources.inputs import input_bytes
from clickloom.sources.tables import literal_table
from clickloom.workspace import materialize

BYTES_PER_TASK = 8 << 20
BYTE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Allocate shuffle partitions for this multiple of the input size. Adaptive query execution coalesces small ones.
SHUFFLE_GROWTH = 2

Job = Callable[..., DataFrame]


def with_small_tasks(table: str, store: bool = False) -> Callable[[Job], Job]:
    """Decorate a ``(spark, source, ...)`` job so that task count, not task size, scales with the input ``table``.

    The job runs in a separate session, leaving the caller's config unchanged. The result is returned in the caller's
    session, so set ``store`` to materialize it first if it is still expensive to evaluate.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, source: str, *args, **kwargs) -> DataFrame:
            size = input_bytes(spark, source, table)
            if size <= BYTES_PER_TASK:
                return job(spark, source, *args, **kwargs)
            result = job(_create_sized_session(spark, size), source, *args, **kwargs)
            return literal_table(spark, [], result.schema).union(
                materialize(result) if store else result
            )

        return wrapper

    return decorator


def _create_sized_session(spark: SparkSession, size: int) -> SparkSession:
    """Create a session with the caller's config and small partitions for ``size`` bytes, keeping any smaller limits."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    for name in BYTE_SETTINGS:
        configured_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(name)
            )
        )
        session.conf.set(name, min(configured_bytes, BYTES_PER_TASK))
    partitions = math.ceil(SHUFFLE_GROWTH * size / BYTES_PER_TASK)
    session.conf.set(
        "spark.sql.shuffle.partitions", max(shuffle_partitions(spark), partitions)
    )
    return session
