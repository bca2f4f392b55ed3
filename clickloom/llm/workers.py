"""Helpers for caching state between tasks and releasing memory on the driver, executors and Python workers.

Spark reuses a Python worker for the lifetime of the application, and its memory counts against the executor's limit.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from threading import Event, Thread

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

Task = Callable[[Iterator], Iterator]
Job = Callable[..., DataFrame]

SECONDS_BETWEEN_TRIMS = 1


def frugal(task: Task) -> Task:
    """Decorate a task to release freed memory to the OS when it finishes.

    Otherwise the Arrow memory pool and the malloc heap each stay at their peak size across tasks. Trimming the heap
    is only supported on glibc.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        _trim_python_heap()

    return wrapper


def frugal_driver(job: Job) -> Job:
    """Decorate a job taking ``(spark, ...)`` to release freed driver memory to the OS before and while it runs.

    The JVM retains the peak native memory allocated by its compilers and threads. After a few hundred query plans,
    this leaves no room for the Java heap to grow for a job with many tasks. Does not affect results.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        def trim_periodically() -> None:
            while _trim_jvm_native_heap(spark) and not stop_event.is_set():
                stop_event.wait(SECONDS_BETWEEN_TRIMS)

        gc.collect()
        _trim_python_heap()
        spark._jvm.java.lang.System.gc()
        stop_event = Event()
        trim_thread = Thread(target=trim_periodically, daemon=True)
        trim_thread.start()
        try:
            return job(spark, *args, **kwargs)
        finally:
            stop_event.set()
            trim_thread.join()

    return wrapper


def shrink_heaps(spark: SparkSession) -> None:
    """Request garbage collection on idle executors to free memory for upcoming work in Python workers.

    Otherwise the JVM retains all the heap it allocated for earlier shuffles. Does not affect results.
    """
    n_executors = len(spark._jsc.sc().statusTracker().getExecutorInfos())
    spark.range(n_executors, numPartitions=n_executors).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that lazily calls ``factory(*args)`` and caches the result across tasks on the same worker.

    The arguments are broadcast, so they must be plain data of bounded size. The result is cached in the worker's copy
    of the broadcast variable, which Spark evicts when the worker moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def _trim_python_heap() -> None:
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _trim_jvm_native_heap(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap. Return False if the command is unsupported, as on older JVMs."""
    java_lang = spark._jvm.java.lang
    # Py4J cannot resolve the method on the implementing class, so look it up on the interface.
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_args = spark.sparkContext._gateway.new_array(
        java_lang.Object, invoke_method.getParameterCount()
    )
    invoke_args[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
    except Py4JJavaError:
        return False
    return True
