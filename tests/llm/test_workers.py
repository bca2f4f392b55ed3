import os
import time
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from clickloom.llm import jaccard
from clickloom.llm.workers import frugal, cache_per_worker, shrink_heaps

PROC_STATM_PATH = Path("/proc/self/statm")


def read_rss_bytes(statm_path=PROC_STATM_PATH):
    return int(statm_path.read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")


@pytest.mark.skipif(
    not PROC_STATM_PATH.exists(),
    reason="resident memory is read from the proc file system",
)
def test_frugal_task_releases_fragmented_free_memory():
    def task(batches):
        arrays = [np.ones(8_000) for _ in range(2_000)]
        yield arrays[::50], read_rss_bytes()

    ((retained_arrays, rss_during_task),) = frugal(task)(iter([]))
    assert (
        len(retained_arrays) == 40 and read_rss_bytes() < rss_during_task - 100_000_000
    )


def test_jvm_releases_freed_native_memory_during_pipeline_stage(spark, monkeypatch):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 120_000
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    statm_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/statm"
    )

    def rss_drops_after_free(docs):
        addresses = [allocate(block_size) for _ in range(1_500)]
        for address in addresses:
            fill(address, 1, block_size)
        retained_addresses = addresses[::50]
        target_rss = read_rss_bytes(statm_path) - 100_000_000
        deadline = time.monotonic() + 10
        for address in set(addresses) - set(retained_addresses):
            free(address)
        while (
            not (rss_dropped := read_rss_bytes(statm_path) < target_rss)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        for address in retained_addresses:
            free(address)
        return rss_dropped

    monkeypatch.setattr(jaccard, "drop_near_duplicates", rss_drops_after_free)
    assert corpus_pipeline.drop_near_duplicates(spark, None, "")


def test_shrink_heaps_triggers_garbage_collection(spark):
    def get_gc_count():
        collectors = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        return sum(collector.getCollectionCount() for collector in collectors)

    initial_gc_count = get_gc_count()
    shrink_heaps(spark)
    assert get_gc_count() > initial_gc_count


def test_tasks_on_same_worker_share_cached_value(spark):
    get_cached_value = cache_per_worker(
        spark, lambda prefix: f"{prefix} {uuid.uuid4()}", "made"
    )

    def emit_cached_value(batches):
        return (
            pa.record_batch({"worker": [os.getpid()], "built": [get_cached_value()]})
            for _ in batches
        )

    rows = (
        spark.range(100, numPartitions=100)
        .mapInArrow(emit_cached_value, "worker long, built string")
        .collect()
    )
    assert len(set(rows)) == len({row.worker for row in rows}) < len(rows) == 100
    assert all(row.built.startswith("made ") for row in rows)
