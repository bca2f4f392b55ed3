"""Shared test helpers for Spark sessions, small test tables, and result comparison against DuckDB."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.session import build_session
from clickloom.sources.tables import SCHEMAS, table_path

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a local session in a time zone with daylight saving to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Test tables are tiny, so the JVM's optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("clickloom tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_parquet(path: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to a source directory and return its path."""
    for table_name, rows in tables.items():
        write_parquet(table_path(source_dir, table_name), table_name, rows)
    return str(source_dir)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def read_data_lines(directory: Path | str) -> list[str]:
    """Return the lines of all part files under a directory, ordered by file path."""
    contents = (
        file.read_bytes().decode() for file in sorted(Path(directory).rglob("part-*"))
    )
    return [line for text in contents for line in text.split("\n")[:-1]]


def get_physical_plan(df: DataFrame) -> str:
    """Return the untruncated physical plan, one operator per line."""
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(df.sparkSession, no_truncation_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by an already collected DataFrame's scan nodes, after index-based data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def capture_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics, such as shuffle bytes, for each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    return [
        status_store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in capture_stage_metrics(spark, action)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first. Floats are rounded in the sort key so floating-point noise cannot reorder rows."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def run_sql(source_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(source_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, source_dir: str, query: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    expected = run_sql(source_dir, query)
    assert result_df.columns == expected.columns
    assert [DUCKDB_TYPES[data_type] for _, data_type in result_df.dtypes] == list(
        map(str, expected.types)
    )
    return assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> int:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
