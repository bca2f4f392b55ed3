"""Helpers for managing Spark catalog tables and running SQL over temporary views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.text import read_delimited


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored as Parquet under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def create(self) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.name, "location": self.location},
        )

    def recreate_table(self, table: str, schema: str) -> None:
        """Drop and recreate a table's definition. Follow with ``insert(..., replace=True)``."""
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": self._qualified(table)}
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({schema}) USING parquet LOCATION :location",
            {"table": self._qualified(table), "location": f"{self.location}/{table}"},
        )

    def insert(self, table: str, df: DataFrame, replace: bool = False) -> None:
        """Append ``df`` to a table, or overwrite the table if ``replace`` is set. Columns are matched by name."""
        df.select(self.table(table).columns).write.insertInto(
            self._qualified(table), overwrite=replace
        )

    def load_files(self, table: str, schema: str, path: str) -> None:
        """Recreate a table and load it from tab-separated files. Reruns do not create duplicates."""
        self.recreate_table(table, schema)
        self.insert(table, read_delimited(self.spark, path, schema), replace=True)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def describe(self) -> dict[str, list[tuple[str, str]]]:
        """Return the column names and types of each table."""
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        return {
            row.tableName: self.table(row.tableName).dtypes
            for row in tables
            if not row.isTemporary
        }

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{table}"


def query_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them, binding its ``:name`` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, dict(parameters or {}))
