"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from clickloom.workspace import materialize, scratch_folder

URL_SETTING = "spark.clickloom.jdbc.url"
APPEND_ATTEMPTS = 3

# Clauses that fetch a single row at an offset, and the dialects that do not support the standard syntax.
STANDARD_OFFSET_CLAUSE = "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY"
LIMIT_OFFSET_CLAUSE = "LIMIT 1 OFFSET {}"
LIMIT_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:sqlite:")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC client with connection properties and a limit on Spark's concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 2_000

    def read_table(self, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, using evenly sized range partitions on the integer column ``key``.

        The first and last ranges are unbounded and the first includes null keys, so no row is missed.
        """
        column = self._quoted(key)
        bounds = self._quantiles(table, column)
        if not bounds:
            return self._load(dbtable=table)
        inner_predicates = (
            f"{column} > {lower} AND {column} <= {upper}"
            for lower, upper in pairwise(bounds)
        )
        predicates = [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} > {bounds[-1]}",
        ]
        properties = {"fetchsize": str(self.rows_per_trip), **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def read_query(self, query: str, key: str | None = None) -> DataFrame:
        """Push ``query`` down to the database. Pass an integer column as ``key`` to read a large result in parallel."""
        return (
            self._load(query=query)
            if key is None
            else self.read_table(f"({query}) query_result", key)
        )

    def append(self, df: DataFrame, table: str, key: str) -> None:
        """Append the rows whose unique ``key`` is not yet in the table, creating the table if needed.

        Each task commits independently, so retrying one that failed just after its commit would insert duplicates.
        A unique index makes that retry fail instead, and the next attempt or rerun inserts only the missing rows.
        """
        self._insert(df.limit(0), table)
        self._ensure_unique_index(table, key)
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            existing_df = self.read_table(table, key).select(key)
            missing_df = (
                df
                if existing_df.isEmpty()
                else df.join(materialize(existing_df), key, "left_anti")
            )
            try:
                self._insert(missing_df, table)
                return
            except Py4JJavaError:
                if attempt == APPEND_ATTEMPTS:
                    raise
                logger.warning(
                    "appending to %s failed; sending the missing rows again",
                    table,
                    exc_info=True,
                )

    def _quantiles(self, table: str, column: str) -> list[int]:
        """Return the upper bound of each partition except the last. The bound queries total one pass in key order.

        Each partition gets an equal share of the remaining rows, so a skewed key does not leave later ones empty.
        """
        bounds = []
        from_clause = f"FROM {table} WHERE {column} IS NOT NULL"
        offset_clause = (
            LIMIT_OFFSET_CLAUSE
            if self.url.startswith(LIMIT_DIALECTS)
            else STANDARD_OFFSET_CLAUSE
        )
        with self._connection() as connection:
            remaining = _query_scalar(connection, f"SELECT COUNT(*) {from_clause}")
            for num_partitions in range(self.connections, 1, -1):
                query = f"SELECT {column} {from_clause} ORDER BY {column} {offset_clause.format(max(0, remaining // num_partitions - 1))}"
                if (bound := _query_scalar(connection, query)) is None:
                    break
                remaining -= _query_scalar(
                    connection, f"SELECT COUNT(*) {from_clause} AND {column} <= {bound}"
                )
                if remaining <= 0:
                    break
                bounds.append(bound)
                from_clause = f"FROM {table} WHERE {column} > {bound}"
        return bounds

    def _load(self, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.rows_per_trip
        )
        return reader.options(**self.properties, **options).load()

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            batchsize=self.rows_per_trip, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _ensure_unique_index(self, table: str, key: str) -> None:
        with self._connection() as connection:
            if not _has_unique_index(connection, table, key):
                index = f"{table.rpartition('.')[2]}_{key}_unique"
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {index} ON {table} ({self._quoted(key)})"
                )

    def _quoted(self, column: str) -> str:
        """Quote a column name. Spark creates columns with quoted identifiers, so statements must quote them too."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def default_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new embedded Derby database in local mode."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database; pass a JDBC URL or set {URL_SETTING}"
        )
    scratch_dir = urlparse(scratch_folder(spark)).path
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{scratch_dir}/derby.log"
    )
    return f"jdbc:derby:{scratch_dir}/database;create=true"


def _query_scalar(connection, query: str) -> int | None:
    """Return the first column of the first result row, or None if the result is empty."""
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        return result_set.getLong(1) if result_set.next() else None


def _has_unique_index(connection, table: str, key: str) -> bool:
    """Return whether the table has a single-column unique index on ``key``."""
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    schema, _, table_name = table.rpartition(".")
    index_info = metadata.getIndexInfo(None, schema or None, table_name, True, True)
    try:
        columns_by_index = defaultdict(list)
        while index_info.next():
            columns_by_index[index_info.getString("INDEX_NAME")].append(
                index_info.getString("COLUMN_NAME")
            )
        return [key] in columns_by_index.values()
    finally:
        index_info.close()
