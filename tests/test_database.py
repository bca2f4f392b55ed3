"""Test JDBC reads and writes against an embedded, in-process Derby database."""

import pytest
from py4j.protocol import Py4JJavaError

from clickloom.sources.database import URL_SETTING, Database, default_url
from tests.support import collect_sorted_rows

SCHEMA = "seq bigint, body string"
ROWS = [
    (-(2**62), None),
    (1, ""),
    (2, "NULL"),
    (3, " 𠀀文\n" * 20_000),
    (2**62, "last"),
]


@pytest.fixture
def database(spark):
    return Database(spark, default_url(spark), connections=3)


def test_rows_round_trip_through_table_and_query_reads(database, table):
    database.append(table(ROWS, SCHEMA), "notes", key="seq")
    assert collect_sorted_rows(database.read_table("notes", key="seq")) == ROWS
    query = 'SELECT "seq", "body" FROM notes WHERE "seq" > 0'
    assert (
        collect_sorted_rows(database.read_query(query))
        == collect_sorted_rows(database.read_query(query, key="seq"))
        == ROWS[1:]
    )


def test_rerun_inserts_only_missing_rows(database, table):
    database.append(table(ROWS[:3], SCHEMA), "notes", key="seq")
    database.append(table(ROWS, SCHEMA), "notes", key="seq")
    assert collect_sorted_rows(database.read_table("notes", key="seq")) == ROWS


def test_task_retry_after_commit_does_not_duplicate_rows(database, table, monkeypatch):
    original_insert = Database._insert
    retried_tables = []

    def insert_with_task_retry(self, df, table_name):
        if not retried_tables and not df.isEmpty():
            retried_tables.append(table_name)
            original_insert(self, df.filter("seq < 2"), table_name)
        original_insert(self, df, table_name)

    monkeypatch.setattr(Database, "_insert", insert_with_task_retry)
    database.append(table(ROWS, SCHEMA), "notes", key="seq")
    assert retried_tables
    assert collect_sorted_rows(database.read_table("notes", key="seq")) == ROWS


def test_creates_unique_key_index_despite_other_indexes(database, table):
    with database._connection() as connection:
        columns_ddl = 'id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "seq" BIGINT, UNIQUE ("seq", id)'
        connection.createStatement().execute(f"CREATE TABLE notes ({columns_ddl})")
    database.append(table([(1,)], "seq bigint"), "notes", key="seq")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database._insert(table([(1,)], "seq bigint"), "notes")


def test_session_config_overrides_default_url(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:derby:memory:named")
    assert default_url(session) == "jdbc:derby:memory:named"


@pytest.mark.parametrize(
    "keys, sizes",
    [
        ([*range(299), 2**62], [100, 100, 100]),
        ([*range(50), *[50] * 150, *range(51, 151), None], [201, 50, 50]),
        ([7, 7], [2]),
        ([], [0]),
    ],
    ids=["an outlying key", "a hot key", "one key", "no rows"],
)
def test_reads_are_partitioned_by_key_quantiles(database, table, keys, sizes):
    database._insert(table(zip(keys), "seq bigint").coalesce(1), "numbers")
    result_df = database.read_table("numbers", key="seq")
    assert list(map(len, result_df.rdd.glom().collect())) == sizes
    assert collect_sorted_rows(result_df.filter("seq > 6")) == sorted(
        (key,) for key in keys if key and key > 6
    )
