import random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickloom.operators import cells
from clickloom.operators.tables import split_into_batches
from clickloom.plans.news import cleaning, cleaning_sql
from clickloom.plans.storage import upkeep, upkeep_sql
from clickloom.sources.file_set import FileSet
from clickloom.sources.keyed_table import KeyedTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    write_file,
    write_source,
)

SCHEMA = "key int, value string"
DELETE_CONDITION = "value = 'gone'"


@pytest.fixture
def stored(spark, table, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        table([], SCHEMA).schema,
        ["key"],
        changes_per_merge=2,
        rows_per_file=20,
    )


def test_compaction_preserves_inserts_updates_and_deletes(stored, table):
    steps = [
        ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
        ([(1, None), (2, "gone")], [(1, None)]),
        ([(3, "c"), (4, "gone")], [(1, None), (3, "c")]),
        ([(2, "back"), (3, "gone")], [(1, None), (2, "back")]),
    ]
    assert collect_sorted_rows(stored.read()) == []
    for changes, expected in steps:
        stored.upsert(table(changes, SCHEMA), deleted=expr(DELETE_CONDITION))
        assert collect_sorted_rows(stored.read()) == expected
    assert len(stored.files.current()["base"]) == 1

    for changes, expected in (
        ([(1, "gone"), (2, "gone")], []),
        ([(None, "again")], [(None, "again")]),
    ):
        stored.upsert(table(changes, SCHEMA), deleted=expr(DELETE_CONDITION))
        stored.compact()
        assert collect_sorted_rows(stored.read()) == expected


def test_compaction_rewrites_only_key_ranges_with_many_changes(
    stored, table, no_broadcast
):
    expected, base_snapshots = {}, []
    sparse_changes = {-1: "first", 2: "gone", 42: "new", 500: "last"}
    for changes in (
        dict.fromkeys(range(0, 200, 2), "old"),
        sparse_changes,
        dict.fromkeys(range(80, 120), "new") | {90: "gone"},
    ):
        stored.upsert(table(changes.items(), SCHEMA), deleted=expr(DELETE_CONDITION))
        stored.compact()
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert collect_sorted_rows(stored.read()) == sorted(expected.items())
        base_snapshots.append(set(stored.files.current()["base"]))
    assert base_snapshots[0] == base_snapshots[1] and (
        len(base_snapshots[0]),
        len(base_snapshots[0] - base_snapshots[2]),
        len(base_snapshots[2]),
    ) == (5, 1, 6)
    assert stored.files.read(
        stored.files.current()["changes"], stored.schema
    ).count() == len(sparse_changes)

    key_ranges_df = (
        stored.files.read(base_snapshots[2], stored.schema)
        .groupBy("_file")
        .agg(F.min("key"), F.max("key"))
    )
    boundaries = [
        key
        for key_range in collect_sorted_rows(key_ranges_df.drop("_file"))
        for key in key_range
    ]
    assert boundaries == sorted(boundaries)


def test_file_count_is_bounded_and_periodic_over_fifty_batches(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), table([], SCHEMA).schema, ["key"])
    file_counts = []
    for batch_id in range(50):
        keyed_table.upsert(
            table([(key, str(batch_id)) for key in range(10)], SCHEMA).coalesce(1)
        )
        file_counts.append(len(list(tmp_path.glob("data/*/part-*"))))
    period = keyed_table.changes_per_merge + 1
    assert (
        file_counts[20 + period :] == file_counts[20:-period]
        and max(file_counts) < 25
        and keyed_table.files.superseded() == []
    )
    assert collect_sorted_rows(keyed_table.read()) == [(key, "49") for key in range(10)]
    assert (
        len(list(tmp_path.glob("versions/*.json"))) == keyed_table.files.kept_versions
    )


def test_small_change_set_is_merged_on_read_without_shuffling_base(stored, table):
    stored.upsert(table([(key, "old") for key in (None, 1, 2)], SCHEMA))
    stored.compact()
    stored.upsert(
        table([(None, "new"), (2, "gone"), (9, "new")], SCHEMA),
        deleted=expr(DELETE_CONDITION),
    )

    assert "LeftAnti, BuildRight" in get_physical_plan(stored.read())
    assert collect_sorted_rows(stored.read()) == [(None, "new"), (1, "old"), (9, "new")]


def test_writer_expires_own_files_and_only_lists_files_of_other_writers(
    spark, tmp_path
):
    first_writer, second_writer = (
        FileSet(spark, str(tmp_path), kept_versions=1) for _ in range(2)
    )
    for writer in (first_writer, second_writer, second_writer):
        writer.commit(rows=writer.write(spark.range(1, numPartitions=1)))
    assert (len(list(tmp_path.glob("data/*"))), len(second_writer.superseded())) == (
        2,
        1,
    )


def test_uncommitted_write_is_ignored_and_does_not_block_upserts(
    stored, table, tmp_path
):
    stored.upsert(table([(1, "old")], SCHEMA))
    # Simulate partial files left by an interrupted write.
    write_file(tmp_path / "data" / "stopped" / "part-00000.parquet", "cut off")
    write_file(
        tmp_path / "versions" / "000000002.json.stopped.draft", '{"changes": ["stop'
    )
    assert collect_sorted_rows(stored.read()) == [(1, "old")]
    stored.upsert(table([(1, "new")], SCHEMA))
    assert collect_sorted_rows(stored.read()) == [(1, "new")]


@pytest.fixture(scope="module")
def cell_store(spark, tmp_path_factory):
    """Path to a table with 20,000 rows of two cells each, plus one later put that is not yet compacted."""
    root = tmp_path_factory.mktemp("cells")
    puts = [
        (seq, f"{seq // 2:05d}", ("state", "details")[seq % 2], None, "live")
        for seq in range(40_000)
    ]
    random.Random(0).shuffle(puts)
    for name, batch in (
        ("all", puts),
        ("late", [(40_000, "10001", "state", "", "gone")]),
    ):
        upkeep.upsert_cells(
            spark,
            write_source(root / name, cell_puts=batch),
            str(root / "store"),
            batches=1,
        )
    return root / "store"


def test_scans_and_gets_skip_most_stored_rows(spark, table, cell_store):
    scan_df = upkeep.scan_cells(spark, str(cell_store), start="10000", stop="10003")
    assert [key for key, *_ in collect_sorted_rows(scan_df)] == [
        "10000",
        "10000",
        "10002",
        "10002",
    ]
    assert count_scanned_rows(scan_df) < 2_500

    keys_df = table(
        zip(f"{number:05d}" for number in (*range(7, 20), 19_000)), "row_key string"
    )
    fetched_df = cells.fetch_rows(
        upkeep._read_or_create_cells(spark, str(cell_store)), keys_df
    )
    assert (
        len(collect_sorted_rows(fetched_df)) == 28
        and count_scanned_rows(fetched_df) < 2_500
    )


def test_bloom_filter_excludes_missing_key_within_key_range(spark, cell_store):
    (base_file,) = FileSet(spark, f"{cell_store}/cells").current()["base"]
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{cell_store}/cells/data/{base_file}', 'row_key', ?)"
    assert [
        duckdb.execute(probe_sql, [key]).fetchall() for key in ("12345", "12345~")
    ] == [[(False,)], [(True,)]]


def test_gets_read_only_stored_table_and_report_missing_keys(
    spark, table, cell_store, tmp_path
):
    keys_df = table(zip(["10001", "10001 ", None]), "row_key string")
    keys_df.write.parquet(str(tmp_path / "keys"))
    expected = [(None, False, "", "", None), ("10001", True, "details", "", "live")]
    expected += [("10001", True, "state", "", "gone"), ("10001 ", False, "", "", None)]
    result_df = upkeep.get_cell_rows(
        spark, str(cell_store), keys=("10001",), key_table=str(tmp_path / "keys")
    )
    assert collect_sorted_rows(result_df) == expected
    assert (
        collect_sorted_rows(
            cells.get_rows(
                upkeep._read_or_create_cells(spark, str(cell_store)),
                keys_df,
                max_pushed=1,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "job, name, statement",
    [
        (upkeep.upsert_cells, "cell_puts", upkeep_sql.CURRENT_CELLS),
        (
            cleaning.upsert_oldest_visits,
            "news_visits",
            cleaning_sql.OLDEST_UNDATED_VISITS,
        ),
    ],
    ids=["cells", "oldest visits"],
)
def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path, job, name, statement
):
    rows = sorted(generate_edge_case_tables()[name], key=lambda row: row[0])
    older_source = write_source(tmp_path / "a", **{name: rows[:70]})
    newer_source = write_source(tmp_path / "b", **{name: rows[70:]})
    for source in (older_source, newer_source, older_source):
        result_df = job(spark, source, str(tmp_path / "out"), batches=2)
    assert_matches_sql(result_df, awkward, statement)


@pytest.mark.parametrize("values", [[5], [1, 2], [-(2**63), -1, 0, 2**63 - 1]])
def test_batches_cover_every_row_once(table, values):
    batches = split_into_batches(table(zip(values), "seq bigint"), "seq", 3)
    assert [
        seq for batch_df in batches for (seq,) in collect_sorted_rows(batch_df)
    ] == values
