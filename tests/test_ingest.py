"""Test incremental file ingestion. All input lines, including the malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.plans.movies.reports import ingest_rating_files, most_rated_movies
from clickloom.plans.news.cleaning import clean_visit_log, ingest_visit_files
from clickloom.plans.news.site import read_visits
from clickloom.plans.news.texts import reader_text_profiles
from clickloom.plans.shop.loading import (
    ingest_behavior_files,
    ingest_catalog_files,
    stream_catalog_events,
)
from clickloom.plans.shop.season import read_catalog, read_log
from clickloom.plans.shop.training_data import purchase_targets
from clickloom.sources.feature_files import SPARSE_LABELED
from clickloom.sources.inputs import read_example_lines
from clickloom.streaming import ingest
from tests.support import collect_sorted_rows, session_settings, write_file

FIRST_BATCH_CSV = "user,item\r\n1,2,4,,7,2014-12-18 10\r\n1,2,4,,7,2014-12-18 10\r\n3,2,1,9q,,2014-12-19 00\r\n"
LATE_BATCH_CSV = "5,2,4,,7,2014-12-18 23\n\n5,2,4,a\rb,7,2014-12-18 23"


def test_late_rows_load_by_event_date_and_reruns_are_idempotent(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_file(source_dir / "behavior" / "a.csv", FIRST_BATCH_CSV)
    ingest_behavior_files(spark, str(source_dir), output_dir)
    write_file(source_dir / "behavior" / "b.csv", LATE_BATCH_CSV)
    ingest_behavior_files(spark, str(source_dir), output_dir)
    lines_df = ingest_behavior_files(spark, str(source_dir), output_dir)

    assert [row[2] for row in collect_sorted_rows(lines_df)] == [
        None,
        1,
        1,
        3,
        5,
        None,
        5,
    ]
    daily_counts_df = read_log(spark, output_dir).groupBy("event_day").count()
    assert collect_sorted_rows(daily_counts_df) == [
        (date(2014, 12, 18), 4),
        (date(2014, 12, 19), 1),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/behavior")
    assert collect_sorted_rows(quarantine_df.select("file_name", "raw_line")) == [
        ("a.csv", "user,item"),
        ("b.csv", ""),
    ]
    receipts_df = spark.read.parquet(f"{output_dir}/receipts/behavior")
    assert collect_sorted_rows(receipts_df.drop("last_line_id", "batch")) == [
        ("a.csv", 3, 1),
        ("b.csv", 2, 1),
    ]


def test_retry_after_partial_failure_does_not_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    original_append_batch = ingest.append_batch

    def fail_on_quarantine_write(df, path, *args):
        if "quarantine" in path:
            raise OSError("stopped")
        original_append_batch(df, path, *args)

    write_file(source_dir / "behavior" / "a.csv", FIRST_BATCH_CSV)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "append_batch", fail_on_quarantine_write)
        ingest_behavior_files(spark, str(source_dir), output_dir)
    assert read_log(spark, output_dir).count() == 3

    write_file(source_dir / "behavior" / "b.csv", LATE_BATCH_CSV)
    assert [
        row[2]
        for row in collect_sorted_rows(
            ingest_behavior_files(spark, str(source_dir), output_dir)
        )
    ] == [None, 1, 1, 3, 5, None, 5]


def test_catalog_reload_overwrites_previous_and_feeds_downstream_jobs(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_file(source_dir / "behavior" / "a.csv", FIRST_BATCH_CSV)
    ingest_behavior_files(spark, str(source_dir), output_dir)
    for catalog_csv in ("8,,1\n", "2,,7\n2,,7\n2\n"):
        write_file(source_dir / "catalog" / "items.csv", catalog_csv)
        ingest_catalog_files(spark, str(source_dir), output_dir)
    assert collect_sorted_rows(read_catalog(spark, output_dir)) == [(2, None, 7)] * 2
    assert collect_sorted_rows(purchase_targets(spark, output_dir)) == [(1, 2)]
    assert [
        row[1:] for row in collect_sorted_rows(stream_catalog_events(spark, output_dir))
    ] == [(4, 2, 1), (1, 1, 1)]


def test_ingested_visits_and_ratings_match_raw_file_results(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_file(
        source_dir / "visits" / "a.txt",
        '1\t2\t1394463205\t"题\t文\t2014年03月09日\nbad\n3\t2\t1394463206\t\t\tNULL\n',
    )
    write_file(source_dir / "ratings" / "a.dat", "1::2::4::100\n3::2::2.5::101\n")
    write_file(source_dir / "movies" / "a.dat", "2::Up: Again (1999)::A|B\n")
    ingest_visit_files(spark, str(source_dir), output_dir)
    ingest_rating_files(spark, str(source_dir), output_dir)

    for data_dir in (str(source_dir), output_dir):
        assert [
            row[-2:] for row in collect_sorted_rows(clean_visit_log(spark, data_dir))
        ] == [(2, "given"), (0, "imputed")]
        assert collect_sorted_rows(most_rated_movies(spark, data_dir)) == [
            (2, "Up: Again (1999)", 2, 1)
        ]


@pytest.mark.parametrize("split_bytes", ["900", "128m"])
def test_lines_are_numbered_by_file_name_and_position_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for day, ids in enumerate([range(3), range(3, 400), range(400, 450)]):
        write_file(
            source_dir / "visits" / f"day{day}.txt",
            "".join(f"1\t{n}\t1\tt{n}\t\tNULL\n" for n in ids),
        )
        write_file(
            source_dir / "sparse_labeled" / f"day{day}.txt",
            "".join(f"{n}\n" for n in ids),
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        ingest_visit_files(spark, str(source_dir), output_dir)
        for data_dir, first_seq in ((str(source_dir), 0), (output_dir, 1)):
            assert collect_sorted_rows(
                read_visits(spark, data_dir).select("seq", "news_id")
            ) == list(enumerate(range(450), first_seq))
        assert reader_text_profiles(spark, str(source_dir)).first().titles.split() == [
            f"t{n}" for n in range(450)
        ]
        examples = collect_sorted_rows(
            read_example_lines(spark, str(source_dir), SPARSE_LABELED).drop("layout")
        )
        assert examples == [(6 * n, str(n)) for n in range(450)]
