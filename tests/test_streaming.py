from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.plans.news import readership, readership_sql
from clickloom.plans.shop import loading, loading_sql
from clickloom.streaming import runner, shop
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    write_parquet,
    write_source,
)

STREAMS = [
    (loading.stream_catalog_events, "behavior_log", loading_sql.DAILY_CATALOG_EVENTS),
    (loading.stream_open_carts, "behavior_log", loading_sql.DAILY_OPEN_CARTS),
    (
        readership.stream_article_daily_visits,
        "news_visits",
        readership_sql.ARTICLE_DAILY_VISITS,
    ),
    (readership.stream_latest_visits, "news_visits", readership_sql.LATEST_VISITS),
]


@pytest.mark.parametrize(
    "job, name, statement", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_batch_that_was_stored_but_not_committed_counts_once(
    spark, tmp_path, monkeypatch, job, name, statement
):
    tables = generate_edge_case_tables()
    process_batches = runner.process_batches
    handled = []
    source = write_source(tmp_path / "in", item_catalog=tables["item_catalog"])
    output = str(tmp_path / "out")

    def deliver(part):
        write_parquet(
            f"{source}/{name}.parquet/{part}.parquet", name, tables[name][part::3]
        )

    def stop_once_after_the_second_batch(stream, handle, *arguments):
        def handle_and_stop(rows, batch):
            handle(rows, batch)
            handled.append(batch)
            if handled == [0, 1]:
                raise OSError("stopped")

        process_batches(stream, handle_and_stop, *arguments)

    for module in (runner, shop):
        monkeypatch.setattr(module, "process_batches", stop_once_after_the_second_batch)
    deliver(0)
    deliver(1)
    with pytest.raises(StreamingQueryException):
        job(spark, source, output, files_per_batch=1)
    deliver(2)
    assert_matches_sql(job(spark, source, output, files_per_batch=1), source, statement)
    assert handled == [0, 1, 1, 2]


def test_a_late_buy_takes_a_cart_off_the_list_for_good(spark, tmp_path):
    def after(name, *events):
        rows = [
            (1, 2, behavior, None, None, datetime(2014, 12, day))
            for behavior, day in events
        ]
        write_parquet(
            tmp_path / "behavior_log.parquet" / f"{name}.parquet", "behavior_log", rows
        )
        return collect_sorted_rows(
            loading.stream_open_carts(spark, str(tmp_path), str(tmp_path / "out"))
        )

    assert after("first", (1, 1), (3, 1), (4, 20)) == [(date(2014, 12, 1), 1, 2, 1, 1)]
    assert after("late buy", (4, 1)) == []
    assert after("another cart", (3, 1)) == []
    assert not any(spark.conf.get(setting, None) for setting in runner.STATE_SETTINGS)
