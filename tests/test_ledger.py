from datetime import date

import pytest

from clickloom.streaming.ledger import DailyLedger
from tests.support import collect_sorted_rows

EVENT_COUNTS_SCHEMA = "day date, key bigint, events bigint"
MONDAY = date(2014, 12, 1)
TUESDAY = date(2014, 12, 2)


@pytest.fixture
def post(spark, table, tmp_path):
    """Return a function that posts each batch through a new ledger instance to simulate a restart."""

    def post_batch(batch_id, *rows):
        counts_df = table(rows, EVENT_COUNTS_SCHEMA)
        return DailyLedger(
            spark, str(tmp_path), counts_df.schema, ["day", "key"], "day", 2
        ).post(counts_df, batch_id)

    return post_batch


def test_rows_read_per_date_stay_bounded_as_batches_accumulate(post):
    histories = [
        collect_sorted_rows(post(batch_id, (MONDAY, 7, 1)).history)
        for batch_id in range(7)
    ]
    assert [sum(event_count for *_, event_count in rows) for rows in histories] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert max(map(len, histories)) == 3


def test_batch_reads_only_its_own_dates_with_or_without_snapshot(post):
    post(0, (MONDAY, 7, 1), (TUESDAY, 7, 10))
    assert collect_sorted_rows(post(1, (MONDAY, 7, 2)).history) == [
        (MONDAY, 7, 1),
        (MONDAY, 7, 2),
    ]
    assert post(2) is None
    added_df, history_df = post(3, (MONDAY, 8, 4), (TUESDAY, 7, 20))
    assert collect_sorted_rows(added_df) == [(MONDAY, 8, 4), (TUESDAY, 7, 20)]
    assert collect_sorted_rows(history_df) == [
        (MONDAY, 7, 3),
        (MONDAY, 8, 4),
        (TUESDAY, 7, 10),
        (TUESDAY, 7, 20),
    ]


def test_batch_replay_rewrites_truncated_snapshot(post, tmp_path):
    post(0, (MONDAY, 7, 1))
    post(1, (MONDAY, 7, 2))
    (snapshot_file,) = (tmp_path / "balances").rglob("part-*")
    # Truncate the file to simulate an interrupted write.
    snapshot_file.write_bytes(b"")
    post(1, (MONDAY, 7, 2))
    assert collect_sorted_rows(post(2, (MONDAY, 7, 4)).history) == [
        (MONDAY, 7, 3),
        (MONDAY, 7, 4),
    ]
