from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clickloom.operators.tables import ValidationError
from clickloom.plans.news import cleaning
from clickloom.sources.file_set import CopyOnWriteTable, FileSet
from tests.awkward import SECONDS_PER_DAY, MIDNIGHT_EPOCH_SECONDS
from tests.support import collect_sorted_rows, write_source


def test_rewrite_with_shuffle_preserves_file_sort_order_and_row_limit(spark, tmp_path):
    prices_df = spark.range(100).withColumn("price", lit(1))
    cow_table = CopyOnWriteTable(
        spark, str(tmp_path), prices_df.schema, ["id"], rows_per_file=10
    )
    cow_table.create(prices_df)
    cow_table.rewrite(
        lambda df: df.filter("id < 50"),
        lambda df: df.orderBy(F.hash("id")).replace(1, 2, "price"),
    )

    ids_per_file = [
        pq.read_table(tmp_path / "data" / name)["id"].to_pylist()
        for name in cow_table.files.current()["rows"]
    ]
    assert all(ids == sorted(ids) and len(ids) <= 10 for ids in ids_per_file)
    assert collect_sorted_rows(cow_table.read()) == [
        (row_id, 2 if row_id < 50 else 1) for row_id in range(100)
    ]


@pytest.fixture
def site(tmp_path):
    """Write visits where article 1 is read exactly a day before publication and article 2 one second under a day."""
    visits = [
        (1, 7, 1, MIDNIGHT_EPOCH_SECONDS - SECONDS_PER_DAY, "a", "b", "2014年03月09日"),
        (2, 8, 1, MIDNIGHT_EPOCH_SECONDS + 60, "a", "b", None),
        (3, 8, 1, MIDNIGHT_EPOCH_SECONDS, "a", "b", "2014年03月08日"),
        (
            4,
            9,
            2,
            MIDNIGHT_EPOCH_SECONDS - SECONDS_PER_DAY + 1,
            "c",
            "d",
            "2014年03月09日",
        ),
    ]
    return write_source(tmp_path / "in", news_visits=visits), str(tmp_path / "out")


def test_repair_is_atomic_and_idempotent(spark, site, monkeypatch):
    def fail_before_second_commit(file_set, **version):
        if file_set.current():
            raise OSError("stopped")
        original_commit(file_set, **version)

    original_commit = FileSet.commit
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSet, "commit", fail_before_second_commit)
        cleaning.repair_stored_visits(spark, *site)
    assert collect_sorted_rows(cleaning.repair_stored_visits(spark, *site)) == [
        (1, 7, 1, datetime(2014, 3, 9), datetime(2014, 3, 8)),
        (2, 8, 1, datetime(2014, 3, 9, 0, 1), datetime(2014, 3, 8)),
    ]
    assert collect_sorted_rows(cleaning.repair_stored_visits(spark, *site)) == []


def test_applies_supplied_corrections_and_rejects_conflicts(
    spark, table, site, tmp_path
):
    def repair(name, *corrections):
        table(corrections, "news_id bigint, post_ts timestamp_ntz").write.parquet(
            str(tmp_path / name)
        )
        return collect_sorted_rows(
            cleaning.repair_stored_visits(
                spark, *site, corrections=str(tmp_path / name)
            )
        )

    corrected_ts = datetime(2014, 3, 9, 2, 30)
    assert repair(
        "valid", (2, corrected_ts), (2, corrected_ts), (1, None), (5, corrected_ts)
    ) == [(4, 9, 2, datetime(2014, 3, 9), corrected_ts)]
    with pytest.raises(ValidationError):
        repair("contradictory", (1, corrected_ts), (1, datetime(2014, 1, 1)))
