"""Click log ingestion, publish time cleaning and article age analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from clickloom.functions.dates import to_local_timestamp
from clickloom.functions.parsing import parse_publish_time
from clickloom.operators import visits
from clickloom.operators.joins import join_lookup
from clickloom.operators.tables import split_into_batches, require_unique
from clickloom.operators.visits import SITE_ZONE
from clickloom.plans.news.site import read_visits
from clickloom.sources.file_set import CopyOnWriteTable
from clickloom.sources.keyed_table import KeyedTable
from clickloom.sources.tables import SCHEMAS, write_table
from clickloom.streaming.ingest import load_deliveries
from clickloom.workspace import materialize, output_folder

TEXT_COLUMNS = ("news_title", "news_content")
DATED_VISITS_SCHEMA = (
    f"{SCHEMAS['news_visits']}, visit_ts timestamp_ntz, post_ts timestamp_ntz"
)


def ingest_visit_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Ingest new visit files into the visit table, quarantining malformed lines.

    Returns every line ingested so far with an ``accepted`` flag. ``output`` can be used as the source for other jobs.
    """
    derived_cols = {
        "seq": col("line_id"),
        "visit_ts": to_local_timestamp(col("visit_epoch"), zone),
        "post_ts": parse_publish_time(col("post_text")),
    }
    lines = load_deliveries(
        spark,
        source,
        output_folder(spark, output, "ingest_visit_files"),
        "news_visits",
        derived_cols,
    )
    return lines.select(
        "line_id",
        "accepted",
        "user_id",
        "news_id",
        "visit_ts",
        "post_ts",
        *TEXT_COLUMNS,
    )


def clean_visit_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
    repair_any_early: bool = False,
) -> DataFrame:
    """Impute missing publish times, repair invalid ones, and write the cleaned visit and visit age tables."""
    folder = output_folder(spark, output, "clean_visit_log")
    columns = [
        "seq",
        "user_id",
        "news_id",
        "visit_ts",
        "post_ts",
        "age_days",
        "post_source",
    ]
    cleaned = visits.clean_visits(read_visits(spark, source), zone, repair_any_early)
    stored = write_table(
        cleaned.select(*columns, *TEXT_COLUMNS), f"{folder}/clean_visits"
    )
    write_table(
        stored.select("seq", "user_id", "news_id", "age_days"), f"{folder}/visit_ages"
    )
    return stored.select(columns)


def repair_stored_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    corrections: str | None = None,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Correct publish times in the stored visit table, rewriting only affected files, and return the changed rows.

    ``corrections`` is the path to a Parquet table of ``news_id`` and ``post_ts``. If omitted, an article visited a day
    or more before publication gets its earliest visit time as its publish time. The visit table is created from the
    log if it does not exist.
    """
    path = f"{output_folder(spark, output, 'repair_stored_visits')}/dated_visits"
    table = CopyOnWriteTable(
        spark, path, StructType.fromDDL(DATED_VISITS_SCHEMA), order=["news_id", "seq"]
    )
    if not table.exists():
        table.create(visits.with_publish_times(read_visits(spark, source), zone))
    updates = (
        spark.read.parquet(corrections)
        if corrections
        else visits.publish_time_corrections(table.read())
    )
    return correct_publish_times(table, updates)


def correct_publish_times(table: CopyOnWriteTable, corrections: DataFrame) -> DataFrame:
    """Update ``post_ts`` for each ``news_id`` in ``corrections`` and return the changed rows, read back from the table.

    Null timestamps are ignored. Conflicting timestamps for the same article raise an error.
    """
    updates = materialize(
        corrections.selectExpr("news_id", "post_ts AS corrected").dropna().distinct()
    )
    require_unique(updates, ["news_id"], "the corrected time of an article")

    def join_corrections(df: DataFrame) -> DataFrame:
        return join_lookup(df, updates, ["news_id"], "left")

    before, after = table.rewrite(
        lambda df: join_corrections(df).filter("corrected != post_ts"),
        lambda df: join_corrections(df).withColumn(
            "post_ts", coalesce("corrected", "post_ts")
        ),
    )
    old_times = before.selectExpr("seq", "user_id", "news_id", "post_ts AS old_post_ts")
    return old_times.join(
        after.selectExpr("seq", "post_ts AS new_post_ts"), "seq"
    ).filter("old_post_ts != new_post_ts")


def upsert_oldest_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batches: int = 3,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Upsert the earliest visit to each article with a missing publish time, in batches.

    The earlier visit takes precedence, so batch order does not matter and an interrupted run is safe to retry.
    """
    visit_log = read_visits(spark, source)
    path = f"{output_folder(spark, output, 'upsert_oldest_visits')}/oldest_visits"
    schema = visits.oldest_undated_visits(visit_log).schema
    table = KeyedTable(spark, path, schema, ["news_id"], precedence=-col("visit_epoch"))
    for batch in split_into_batches(visit_log, "seq", batches):
        table.upsert(visits.oldest_undated_visits(batch))
    table.compact()
    return table.read().withColumn(
        "visit_ts", to_local_timestamp(col("visit_epoch"), zone)
    )


def stale_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 1,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Write the table of visits made more than ``days`` days after the article was published."""
    stale = visits.stale_visits(
        visits.clean_visits(read_visits(spark, source), zone), days
    )
    folder = output_folder(spark, output, "stale_visits")
    return write_table(
        stale.select("seq", "user_id", "news_id"), f"{folder}/stale_visits"
    )


def click_decay_curve(
    spark: SparkSession, source: str, *, days: int = 50, zone: str = SITE_ZONE
) -> DataFrame:
    """Count visits by article age in days to show how quickly clicks decay."""
    return visits.click_decay(
        visits.clean_visits(read_visits(spark, source), zone), days
    )
