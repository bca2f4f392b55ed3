"""Batch and streaming jobs for reader activity and article popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc, lit

from clickloom.operators import readership
from clickloom.operators.events import filter_events
from clickloom.operators.tables import find_duplicate_keys, union_all
from clickloom.operators.visits import SITE_ZONE
from clickloom.plans.news.site import read_visits
from clickloom.sources.tables import stream_table
from clickloom.sources.text import export_delimited
from clickloom.streaming.news import track_daily_visits, track_latest_visits
from clickloom.workspace import output_folder

LOOKUP_KEYS = {"reader": "user_id", "article": "news_id"}
VISIT_COLUMNS = (
    "seq",
    "user_id",
    "news_id",
    "visit_epoch",
    "news_title",
    "news_content",
    "post_text",
)


def article_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Export the number of visits, distinct readers and distinct visit days per article."""
    features = readership.article_features(read_visits(spark, source), zone)
    return export_delimited(
        features, f"{output_folder(spark, output, 'article_features')}/article_features"
    )


def reader_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
) -> DataFrame:
    """Export each reader's distinct article count, active days, and the mean, variance and median of daily visits."""
    features = readership.reader_features(read_visits(spark, source), zone)
    return export_delimited(
        features, f"{output_folder(spark, output, 'reader_features')}/reader_features"
    )


def export_visit_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export visit counts per reader and article, which the explicit recommender uses as ratings."""
    counts = readership.visit_counts(read_visits(spark, source))
    return export_delimited(
        counts, f"{output_folder(spark, output, 'export_visit_counts')}/visit_counts"
    )


def lookup_visits(
    spark: SparkSession,
    source: str,
    *,
    reader: int | None = None,
    article: int | None = None,
    columns: tuple[str, ...] = VISIT_COLUMNS,
) -> DataFrame:
    """Return all visits for a reader, an article or both. If neither is given, use those with the most visits."""
    visit_log = read_visits(spark, source)

    def get_most_frequent_id(key: str) -> int:
        top_row = visit_log.groupBy(key).count().orderBy(desc("count"), key).first()
        return top_row[key] if top_row else 0

    lookup_ids = {
        kind: value
        for kind, value in zip(LOOKUP_KEYS, (reader, article))
        if value is not None
    }
    lookup_ids = lookup_ids or {
        kind: get_most_frequent_id(key) for kind, key in LOOKUP_KEYS.items()
    }
    return union_all(
        filter_events(visit_log, **{LOOKUP_KEYS[kind]: value}).select(
            lit(kind).alias("lookup_kind"), *columns
        )
        for kind, value in lookup_ids.items()
    )


def repeat_readers(spark: SparkSession, source: str) -> DataFrame:
    """Find readers who visited the same article more than once."""
    return readership.repeat_readers(read_visits(spark, source))


def duplicate_visit_times(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ``(user_id, visit_epoch)`` keys, which make a reader's visit order ambiguous."""
    article_count = count_distinct("news_id").alias("articles")
    return find_duplicate_keys(
        read_visits(spark, source),
        ["user_id", "visit_epoch"],
        article_count,
        count_as="visits",
    )


def stream_article_daily_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zone: str = SITE_ZONE,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each article's daily visit and reader counts from the visit stream."""
    visit_stream = stream_table(spark, source, "news_visits", files_per_batch)
    folder = output_folder(spark, output, "stream_article_daily_visits")
    return track_daily_visits(visit_stream, f"{folder}/daily_visits", zone, follow)


def stream_latest_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each reader's latest visit and visit count from the visit stream."""
    visit_stream = stream_table(spark, source, "news_visits", files_per_batch)
    folder = output_folder(spark, output, "stream_latest_visits")
    return track_latest_visits(visit_stream, f"{folder}/latest_visits", follow)
