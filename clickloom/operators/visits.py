"""Clean the news site's click log, where publish times are often missing or invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, coalesce, col, count, lit, min_by, when

from clickloom.functions.dates import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    to_local_timestamp,
)
from clickloom.functions.parsing import parse_publish_time
from clickloom.operators.joins import join_lookup

SITE_ZONE = "+08:00"


def visit_day(time_zone: str) -> Column:
    """Return the visit date in ``time_zone``."""
    return to_local_timestamp(col("visit_epoch"), time_zone).cast("date")


def clean_visits(
    visits: DataFrame, time_zone: str = SITE_ZONE, repair_any_early: bool = False
) -> DataFrame:
    """Parse, impute or repair each visit's publish time, and compute the article's age at the time of the visit.

    1. ``post_source = 'given'``: the publish text parses as a valid timestamp.
    2. ``'imputed'``: it does not parse, so the article's earliest visit among such rows is used.
    3. ``'repaired'``: a visit precedes publication by at least a day (a second with ``repair_any_early``), so all
       rows for the article use its earliest visit instead.

    Adds ``visit_ts``, ``post_ts``, ``post_epoch``, ``post_source`` and ``age_days`` (days since publication, rounded
    up). Both corrections come from a single aggregation over a few columns, since an imputed time is never later
    than its visit.
    """
    visit_epoch = col("visit_epoch")
    given_epoch = col("_given")
    parsed = visits.withColumn(
        "_given", to_epoch_seconds(parse_publish_time(col("post_text")), time_zone)
    )
    needs_repair = visit_epoch <= given_epoch - (
        1 if repair_any_early else SECONDS_PER_DAY
    )
    corrections = parsed.groupBy("news_id").agg(
        F.min(when(given_epoch.isNull(), visit_epoch)).alias("_imputed"),
        when(bool_or(needs_repair), F.min(visit_epoch)).alias("_repaired"),
    )
    corrections = corrections.filter(coalesce("_repaired", "_imputed").isNotNull())

    post_epoch = coalesce("_repaired", given_epoch, "_imputed")
    source = (
        when(col("_repaired").isNotNull(), "repaired")
        .when(given_epoch.isNull(), "imputed")
        .otherwise("given")
    )
    cleaned = join_lookup(parsed, corrections, ["news_id"], "left").withColumns(
        {
            "visit_ts": to_local_timestamp(visit_epoch, time_zone),
            "post_ts": to_local_timestamp(post_epoch, time_zone),
            "post_epoch": post_epoch,
            "age_days": ceil((visit_epoch - post_epoch) / SECONDS_PER_DAY),
            "post_source": source,
        }
    )
    return cleaned.select(
        *visits.columns, "visit_ts", "post_ts", "post_epoch", "age_days", "post_source"
    )


def with_publish_times(visits: DataFrame, time_zone: str = SITE_ZONE) -> DataFrame:
    """Add ``visit_ts`` and ``post_ts`` using only the parse and impute steps of ``clean_visits``."""
    imputed = oldest_undated_visits(visits).toDF("news_id", "_imputed")
    post_ts = coalesce(
        parse_publish_time(col("post_text")),
        to_local_timestamp(col("_imputed"), time_zone),
    )
    timestamp_cols = to_local_timestamp(col("visit_epoch"), time_zone).alias(
        "visit_ts"
    ), post_ts.alias("post_ts")
    return join_lookup(visits, imputed, ["news_id"], "left").select(
        *visits.columns, *timestamp_cols
    )


def publish_time_corrections(timestamped_visits: DataFrame) -> DataFrame:
    """Return the earliest visit as the repaired ``post_ts`` of articles visited a day or more before publication."""
    needs_repair = (col("post_ts") - col("visit_ts")).cast("long") >= SECONDS_PER_DAY
    return (
        timestamped_visits.groupBy("news_id")
        .agg(when(bool_or(needs_repair), F.min("visit_ts")).alias("post_ts"))
        .dropna()
    )


def oldest_undated_visits(visits: DataFrame) -> DataFrame:
    """Return each article's earliest ``visit_epoch`` among rows with a missing or unparseable publish time."""
    undated = visits.filter(parse_publish_time(col("post_text")).isNull())
    return undated.groupBy("news_id").agg(F.min("visit_epoch").alias("visit_epoch"))


def stale_visits(cleaned_visits: DataFrame, days: int = 1) -> DataFrame:
    """Return visits made strictly more than ``days`` * 24 hours after publication."""
    return cleaned_visits.filter(col("age_days") > days)


def click_decay(cleaned_visits: DataFrame, days: int) -> DataFrame:
    """Count visits by article age from 1 to ``days``, including ages with no visits."""
    all_ages = cleaned_visits.sparkSession.range(1, days + 1, numPartitions=1).select(
        col("id").alias("age_days")
    )
    visits = cleaned_visits.filter(col("age_days").between(1, days)).select(
        "age_days", lit(1).alias("visit")
    )
    combined = visits.unionByName(all_ages, allowMissingColumns=True)
    return combined.groupBy("age_days").agg(count("visit").alias("visits"))


def article_versions(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate visits by article, publish text and ``columns``, keeping the minimum ``seq`` and ``visit_epoch``.

    The publish times from ``clean_visits`` and the rows from ``first_versions`` depend only on these minimums, so
    both are the same for this result as for the full log.
    """
    min_exprs = (F.min(column).alias(column) for column in ("seq", "visit_epoch"))
    return visits.groupBy("news_id", "post_text", *columns).agg(*min_exprs)


def first_versions(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per article with ``columns`` from its first logged visit, including null values."""
    return visits.groupBy("news_id").agg(
        *(min_by(column, "seq").alias(column) for column in columns)
    )
