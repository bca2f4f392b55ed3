"""Build text corpora, region tags and reader profiles from the article titles and contents in the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, inline, lit, struct

from clickloom.functions.formatting import concat_ordered
from clickloom.operators.dictionary import find_mentioned_codes
from clickloom.operators.joins import join_lookup, join_unskewed
from clickloom.operators.ranking import number_rows
from clickloom.operators.visits import first_versions

TEXT_COLUMNS = {"title": "news_title", "content": "news_content"}
PROFILE_COLUMNS = {"titles": "news_title", "contents": "news_content"}
PROFILE_SEPARATOR = "   "
VISITS_PER_SEGMENT = 10_000


def get_visit_texts(visits: DataFrame, key: str = "user_id") -> DataFrame:
    """Unpivot each visit's title and content into ``(key, text_kind, body)`` rows. Null texts become empty strings."""
    text_structs = [
        struct(lit(kind).alias("text_kind"), coalesce(column, lit("")).alias("body"))
        for kind, column in TEXT_COLUMNS.items()
    ]
    return visits.select(key, inline(array(*text_structs)))


def distinct_texts(visits: DataFrame) -> DataFrame:
    """Return the distinct titles and contents as ``(text_kind, body)``."""
    return get_visit_texts(visits).drop("user_id").distinct()


def distinct_texts_with_first_seq(visits: DataFrame) -> DataFrame:
    """Return the distinct titles and contents, each with its minimum ``seq`` as ``first_seq``."""
    return (
        get_visit_texts(visits, "seq")
        .groupBy("text_kind", "body")
        .agg(F.min("seq").alias("first_seq"))
    )


def article_regions(visits: DataFrame, region_terms: DataFrame) -> DataFrame:
    """Tag each article with the ``region_codes`` in its first logged content, sorted ascending and joined by ``-``."""
    contents = first_versions(visits, ["news_content"]).withColumnRenamed(
        "news_content", "body"
    )
    tagged = find_mentioned_codes(contents, "news_id", region_terms)
    return tagged.select("news_id", array_join("codes", "-").alias("region_codes"))


def profile_segments(
    visits: DataFrame, visits_per_segment: int = VISITS_PER_SEGMENT
) -> DataFrame:
    """Concatenate each reader's titles and contents in log order, in segments of ``visits_per_segment`` visits.

    Segments are numbered from 0 per reader, and the last may be shorter. Row numbers are assigned across tasks using
    only the key columns, so even a single reader's segments are built in parallel.
    """
    visit_key = ["user_id", "seq"]
    numbered = number_rows(
        visits.select(visit_key).distinct(), visit_key, "number"
    ).rows
    with_user_offset = join_lookup(
        numbered,
        numbered.groupBy("user_id").agg(F.min("number").alias("first")),
        ["user_id"],
    )
    segments = with_user_offset.selectExpr(
        *visit_key, f"(number - first) div {visits_per_segment} AS segment"
    )
    texts = join_unskewed(
        visits, segments.filter("segment > 0"), visit_key, "left"
    ).fillna(0, ["segment"])
    texts = texts.withColumns(
        {name: coalesce(column, lit("")) for name, column in PROFILE_COLUMNS.items()}
    )
    return texts.groupBy("user_id", "segment").agg(
        *(
            concat_ordered("seq", name, PROFILE_SEPARATOR).alias(name)
            for name in PROFILE_COLUMNS
        )
    )


def with_last_segment(materialized_segments: DataFrame) -> DataFrame:
    """Add a ``last`` column with the reader's highest segment number."""
    last_segments = (
        materialized_segments.filter("segment > 0")
        .groupBy("user_id")
        .agg(F.max("segment").alias("last"))
    )
    return join_lookup(
        materialized_segments, last_segments, ["user_id"], "left"
    ).fillna(0, ["last"])


def concat_segments(materialized_segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row per reader.

    Only readers with multiple segments are aggregated. Each concatenated value must fit within the 2 GB limit.
    """
    segments = with_last_segment(materialized_segments)
    concatenated = (
        segments.filter("last > 0")
        .groupBy("user_id")
        .agg(
            *(
                concat_ordered("segment", name, PROFILE_SEPARATOR).alias(name)
                for name in PROFILE_COLUMNS
            )
        )
    )
    return (
        segments.filter("last = 0")
        .select(concatenated.columns)
        .unionByName(concatenated)
    )
