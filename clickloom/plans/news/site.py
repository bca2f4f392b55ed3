"""Shared input for the news jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.inputs import read_input


def read_visits(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw click log: one row per visit, denormalized with the article title, content and raw publish time."""
    return read_input(spark, source, "news_visits")
