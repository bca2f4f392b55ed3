"""Input readers and default dates for the shop jobs. Every job accepts arguments to override the dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.inputs import read_input

FIRST_DAY = date(2014, 11, 18)
PROMO_DAY = date(2014, 12, 12)

# Consecutive target days for training, testing (the last day of the log) and forecasting.
TRAIN_DAY = date(2014, 12, 17)
TEST_DAY = date(2014, 12, 18)
FORECAST_DAY = date(2014, 12, 19)

WINDOW_DAYS = 29

# Number of user-item pairs in a model submission, roughly the number purchased on a typical day.
SUBMISSION_SIZE = 461


def read_log(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "behavior_log")


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "item_catalog")
