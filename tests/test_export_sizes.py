"""Test that exporting long lines adds little shuffle or write overhead."""

from clickloom.plans.news.training_data import unseen_article_lists
from clickloom.plans.shop.training_data import (
    build_profile_feature_set,
    export_feature_csv,
)
from tests import support


def test_feature_csv_export_has_low_shuffle_overhead(spark, sample, no_broadcast):
    feature_shuffle_bytes, export_shuffle_bytes = (
        support.measure_shuffle_bytes(spark, lambda: job(spark, sample).collect())
        for job in (build_profile_feature_set, export_feature_csv)
    )
    assert export_shuffle_bytes < 1.5 * feature_shuffle_bytes


def test_unseen_article_export_has_low_write_amplification(spark, tmp_path):
    stages = support.capture_stage_metrics(
        spark,
        lambda: unseen_article_lists(
            spark, support.get_sample_data_path("sf0.1"), str(tmp_path)
        ),
    )
    exported_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    assert sum(stage.outputBytes() for stage in stages) < 1.05 * exported_bytes
