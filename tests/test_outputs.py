"""Tests for the output files written by the jobs."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit

from clickloom.functions.formatting import format_decimal
from clickloom.plans.learning.examples import read_sparse_examples
from clickloom.plans.news import cleaning, texts
from clickloom.plans.news import training_data as news_training_data
from clickloom.plans.shop import loading, rules, training_data
from clickloom.plans.shop.training_data_sql import PROFILE_FEATURE_SET
from clickloom.sources import feature_files, text
from clickloom.sources.inputs import read_example_lines
from tests.support import read_data_lines, collect_sorted_rows, run_sql, write_file


def replace_chars_with_spaces(value, chars="\t\r\n"):
    return value.translate(dict.fromkeys(map(ord, chars), " "))


def test_cleaning_overwrites_partial_output_and_preserves_unrelated_files(
    spark, awkward, tmp_path
):
    # Simulate partial output left by an interrupted run.
    write_file(tmp_path / "clean_visits" / "part-99999.parquet", "cut off")
    write_file(tmp_path / "notes.txt", "mine")
    cleaned_df = cleaning.clean_visit_log(spark, awkward, str(tmp_path))

    stored_df = spark.read.parquet(str(tmp_path / "clean_visits")).select(
        "seq", "news_title", "news_content"
    )
    expected = run_sql(
        awkward, "SELECT seq, news_title, news_content FROM news_visits ORDER BY seq"
    )
    assert collect_sorted_rows(stored_df) == expected.fetchall()
    ages_df = spark.read.parquet(str(tmp_path / "visit_ages"))
    assert collect_sorted_rows(ages_df) == collect_sorted_rows(
        cleaned_df.select(ages_df.columns)
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_rule_submission_is_single_file_ordered_by_rank(spark, sample, tmp_path):
    predictions = (
        rules.predict_purchases_by_rule(spark, sample, str(tmp_path), count=40)
        .orderBy("place")
        .collect()
    )
    assert len(list((tmp_path / "submission").glob("part-*"))) == 1
    assert read_data_lines(tmp_path / "submission") == [
        f"{row.user_id},{row.item_id}" for row in predictions
    ]
    assert len(predictions) == 40


def test_submission_sorted_across_partitions_is_single_file_with_one_header(
    spark, tmp_path, many_partitions
):
    for num_rows in (9_000, 5_000):
        ranked_df = spark.range(num_rows).selectExpr("id", "-id AS place")
        text.write_submission(ranked_df, str(tmp_path), ["id"], ["place"], ["n"])
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert read_data_lines(tmp_path) == ["n", *map(str, reversed(range(5_000)))]


def test_feature_csv_files_match_profile_features_and_sample_counts(
    spark, sample, tmp_path
):
    rows = training_data.export_feature_csv(
        spark, sample, str(tmp_path), ratio=1
    ).collect()
    expected = {row[:2]: row for row in run_sql(sample, PROFILE_FEATURE_SET).fetchall()}
    fields = [
        [float(field.replace("null", "nan")) for field in row.csv_line.split(",")]
        for row in rows
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert np.allclose(
        fields,
        np.array([expected[row[:2]] for row in rows], float),
        0,
        1e-9,
        equal_nan=True,
    )
    for split in ("train", "test"):
        assert sorted(read_data_lines(tmp_path / split)) == sorted(
            row.csv_line for row in rows if row.split_name == split
        )

    train_lines = {row[:2]: row.csv_line for row in rows if row.split_name == "train"}
    events = run_sql(
        sample,
        "SELECT user_id, item_id, behavior FROM behavior_log WHERE ts::DATE = '2014-12-18'",
    )
    labeled_counts = Counter(
        f"{event[2] == 4:d},{train_lines[event[:2]]}"
        for event in events.fetchall()
        if event[:2] in train_lines
    )
    sample_counts = Counter(
        {f"{label},{row.csv_line}": row[-1 - label] for row in rows for label in (0, 1)}
    )
    assert len(train_lines) / len(rows) == pytest.approx(0.7, abs=0.02)
    assert (
        Counter(read_data_lines(tmp_path / "labeled"))
        == labeled_counts
        > sample_counts
        == Counter(read_data_lines(tmp_path / "sample"))
    )
    num_positives = sum(line.startswith("1") for line in labeled_counts.elements())
    assert sum(row.positive_lines for row in rows) == num_positives
    assert sum(row.negative_lines for row in rows) == pytest.approx(
        num_positives, abs=4 * num_positives**0.5
    )


def test_labeled_pair_lines_are_written_per_target_day(spark, sample, tmp_path):
    rows = training_data.export_labeled_pair_features(
        spark, sample, str(tmp_path)
    ).collect()
    for day in ("2014-12-17", "2014-12-18"):
        assert (
            sorted(read_data_lines(tmp_path / day))
            == sorted(row[-1] for row in rows if str(row.target_day) == day)
            != []
        )


def test_window_partition_is_directly_readable_with_all_log_columns(
    spark, awkward, tmp_path
):
    loading.split_feature_windows(
        spark,
        awkward,
        str(tmp_path),
        first_target_day=date(2014, 12, 16),
        window_days=2,
    )
    expected_sql = """
        SELECT * FROM behavior_log SEMI JOIN item_catalog USING (item_id)
        WHERE ts::DATE IN ('2014-12-15', '2014-12-16') ORDER BY ALL NULLS FIRST
    """
    window_df = spark.read.parquet(
        str(tmp_path / "windows" / "window_name=test_features")
    )
    assert (
        collect_sorted_rows(window_df)
        == run_sql(awkward, expected_sql).fetchall()
        != []
    )


def test_dense_files_are_partitioned_by_label_and_round_trip(spark, sample, tmp_path):
    examples = training_data.export_dense_training_files(
        spark, sample, str(tmp_path)
    ).collect()
    for label in (0, 1):
        expected = sorted(row.dense_line for row in examples if row.label == label)
        assert (
            sorted(read_data_lines(tmp_path / "examples" / f"label={label}"))
            == expected
            != []
        )

    feature_vectors = [
        [float(value) for value in row.dense_line.split(",")[2].split()]
        for row in examples
    ]
    for layout in (feature_files.DENSE_LABELED, feature_files.DENSE_KEYED):
        parsed_df = feature_files.parse_dense(
            read_example_lines(spark, str(tmp_path), layout), layout, 20
        )
        expected = sorted(
            (*(row[name] for name in layout.head_columns), vector)
            for row, vector in zip(examples, feature_vectors)
        )
        assert (
            collect_sorted_rows(parsed_df.select(*layout.head_columns, "features"))
            == expected
        )


def test_keyed_and_labeled_sparse_files_round_trip(spark, sample, tmp_path):
    day = date(2014, 12, 18)
    keyed_df = training_data.export_sparse_features(
        spark, sample, str(tmp_path), target_day=day
    )
    labeled_df = training_data.export_sparse_features(
        spark, sample, str(tmp_path), target_day=day, labeled=True
    )
    assert sorted(read_data_lines(tmp_path / "sparse_keyed")) == sorted(
        row.sparse_line for row in keyed_df.collect()
    )

    purchases = run_sql(
        sample,
        f"SELECT user_id, item_id FROM behavior_log WHERE behavior = 4 AND ts::DATE = '{day}'",
    )
    positive_pairs = set(purchases.fetchall()) & set(
        collect_sorted_rows(keyed_df.select("user_id", "item_id"))
    )
    assert (
        set(
            collect_sorted_rows(
                labeled_df.filter("sparse_line LIKE '1 %'").drop("sparse_line")
            )
        )
        == positive_pairs
        != set()
    )

    parsed_df = read_sparse_examples(spark, str(tmp_path))
    line_counts_df = parsed_df.groupBy("accepted", "width").agg(
        count_distinct("line_id")
    )
    assert collect_sorted_rows(line_counts_df) == [(True, 10, 2 * keyed_df.count())]


def test_null_feature_does_not_shift_later_indices(table):
    df = table([(0, None, 2.0)], "a int, b int, c double")
    line_cols = feature_files.sparse_line(
        df, lit(1), df.columns
    ), feature_files.dense_values(df, df.columns, ",")
    assert collect_sorted_rows(df.select(*line_cols)) == [("1 1:0 3:2", "0,0,2")]


def test_format_decimal_avoids_scientific_notation_and_rounds_half_even(table):
    expected = {
        30.0: "30",
        -0.5: "-0.5",
        2 / 3: "0.666666667",
        1e-8: "0.00000001",
        1e-10: "0",
    }
    expected |= {
        1 / 1_024: "0.000976562",
        3 / 1_024: "0.002929688",
        1e20: "1" + "0" * 20,
    }
    formatted_df = table(zip(expected), "number double").withColumn(
        "text", format_decimal(col("number"))
    )
    assert dict(collect_sorted_rows(formatted_df)) == expected


def test_holdouts_and_positives_are_written_to_separate_directories(
    spark, awkward, tmp_path
):
    holdouts = news_training_data.visit_holdouts(
        spark, awkward, str(tmp_path)
    ).collect()
    for name in ("validation", "train_positive"):
        expected = [
            "\t".join(map(str, (row[0], *row[2:])))
            for row in holdouts
            if row.holdout == name
        ]
        assert sorted(read_data_lines(tmp_path / name)) == sorted(expected) != []
    positives = news_training_data.implicit_positives(
        spark, awkward, str(tmp_path)
    ).collect()
    assert sorted(read_data_lines(tmp_path / "positives")) == sorted(
        "\t".join(map(str, row[1:])) for row in positives
    )


def test_read_negatives_returns_full_article_content(spark, awkward, tmp_path):
    summary_df = news_training_data.unseen_pairs_with_details(
        spark, awkward, str(tmp_path)
    )
    contents = dict(
        run_sql(
            awkward, "SELECT news_id, news_content FROM news_visits ORDER BY seq DESC"
        ).fetchall()
    )
    actual = collect_sorted_rows(
        news_training_data.read_negatives(spark, str(tmp_path))
    )
    assert actual == [
        (*row[:-1], contents[row[1]]) for row in collect_sorted_rows(summary_df)
    ]


@pytest.mark.parametrize("kind", ["title", "content"])
def test_text_exports_have_one_line_per_row(spark, awkward, tmp_path, kind):
    distinct_df = texts.distinct_article_texts(spark, awkward, str(tmp_path)).filter(
        col("text_kind") == kind
    )
    expected = sorted(
        replace_chars_with_spaces(row.body, "\r\n") for row in distinct_df.collect()
    )
    assert sorted(read_data_lines(tmp_path / "texts" / f"text_kind={kind}")) == expected

    vocabulary_df = texts.build_vocabulary(spark, awkward, str(tmp_path)).filter(
        col("text_kind") == kind
    )
    expected = sorted(f"{row.word_id}\t{row.word}" for row in vocabulary_df.collect())
    assert (
        sorted(read_data_lines(tmp_path / "vocabulary" / f"text_kind={kind}"))
        == expected
        != []
    )

    profiles = texts.reader_text_profiles(
        spark, awkward, str(tmp_path), visits_per_segment=3
    ).collect()
    expected = sorted(
        f"{row.user_id}\t{replace_chars_with_spaces(row[kind + 's'])}"
        for row in profiles
    )
    assert sorted(read_data_lines(tmp_path / f"{kind}s")) == expected
