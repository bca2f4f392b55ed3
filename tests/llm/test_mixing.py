import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clickloom.llm import jobs, mixing
from clickloom.llm.columns import extract_words
from clickloom.llm.mixing import UNKNOWN, Marginal, fit_mixture, sample_mixture
from clickloom.llm.recipe import TARGET_MIX, sample_target_mixture
from clickloom.llm.topics import fit_topics, word_profile
from clickloom.workspace import materialize
from tests.llm.corpus import generate_prose
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

TARGET_MARGINALS = (
    Marginal("source", {"a": 2, "b": 1, "c": 1}),
    Marginal("lang", {"en": 0.6, "de": 0.4, "absent": 0.5}),
    Marginal("topic", {"x": 0.5, UNKNOWN: 0.5}),
)
MARGINAL_VALUES = (["a", "b", "c"], ["en", "de"], ["x", None])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def make_row(doc_id):
        source = rng.choice("aaaabc")
        lang = "en" if rng.random() < (0.8 if source == "a" else 0.4) else "de"
        return (
            doc_id,
            "text",
            source,
            lang,
            rng.choice(["x", "x", None]),
            rng.randint(1, 9),
        )

    return list(map(make_row, range(30_000)))


@pytest.fixture(scope="module")
def docs(spark, table, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mixing") / "docs")
    table(
        rows,
        "doc_id long, text string, source string, lang string, topic string, size long",
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_rates_match_dense_raking_and_sample_meets_targets(docs, rows):
    cells = np.zeros((3, 2, 2))
    for _, _, *categories, size in rows:
        cells[tuple(map(list.index, MARGINAL_VALUES, categories))] += size
    fitted = cells.copy()
    target_shares = ([0.5, 0.25, 0.25], [0.6, 0.4], [0.5, 0.5])
    for _ in range(100):
        for axis in range(3):
            totals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= (
                cells.sum() * np.reshape(target_shares[axis], totals.shape) / totals
            )

    mixture = fit_mixture(
        docs,
        TARGET_MARGINALS,
        budget=1.0,
        max_epochs=9,
        tokens=col("size"),
        tolerance=1e-5,
    )
    sampled_rows = sample_mixture(docs, mixture).collect()
    for *categories, rate in {
        (row.source, row.lang, row.topic, row.rate) for row in sampled_rows
    }:
        assert rate == pytest.approx(
            (fitted / cells)[tuple(map(list.index, MARGINAL_VALUES, categories))],
            rel=1e-4,
        )
    for marginal, values, expected in zip(
        TARGET_MARGINALS, MARGINAL_VALUES, target_shares
    ):
        actual = [
            sum(row.size for row in sampled_rows if row[marginal.column] == value)
            / cells.sum()
            for value in values
        ]
        assert actual == pytest.approx(expected, abs=0.01)
    copy_counts = Counter(row.doc_id for row in sampled_rows)
    assert all(
        abs(copy_counts[row.doc_id] - row.rate) < 1
        and row.epoch < copy_counts[row.doc_id]
        for row in sampled_rows
    )
    assert (
        Counter(
            row.doc_id for row in sample_mixture(docs.repartition(3), mixture).collect()
        )
        == copy_counts
    )


def test_reports_infeasible_targets_and_drops_unlisted_categories(docs):
    mixture = fit_mixture(
        docs, [Marginal("source", {"a": 1, "b": 1})], budget=0.8, tokens=col("size")
    )
    rates = dict(
        sample_mixture(docs, mixture).select("source", "rate").distinct().collect()
    )
    assert rates == pytest.approx({"a": 0.6, "b": 1}, abs=0.01)
    assert (
        mixture.gap == pytest.approx(1 - (1 / 6) / 0.4, abs=0.02)
        and mixture.outcome == "infeasible"
    )


def test_detects_conflicting_targets_despite_zero_token_cells(table):
    cells_df = table(
        [("web", "en", 6_000), ("news", "de", 150), ("web", "fr", 0)],
        "source string, lang string, size int",
    )
    targets = [
        Marginal("source", {"web": 9, "news": 1}),
        Marginal("lang", {"en": 19, "de": 1}),
    ]
    assert (
        fit_mixture(cells_df, targets, tokens=col("size"), max_sweeps=5).outcome
        == "infeasible"
    )


def test_fit_reports_unfinished_at_max_sweeps(docs):
    assert (
        fit_mixture(
            docs, TARGET_MARGINALS, max_epochs=9, tokens=col("size"), max_sweeps=1
        ).outcome
        == "unfinished"
    )


def test_raking_small_table_avoids_task_per_shuffle_partition(
    spark, docs, many_partitions
):
    def get_task_count():
        return spark._jsc.sc().taskScheduler().nextTaskId()

    num_partitions = 50
    initial_task_count = get_task_count()
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        fit_mixture(
            docs, TARGET_MARGINALS, max_epochs=9, tokens=col("size"), max_sweeps=2
        )
    assert get_task_count() - initial_task_count < 2 * num_partitions


def test_distributed_raking_matches_single_task_rates(docs, no_broadcast, monkeypatch):
    def fit_rates():
        mixture = fit_mixture(
            docs, TARGET_MARGINALS, max_epochs=9, tokens=col("size"), max_sweeps=2
        )
        return {tuple(cell): rate for *cell, rate in mixture.rates.collect()}

    single_task_rates = fit_rates()
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", 11)
    assert len(single_task_rates) == 12 and fit_rates() == pytest.approx(
        single_task_rates, rel=1e-12
    )


def test_unlisted_categories_share_one_target(docs):
    mixture = fit_mixture(
        docs, [Marginal("source", {"a": 1}, rest=1)], budget=0.4, tokens=col("size")
    )
    rates = dict(
        sample_mixture(docs, mixture).select("source", "rate").distinct().collect()
    )
    assert rates == pytest.approx({"a": 0.3, "b": 0.6, "c": 0.6}, abs=0.01)


def test_high_cardinality_column_gets_per_category_targets(docs, no_broadcast):
    sites_df = docs.withColumn(
        "site", when(col("doc_id") % 3 > 0, col("doc_id") % 5_000)
    )
    mixture = fit_mixture(
        sites_df,
        [Marginal("site", smoothing=0)],
        budget=2,
        max_epochs=99,
        tokens=col("size"),
    )
    sizes = dict(sites_df.groupBy("site").sum("size").collect())
    rates = dict(
        sample_mixture(sites_df, mixture).select("site", "rate").distinct().collect()
    )
    assert [sizes[site] * rates[site] for site in sizes] == pytest.approx(
        [2 * np.mean(list(sizes.values()))] * 5_001
    )


def test_edge_case_rows_are_sampled(odd, documents):
    marginals = [Marginal("source"), Marginal("lang")]
    sampled_df = sample_mixture(odd, fit_mixture(odd, marginals, budget=1.0))
    assert collect_sorted_rows(
        sampled_df.where("doc_id IN (4, 6, -5)").select("doc_id", "epoch", "row")
    ) == [(doc_id, 0, "mine") for doc_id in (-5, 4, 4, 4, 6)]
    for texts in ([], [None, ""]):
        blank_df = documents(texts)
        assert sample_mixture(
            blank_df, fit_mixture(blank_df, marginals, budget=1.0)
        ).count() == len(texts)


def test_topic_model_recovers_true_topics_across_languages(table):
    rng = random.Random(0)
    rows = [(900, None, "en"), (901, "", None), (902, "so it is", "de")]
    for doc_id in range(300):
        lang, true_topic = ("en", "de", None)[doc_id // 100], doc_id % 4
        lang_words, topic_words = (
            [f"{word}words" for word in generate_prose(seed, 30).split()]
            for seed in (str(lang), true_topic)
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    rng.choices(lang_words, k=300) + rng.choices(topic_words, k=150)
                ).title(),
                lang,
            )
        )
    docs = table(rows, "doc_id long, text string, lang string")
    profiles_df = materialize(
        docs.select(
            "doc_id", "lang", word_profile(extract_words(col("text"))).alias("profile")
        )
    )
    model = fit_topics(profiles_df)
    topics = dict(model.assign(profiles_df).select("doc_id", "topic").collect())
    assert {topics.pop(doc_id) for doc_id in (900, 901, 902)} == {"topic 1"}
    assert (
        len({(topic, doc_id % 4) for doc_id, topic in topics.items()})
        == len(set(topics.values()))
        >= 4
    )
    assert fit_topics(profiles_df.repartition(5)).centres == model.centres


def test_uses_existing_topic_column(docs):
    assert collect_sorted_rows(
        sample_target_mixture(docs).select("topic", "fit").distinct()
    ) == [(None, "met"), ("x", "met")]


def test_job_calibrates_all_three_marginals(spark, sample):
    # At this budget every document is sampled, so every sampling rate appears in the output.
    sampled_pdf = (
        jobs.mix_sources(spark, sample, budget=20, max_epochs=999)
        .where("epoch = 0")
        .toPandas()
    )
    assert len(sampled_pdf) == spark.read.parquet(
        f"{sample}/documents.parquet"
    ).count() and set(sampled_pdf.fit) == {"met"}
    assert sampled_pdf.topic.value_counts(normalize=True).max() < 0.3
    for marginal in TARGET_MIX:
        weights = (
            sampled_pdf.groupby(marginal.column).n_tokens.sum() ** marginal.smoothing
        )
        weighted_tokens = (
            (sampled_pdf.n_tokens * sampled_pdf.rate)
            .groupby(sampled_pdf[marginal.column])
            .sum()
        )
        assert np.allclose(
            weighted_tokens,
            20 * sampled_pdf.n_tokens.sum() * weights / weights.sum(),
            rtol=2e-3,
        )


def test_job_samples_half_the_words_without_python_udfs(spark, sample):
    sampled_df = jobs.mix_sources(spark, sample)
    input_rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    assert not any(
        operator in get_physical_plan(sampled_df)
        for operator in ("Python", "Arrow", "RDD")
    )
    total_words = sum(len(row.text.split()) for row in input_rows)
    assert sampled_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_words / 2, rel=0.15
    )
