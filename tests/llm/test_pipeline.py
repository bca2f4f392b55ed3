import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.workspace import exists, materialize
from tests.llm.corpus import (
    brute_force_similar_pairs,
    shingles_of,
    find_connected_components,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def traces(spark, sample, odd, documents):
    """Collect the input and per-stage output rows for three datasets, plus the result of an end-to-end run."""

    def run_stages(docs):
        stage_dfs = [docs]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
        assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
        return [df.collect() for df in stage_dfs]

    inputs = {
        "sample": spark.read.parquet(f"{sample}/documents.parquet"),
        "odd": odd,
        "empty": documents([]),
    }
    with ThreadPoolExecutor() as pool:
        full_run_future = pool.submit(
            lambda: collect_sorted_rows(corpus_pipeline.run(spark, sample))
        )
        return dict(zip(inputs, pool.map(run_stages, inputs.values()))) | {
            "whole": full_run_future.result()
        }


def test_each_stage_transforms_previous_stage_output(spark, sample, traces):
    _, filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in traces["sample"][:-1]
    )
    labels = spark.read.parquet(f"{sample}/labels.parquet").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) > 0.97 * len(
        labels
    )

    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in filtered.items()}
    assert (
        set(deduplicated)
        == set(
            find_connected_components(
                shingle_sets, brute_force_similar_pairs(shingle_sets)
            ).values()
        )
        != set(filtered)
    )

    emails = set(re.findall(r"\S+@\S+", " ".join(deduplicated.values())))
    assert emails and not emails & set(" ".join(redacted.values()).split())
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not re.search("[0-9]|AKIA", text)
    )

    assert mixed.items() <= redacted.items() and 0.4 < len(mixed) / len(redacted) < 0.6

    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    expected = {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in mixed.items()
    }
    assert {row.doc_id: row.token_ids for row in traces["sample"][-1]} == expected


def test_end_to_end_run_matches_stage_by_stage_run(traces):
    assert traces["whole"] == sort_rows(map(tuple, traces["sample"][-1]))


def test_intermediate_table_is_deleted_after_next_is_materialized(
    spark, sample, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([exists(spark, path) for path in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 3)
    assert (
        corpus_pipeline.run(spark, sample).count()
        == spark.read.parquet(f"{sample}/documents.parquet").count()
    )
    assert exists_by_stage[-1] == [True, False, True]
    assert [exists(spark, path) for path in input_files] == [True, False, False]


def test_edge_case_rows_pass_through_with_extra_columns(traces):
    input_rows, filtered, deduplicated, redacted, mixed, tokenized = traces["odd"]
    assert len(input_rows) == len(filtered) == len(deduplicated) + 1
    assert set(input_rows) == set(deduplicated) == set(redacted) >= set(mixed)
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    expected = [
        (
            row.doc_id,
            reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids,
        )
        for row in mixed
    ]
    assert (
        sort_rows((row.doc_id, row.token_ids) for row in tokenized)
        == sort_rows(expected)
        != []
    )


def test_empty_input_produces_empty_output(traces):
    assert traces["empty"] == [[]] * 6
