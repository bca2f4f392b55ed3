import json
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import jobs, piece_encoder
from clickloom.llm.piece_encoder import PieceEncoder, encodes_piecewise
from clickloom.llm.recipe import (
    BYTE_VOCABULARY_FILE,
    VOCABULARY_FILE,
    read_corpus_table,
    get_vocabulary_path,
)
from clickloom.llm.token_files import (
    SequenceLayout,
    TokenSequences,
    read_documents,
    write_token_files,
)
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tests.llm.test_bpe import EDGE_CASE_TEXTS, get_reference_token_ids
from tests.support import collect_sorted_rows, session_settings

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 　,.;:!?'$|<×÷aZ7éя文",
    "\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path(BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PieceEncoder(vocabulary.read_text(), piecewise=True)


def encode_texts(encoder, texts):
    token_ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(token_ids, end_offsets[:-1])]


def read_token_ids(spark, token_dir):
    rows = sorted(
        read_documents(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.id_bytes, "<u4").tolist()) for row in rows]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@example(["0\n\n", "0"])
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_texts(encoder, texts) == [
        get_reference_token_ids(library, text) for text in texts
    ]


def test_all_fragment_triples_match_reference_tokenizer(encoder, library):
    texts = [
        "to" + "".join(fragments) + "z" for fragments in product(FRAGMENTS, repeat=3)
    ]
    assert encode_texts(encoder, texts) == [
        get_reference_token_ids(library, text) for text in texts
    ]


def test_piece_cache_eviction_preserves_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(piece_encoder, "REMEMBERED_BYTES", 3_000)
    for text in (generate_prose(seed, 100) for seed in range(6)):
        assert encode_texts(encoder, [text, *EDGE_CASE_TEXTS]) == [
            get_reference_token_ids(library, text) for text in (text, *EDGE_CASE_TEXTS)
        ]
    assert encoder.pieces.nbytes < 6_000


def test_piecewise_encoding_requires_context_independent_tokenizer(vocabulary):
    spec = json.loads(vocabulary.read_text())
    multiword_token_spec = spec | {
        "added_tokens": [spec["added_tokens"][0] | {"content": "end of text"}]
    }
    tokenizer_configs = (
        vocabulary.read_text(),
        json.dumps(multiword_token_spec),
        get_vocabulary_path(VOCABULARY_FILE).read_text(),
    )
    assert list(map(encodes_piecewise, tokenizer_configs)) == [True, False, False]


@pytest.mark.parametrize("length", [1, 7])
def test_writes_fixed_length_sequences_in_doc_id_order(
    spark, table, vocabulary, library, tmp_path, many_partitions, length
):
    texts = {
        (doc_id * 37) % 101 - 50: generate_prose(doc_id, doc_id % 9)
        for doc_id in range(60)
    }
    docs_df = table(texts.items(), "doc_id long, text string")
    layout = SequenceLayout(length, end_id=2, pad_id=9)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        manifest = write_token_files(
            docs_df, str(tmp_path), vocabulary, layout, tokens_per_file=40
        ).collect()
    expected = [
        (doc_id, [*get_reference_token_ids(library, text), 2])
        for doc_id, text in sorted(texts.items())
    ]
    assert read_token_ids(spark, tmp_path) == expected
    assert len(manifest) > 8

    schema = pa.ipc.open_stream(tmp_path / manifest[0].file).schema
    assert schema.types[:2] == [
        pa.list_(pa.uint16(), length),
        pa.list_(pa.bool_(), length),
    ]
    sequences = list(TokenSequences(str(tmp_path)))
    ids, mask = (
        np.concatenate([array.to_numpy(False) for array in arrays])
        for arrays in zip(*sequences)
    )
    assert ids[mask].tolist() == [
        token_id for _, token_ids in expected for token_id in token_ids
    ]
    assert set(ids[~mask]) <= {9} and (~mask).sum() <= len(manifest) * (length - 1)


def test_sequence_random_access_is_zero_copy(documents, vocabulary, library, tmp_path):
    text = generate_prose(0, 30_000)
    output_dir = str(tmp_path / "with space")
    write_token_files(documents([text]), output_dir, vocabulary, SequenceLayout(512))
    sequences = TokenSequences(output_dir)
    allocated_bytes = pa.total_allocated_bytes()
    ids, mask = sequences[40]
    assert (
        pa.total_allocated_bytes() <= allocated_bytes
        and not ids.buffers()[1].is_mutable
    )
    assert (
        ids.to_numpy(zero_copy_only=True).tolist()
        == get_reference_token_ids(library, text)[40 * 512 : 41 * 512]
    )
    assert mask.true_count == 512
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_edge_case_rows_round_trip(spark, odd, vocabulary, library, tmp_path):
    write_token_files(odd.withColumn("position", odd.lang), str(tmp_path), vocabulary)
    actual = read_token_ids(spark, tmp_path)
    expected = [
        (doc_id, [*get_reference_token_ids(library, text), 2])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in actual] == [
        -5,
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        2**63 - 2,
        None,
        None,
    ]


def test_large_token_ids_round_trip_with_non_piecewise_tokenizer(
    spark, documents, tmp_path
):
    vocabulary_path = get_vocabulary_path(VOCABULARY_FILE)
    write_token_files(
        documents(EDGE_CASE_TEXTS),
        str(tmp_path),
        vocabulary_path,
        SequenceLayout(16, end_id=100_000),
    )
    tokenizer = Tokenizer.from_file(str(vocabulary_path))
    assert read_token_ids(spark, tmp_path) == [
        (doc_id, [*get_reference_token_ids(tokenizer, text), 100_000])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_ignores_files_from_previous_runs_and_failed_attempts(
    spark, documents, vocabulary, tmp_path
):
    (manifest_entry,) = write_token_files(
        documents(["#"]), str(tmp_path), vocabulary
    ).collect()
    (tmp_path / manifest_entry.file).with_stem("lost").write_bytes(b"cut off")
    assert read_token_ids(spark, tmp_path) == [(0, [2, 2])]
    assert write_token_files(documents([]), str(tmp_path), vocabulary).count() == 0
    assert read_token_ids(spark, tmp_path) == list(TokenSequences(str(tmp_path))) == []


def test_export_job_returns_checksums_for_all_documents(spark, sample, library):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text")
    ):
        ids = np.array([*get_reference_token_ids(library, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(jobs.export_token_files(spark, sample)) == expected
