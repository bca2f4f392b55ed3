import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from clickloom.llm import bpe, jobs
from clickloom.llm.pair_index import build_merge_table, merge_words
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "It's  DON'T we'LL\n\n\n tab\t\tend ",
    "a  b  　 c\x85 d\x1c e \n f",
    "ΟΔΟΣ İstanbul ǅ é ́ ﬁ ½ ٣ 12345",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!! hahahahahaha ......",
    "日本語のテキスト 👩‍👩‍👧 \x00\x7f \U0010ffff",
    "",
    " ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    """Load our vocabulary and encoder, and the reference ``tokenizers`` tokenizer, from the same file."""
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    vocabulary = bpe.load_vocabulary(path)
    return vocabulary, bpe.Encoder(vocabulary), Tokenizer.from_file(str(path))


def get_reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_merge_words_matches_naive_greedy_bpe():
    rng, ranks = random.Random(0), {}
    while len(ranks) < 40:
        ranks.setdefault(
            tuple(rng.randrange(2 + len(ranks) // 2) for _ in range(2)), len(ranks)
        )
    words = [rng.choices([0, 1], k=rng.randint(1, 40)) for _ in range(300)]
    merge_table = build_merge_table(
        np.array([(*pair, rank + 2) for pair, rank in ranks.items()])
    )
    symbols, lengths = merge_words(
        np.concatenate(words), np.array(list(map(len, words))), merge_table
    )
    for word in words:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [rank + 2]
    assert [
        part.tolist() for part in np.split(symbols, np.cumsum(lengths)[:-1])
    ] == words


def test_rejects_merge_ranked_before_its_dependency():
    with pytest.raises(ValueError):
        build_merge_table(np.array([(2, 0, 3), (0, 1, 2)]))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from([*EDGE_CASE_TEXTS, *" \n\t'sdaé"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(both, texts):
    _, encoder, reference = both
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        get_reference_token_ids(reference, text) for text in texts
    ]


def test_round_trip_matches_reference_for_edge_case_rows(both, odd, documents):
    vocabulary, _, reference = both
    encoded = bpe.encode_documents(
        odd.unionByName(documents(EDGE_CASE_TEXTS), allowMissingColumns=True),
        vocabulary,
    )
    rows = encoded.select(
        "text", "token_ids", bpe.decode(col("token_ids"), vocabulary).alias("decoded")
    ).collect()
    assert len(rows) == odd.count() + len(EDGE_CASE_TEXTS)
    for text, ids, decoded in rows:
        assert ids == get_reference_token_ids(
            reference, text
        ) and decoded == reference.decode(ids, skip_special_tokens=False)
        assert not vocabulary.decodes_bytes or decoded == (text or "")
    assert bpe.encode_documents(documents([]), vocabulary).collect() == []


def test_decoding_matches_reference_for_unknown_ids_and_truncated_characters(
    both, table
):
    vocabulary, _, reference = both
    ids = [*get_reference_token_ids(reference, "😀")[:1], 999_999, 400]
    decoded = table([(ids,), (None,)], "ids array<int>").select(
        bpe.decode(col("ids"), vocabulary).alias("text")
    )
    assert collect_sorted_rows(decoded) == [
        (None,),
        (reference.decode(ids, skip_special_tokens=False),),
    ]


def test_job_digests_match_reference(spark, sample):
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    ):
        ids = get_reference_token_ids(reference, text)
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert collect_sorted_rows(jobs.tokenize_documents(spark, sample)) == expected
