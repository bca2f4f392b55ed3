"""Encoding and decoding with a byte-level BPE vocabulary in the JSON format of the tokenizers library.

A task cuts its texts into pieces at white space, turns each distinct piece into words, and has ``pair_index`` merge
all distinct words together. Normalising, and classing characters beyond Latin, is left to the library, whose Unicode
tables define the result. Decoding is a built-in expression. Nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    make_valid_utf8,
    transform,
    unhex,
)
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from clickloom.llm.arrays import (
    limit_arrow_batch_size,
    to_list_array,
    slices,
    utf8_bytes,
)
from clickloom.llm.columns import array_literal
from clickloom.llm.pair_index import build_merge_table, merge_words
from clickloom.llm.workers import frugal

# The texts of a task are encoded together up to this many bytes. More would share more words, and take more memory.
BYTES_PER_BATCH = 4 << 20

# Only this many pieces are Python strings at a time.
PIECES_PER_BATCH = 8_192

# Every white-space character beyond ASCII has one of these as its last byte but one.
UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)

# Bytes that stand for themselves in a byte-level vocabulary. The others take the code points from 256 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The supported ways to split a text into words: with the white space, as byte-level splitters do, and without it.
GPT2_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CLIP_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters that every version of Unicode and every regular-expression engine classes alike.
LATIN_CHARS = r"\t\n\r -~À-ɏ"

WORD_LIST_TYPE = pa.list_(pa.string())


class Vocabulary(NamedTuple):
    """``tokens`` by id, the ids of ``special`` ones, rows of ``merges``, and how texts become words."""

    tokens: list[str]
    special: dict[str, int]
    merges: np.ndarray
    word_end: str
    normalizer: str
    word_pattern: str
    decodes_bytes: bool


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a tokenizer file. Its truncation, padding and post-processing are not used."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    options += [
        token[name]
        for token in added
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    pattern = _word_pattern(spec["pre_tokenizer"] or {})
    if (
        model["type"] != "BPE"
        or not pattern
        or any(options)
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    special = {token["content"]: token["id"] for token in added}
    ids = model["vocab"] | special
    by_id = {number: token for token, number in ids.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        tokens=[by_id.get(number) for number in range(max(by_id) + 1)],
        special=special,
        merges=np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ),
        word_end=model.get("end_of_word_suffix") or "",
        normalizer=json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
        word_pattern=pattern,
        decodes_bytes=decoder is not None,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the whole ``text``, in place of any column of that name. No special tokens are added.

    A special token that the text spells out is encoded as that token. Null and empty texts get no ids. Every row
    stays, with its other columns, even a repeated one, and an empty table stays empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @frugal
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(*shared.value))
        return (
            encoder.encode(texts[part])
            for texts in batches
            for part in slices(texts, BYTES_PER_BATCH)
        )

    return docs.withColumn("token_ids", arrow_udf(encode, "array<int>")("text"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of ids, special tokens included. Unknown ids are skipped, and null gives null.

    A vocabulary that declares no decoder has its tokens joined by spaces, as in the tokenizers library.
    """
    if not vocabulary.decodes_bytes:
        spellings = array_literal(vocabulary.tokens, "string")
        return array_join(
            transform(token_ids, lambda number: get(spellings, number)), " "
        )

    byte_of = {ord(character): byte for byte, character in enumerate(_byte_alphabet())}

    def in_hex(token: str) -> str:
        return (
            token.encode()
            if token in vocabulary.special
            else token.translate(byte_of).encode("latin-1")
        ).hex()

    contents = array_literal(
        [token and in_hex(token) for token in vocabulary.tokens], "string"
    )
    joined = array_join(transform(token_ids, lambda number: get(contents, number)), "")
    return make_valid_utf8(unhex(joined).cast("string"))


class Encoder:
    """Encodes batches of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.table = build_merge_table(vocabulary.merges)
        normalizer = Tokenizer.from_str(vocabulary.normalizer).normalizer
        self.normalize = str if normalizer is None else normalizer.normalize_str
        self.split_latin = regex.compile(vocabulary.word_pattern).findall
        self.split_any = Split(
            Regex(vocabulary.word_pattern), "removed", invert=True
        ).pre_tokenize_str

        # A special token passes as a word that no splitter makes: its id between a letter and a space.
        self.special_words = {
            token: f"x{number} " for token, number in vocabulary.special.items()
        }
        self.special_ids = pa.array(
            [[number] for number in vocabulary.special.values()], pa.list_(pa.int32())
        )
        longest_first = [
            re.escape(token)
            for token in sorted(vocabulary.special, key=len, reverse=True)
        ]
        self.special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.unusual = "|".join([f"[^{LATIN_CHARS}]", *longest_first])

        ids = {token: number for number, token in enumerate(vocabulary.tokens)}
        self.inner_ids, self.last_ids = (
            np.array([ids[character + end] for character in _byte_alphabet()])
            for end in ("", vocabulary.word_end)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _expand_to_ids(_split_at_whitespace(texts), self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        parts = (
            pieces.slice(start, PIECES_PER_BATCH)
            for start in range(0, max(len(pieces), 1), PIECES_PER_BATCH)
        )
        return _expand_to_ids(
            pa.concat_arrays(list(map(self._words, parts))), self._merge
        )

    def _words(self, pieces: pa.Array) -> pa.Array:
        """Latin pieces are normalised in one call and split here, which is several times faster than one by one."""
        is_unusual = pc.match_substring_regex(pieces, self.unusual)
        latin, unusual = (
            pieces.filter(chosen).to_numpy(False)
            for chosen in (pc.invert(is_unusual), is_unusual)
        )
        sources = map(
            self.split_latin, self.normalize("\0".join(latin)).split("\0")
        ), map(self._any_words, unusual)
        words = (next(sources[kind]) for kind in is_unusual.to_numpy(False).tolist())
        return pa.array(words, WORD_LIST_TYPE, size=len(pieces))

    def _any_words(self, piece: str) -> list[str]:
        words = []
        for place, part in enumerate(self.special.split(piece)):
            if place % 2:
                words.append(self.special_words[part])
            else:
                words += [word for word, _ in self.split_any(self.normalize(part))]
        return words

    def _merge(self, words: pa.Array) -> pa.Array:
        content, offsets = utf8_bytes(words)
        symbols = self.inner_ids[content]
        lasts = offsets[1:] - 1
        symbols[lasts] = self.last_ids[content[lasts]]
        ids, lengths = merge_words(symbols, np.diff(offsets), self.table)
        special = self.special_ids.take(
            pc.index_in(words, pa.array(self.special_words.values(), pa.string()))
        )
        return pc.coalesce(special, to_list_array(ids.astype(np.int32), lengths))


def _expand_to_ids(lists: pa.Array, expand: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Put a list of ids in place of every element of the lists. ``expand`` sees each distinct element once."""
    elements = lists.flatten().dictionary_encode()
    ids = expand(elements.dictionary).take(elements.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _split_at_whitespace(texts: pa.Array) -> pa.Array:
    """Each text as a list of pieces, cut where ASCII white space follows anything else, which no word spans."""
    content, offsets = utf8_bytes(texts)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    cuts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_space = (content[cuts - 1] >= 0x80) & np.isin(
        content[cuts - 2], UNICODE_SPACE_BYTES
    )
    is_edge = np.zeros(len(content) + 1, bool)
    is_edge[cuts[~may_follow_space]] = is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    pieces = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(content)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(edges, offsets), pieces)


def _word_pattern(splitter: dict) -> str | None:
    """The pattern by which a pre-tokenizer splits, or None if it is of no supported kind."""
    match splitter.get("pretokenizers", [splitter]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return GPT2_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (GPT2_WORD_PATTERN, CLIP_WORD_PATTERN):
            return pattern
    return None


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte."""
    spare = count(256)
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(spare)) for byte in range(256)
    ]
