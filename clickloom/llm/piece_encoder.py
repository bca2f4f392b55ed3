"""Encoding texts with the tokenizers library, which is asked only about words that were not met before."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.arrays import utf8_bytes

# Once the remembered pieces and their ids take this much memory, the less used half is forgotten.
REMEMBERED_BYTES = 24 << 20

# What a remembered piece takes besides its bytes and ids: two offsets.
PIECE_OVERHEAD = 12

# The library's results are large objects, so it gets this many pieces at a time.
PIECES_PER_BATCH = 4_096

WORD_BYTES = (string.ascii_letters + string.digits).encode()
ID_LIST_TYPE = pa.list_(pa.uint32())


def encodes_piecewise(tokenizer_json: str) -> bool:
    """Whether a text's ids are those of its pieces, as they are under the usual byte-level splitting."""
    spec = json.loads(tokenizer_json)
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    sees_context = any(
        token[option]
        for token in added
        for option in ("single_word", "lstrip", "rstrip")
    )
    spans_a_cut = any(set(token["content"]) & set(string.whitespace) for token in added)
    return is_byte_level and not (
        spec["normalizer"]
        or spec["model"].get("dropout")
        or sees_context
        or spans_a_cut
    )


class PieceEncoder:
    """Gives the library's ids for whole texts, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, piecewise: bool):
        # A task has one core, and the library would take them all.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.piecewise = piecewise
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], ID_LIST_TYPE)
        self.uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids end. A null text has none."""
        content, offsets = utf8_bytes(texts)
        is_edge = np.zeros(len(content) + 1, bool)
        if self.piecewise:
            is_edge[_cuts(content, offsets, self.added)] = True
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        pieces = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(content)
        )
        distinct = pieces.dictionary_encode()
        ids = self._ids_of(distinct.dictionary).take(distinct.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(edges, offsets[1:])
        ].astype(np.int64)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if self.pieces.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget_half()
        # Hashing the few new pieces is cheaper than hashing the many remembered ones.
        asked_as = pc.index_in(self.pieces, pieces)
        places = np.full(len(pieces), -1)
        places[asked_as.drop_null().to_numpy()] = pc.indices_nonzero(
            asked_as.is_valid()
        ).to_numpy()
        unknown = pieces.filter(places < 0)
        places[places < 0] = len(self.pieces) + np.arange(len(unknown))

        parts = (
            unknown.slice(start, PIECES_PER_BATCH)
            for start in range(0, len(unknown), PIECES_PER_BATCH)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._ask_library, parts)])
        self.pieces = pa.concat_arrays([self.pieces, unknown])
        self.uses = np.pad(self.uses, (0, len(unknown)))
        self.uses[places] += 1
        return self.ids.take(places)

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            pieces.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _forget_half(self) -> None:
        sizes = (
            pc.binary_length(self.pieces).to_numpy()
            + 4 * self.ids.value_lengths().to_numpy()
            + PIECE_OVERHEAD
        )
        by_use = np.argsort(-self.uses, kind="stable")
        kept = by_use[np.cumsum(sizes[by_use]) <= REMEMBERED_BYTES // 2]
        self.pieces, self.ids, self.uses = (
            self.pieces.take(kept),
            self.ids.take(kept),
            self.uses[kept] // 2,
        )


def _cuts(
    content: np.ndarray, text_starts: np.ndarray, added_tokens: Sequence[bytes]
) -> np.ndarray:
    """Places that no token spans, and that change no token beside them.

    They lie before white space that follows a character which is surely none, before a mark that follows a word, and
    on both sides of a line feed that precedes a word of the same text.
    """

    def one_of(values: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(values))

    marks = set(string.punctuation.encode()).difference(*added_tokens)
    places = (
        np.flatnonzero(one_of(marks | set(string.whitespace.encode()))[content[2:-1]])
        + 2
    )
    here = content[places]
    before = content[places - 1]
    lead = content[places - 2]
    # There is no white space among the two-byte characters from U+00C0 on, and up to U+00FF all are letters but two.
    follows_visible = ((before > 0x20) & (before < 0x7F)) | (
        (lead >= 0xC3) & (lead < 0xE0)
    )
    follows_word = one_of(WORD_BYTES)[before] | (
        (lead == 0xC3) & ~one_of("×÷".encode())[before]
    )
    word_starts = {*WORD_BYTES, *range(0xC3, 0xE0)} - {
        token[0] for token in added_tokens
    }
    feeds = places[(here == 0x0A) & one_of(word_starts)[content[places + 1]]]
    feeds = feeds[~np.isin(feeds + 1, text_starts)]
    return np.concatenate(
        [places[follows_word | (follows_visible & (here <= 0x20))], feeds, feeds + 1]
    )
