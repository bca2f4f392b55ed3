"""Store a tokenized corpus as Arrow IPC stream files that a trainer can memory-map for zero-copy reads.

Documents are terminated with an EOS token, concatenated and packed into fixed-length sequences. Each row of a file is
one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus ``doc_ids`` and ``doc_ends`` for the
documents that end in it. Documents never span files, and only the last sequence of a file is padded.

Each task attempt writes uniquely named files, and Spark commits a manifest of the files from successful attempts.
Readers rely only on the manifest, so they never see orphaned files from a lost executor or a previous run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    limit_arrow_batch_size,
    to_list_array,
    slice_text_batches,
)
from clickloom.llm.piece_encoder import PieceEncoder, encodes_piecewise
from clickloom.llm.workers import cache_per_worker
from clickloom.operators.ranking import running_totals
from clickloom.sizing import compute_task_count
from clickloom.sources.tables import write_table
from clickloom.workspace import materialize, qualify_path

TOKENS_PER_FILE = 1 << 28

MAX_FILES_PER_TASK = 4

# Each encoder call scans all cached pieces, so batch this much text per call to amortize the cost.
BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. ``end_id`` (EOS) may also be a regular token, as boundaries are stored separately."""

    length: int = 2_048
    end_id: int = 2
    pad_id: int = 0


class _TokenChunk(NamedTuple):
    """Contiguous token ``ids``, with the ids and end offsets of the documents that end in this chunk."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    layout: SequenceLayout = SequenceLayout(),
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize ``text`` without truncation, write the tokens by ascending ``doc_id`` and return the saved manifest.

    The manifest has one row per ``file``, with its ``n_tokens`` and ``n_sequences`` and their running totals over the
    preceding files, ``first_token`` and ``first_sequence``. Files roll over shortly after reaching ``tokens_per_file``.
    Token ids are stored as uint16 if they all fit, otherwise as uint32.

    Each row is one document; duplicates are kept. Null or empty text produces only the EOS token, and long text spans
    as many sequences as needed. Null ``doc_id`` values sort last, and ties are broken by a hash of the text. Empty
    input produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if layout.length < 1:
        raise ValueError("a sequence needs at least one position")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        spark, PieceEncoder, tokenizer_json, encodes_piecewise(tokenizer_json)
    )
    max_token_id = max(
        *Tokenizer.from_str(tokenizer_json).get_vocab().values(),
        layout.end_id,
        layout.pad_id,
    )
    dtype = np.uint16 if max_token_id < 1 << 16 else np.uint32
    root = qualify_path(spark, output_dir)
    subdir = f"sequences-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, BYTES_PER_BATCH)
        for first_batch in slices:
            encoder, position = get_encoder(), first_batch["position"][0].as_py()
            file_name = f"{subdir}/{position:020d}-{uuid.uuid4().hex}.arrows"
            chunks = (
                _encode_batch(batch, encoder, layout, dtype)
                for batch in chain([first_batch], slices)
            )
            counts = _write_stream(
                root,
                file_name,
                _pack_sequences(_take_chunks(chunks, tokens_per_file), layout),
            )
            yield pa.RecordBatch.from_pylist(
                [{"position": position, "file": file_name, **counts}]
            )

    limit_arrow_batch_size(spark)
    # Use the source partition id as the last sort key so that even duplicate rows can be spread across tasks.
    keyed_df = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = sorted_df.select(
        "doc_id", "text", monotonically_increasing_id().alias("position")
    )
    files_df = materialize(
        indexed_df.mapInArrow(
            write_partition,
            "position long, file string, n_tokens long, n_sequences long",
        )
    )
    totals_df = running_totals(
        files_df, ["position"], {"tokens": "n_tokens", "sequences": "n_sequences"}
    )
    offset_exprs = (
        "tokens - n_tokens AS first_token",
        "sequences - n_sequences AS first_sequence",
    )
    return write_table(
        totals_df.selectExpr("file", "n_tokens", "n_sequences", *offset_exprs),
        f"{output_dir}/manifest",
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct documents from token files as ``doc_id``, ``start``, ``n_tokens`` and ``id_bytes``.

    ``start`` is the document's global token offset, excluding padding. ``id_bytes`` holds the token ids, including
    EOS, as little-endian unsigned 32-bit integers.
    """
    root = qualify_path(spark, input_dir)
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_file(root, entry["file"]) as stream:
                yield from _unpack_documents(
                    pa.ipc.open_stream(stream), entry["first_token"]
                )

    files_df = manifest_df.select("file", "first_token")
    repartitioned_df = files_df.repartition(
        compute_task_count(spark, files_df.count(), 1, MAX_FILES_PER_TASK)
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, id_bytes binary"
    )


class TokenSequences:
    """Random-access dataset of packed sequences for a training data loader. Does not require a Spark session.

    ``sequences[n]`` returns the input ids and attention mask as Arrow arrays. On a local or mounted disk, both are
    views of the memory-mapped file; on an object store, each file is downloaded in full on first access.
    """

    def __init__(self, input_dir: str, max_open_files: int = 16):
        self._root = (
            input_dir
            if "://" in input_dir or input_dir.startswith("file:")
            else Path(input_dir).resolve().as_uri()
        )
        filesystem, path = FileSystem.from_uri(self._root)
        manifest = pq.read_table(f"{path}/manifest", filesystem=filesystem).sort_by(
            "first_sequence"
        )
        self._files = manifest["file"]
        self._firsts = manifest["first_sequence"].to_numpy()
        self._count = pc.sum(manifest["n_sequences"], min_count=0).as_py()
        self._table = lru_cache(max_open_files)(self._map_file)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < self._count:
            raise IndexError(f"there is no sequence {index} among {self._count}")
        file_index = int(np.searchsorted(self._firsts, index, "right")) - 1
        table = self._table(file_index)
        row_index = index - self._firsts[file_index]
        return (
            table["input_ids"][row_index].values,
            table["attention_mask"][row_index].values,
        )

    def _map_file(self, file_index: int) -> pa.Table:
        with _open_file(self._root, self._files[file_index].as_py()) as stream:
            return pa.ipc.open_stream(stream).read_all()


def _encode_batch(
    batch: pa.RecordBatch, encoder: PieceEncoder, layout: SequenceLayout, dtype: type
) -> _TokenChunk:
    ids, ends = encoder.encode(batch["text"])
    ids_with_eos = np.insert(ids.astype(dtype), ends, layout.end_id)
    return _TokenChunk(
        ids_with_eos, batch["doc_id"], ends + np.arange(1, len(ends) + 1)
    )


def _take_chunks(
    chunks: Iterator[_TokenChunk], token_budget: int
) -> Iterator[_TokenChunk]:
    """Yield chunks until they total at least ``token_budget`` tokens, leaving the rest unconsumed."""
    for chunk in chunks:
        yield chunk
        token_budget -= len(chunk.ids)
        if token_budget <= 0:
            return


def _pack_sequences(
    chunks: Iterator[_TokenChunk], layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Yield batches of full sequences as chunks arrive, then one padded sequence for any remaining tokens."""
    carry = None
    for chunk in chunks:
        if carry:
            ends = np.concatenate([carry.ends, len(carry.ids) + chunk.ends])
            chunk = _TokenChunk(
                np.concatenate([carry.ids, chunk.ids]),
                pa.concat_arrays([carry.doc_ids, chunk.doc_ids]),
                ends,
            )
        n_packed = len(chunk.ids) // layout.length * layout.length
        n_docs = np.searchsorted(chunk.ends, n_packed, "right")
        if n_packed:
            yield _to_record_batch(
                _TokenChunk(
                    chunk.ids[:n_packed], chunk.doc_ids[:n_docs], chunk.ends[:n_docs]
                ),
                layout,
            )
        carry = _TokenChunk(
            chunk.ids[n_packed:], chunk.doc_ids[n_docs:], chunk.ends[n_docs:] - n_packed
        )
    if len(carry.ids):
        yield _to_record_batch(carry, layout)


def _to_record_batch(chunk: _TokenChunk, layout: SequenceLayout) -> pa.RecordBatch:
    padding = -len(chunk.ids) % layout.length
    ids = np.pad(chunk.ids, (0, padding), constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(chunk.ids), bool), (0, padding))
    row_indices, eos_positions = np.divmod(chunk.ends - 1, layout.length)
    docs_per_row = np.bincount(row_indices, minlength=len(ids) // layout.length)
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(ids, layout.length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(mask, layout.length),
        "doc_ids": to_list_array(chunk.doc_ids, docs_per_row),
        "doc_ends": to_list_array((eos_positions + 1).astype(np.int32), docs_per_row),
    }
    return pa.record_batch(columns)


def _write_stream(
    root: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> dict[str, int]:
    filesystem, path = FileSystem.from_uri(f"{root}/{file_name}")
    filesystem.create_dir(path.rpartition("/")[0])
    first_batch = next(batches)
    n_tokens = 0
    n_sequences = 0
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_stream(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += len(batch)
    return {"n_tokens": n_tokens, "n_sequences": n_sequences}


def _open_file(root: str, file_name: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(f"{root}/{file_name}")
    return (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_stream(path)
    )


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in one file. Padding follows the last document boundary, so it is never included."""
    carry = np.empty(0, "<u4")
    for batch in batches:
        ids = np.concatenate(
            [carry, batch["input_ids"].values.to_numpy()], dtype=carry.dtype
        )
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        seq_len = batch["input_ids"].type.list_size
        offsets = np.concatenate(
            [
                [0],
                len(carry)
                + row_indices * seq_len
                + batch["doc_ends"].values.to_numpy(),
            ]
        )
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        id_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(row_indices), buffers
        ).cast(pa.binary())
        columns = (
            batch["doc_ids"].values,
            start + offsets[:-1],
            np.diff(offsets),
            id_bytes,
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", "start", "n_tokens", "id_bytes"]
        )
        carry = ids[offsets[-1] :]
        start = start + offsets[-1]
