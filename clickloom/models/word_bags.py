"""Compact weighted bag-of-words encoding, one row per reader or article, for steps that replicate rows to many tasks.

Each word takes two bytes: the delta from the previous word id, and its weight as a multiple of the word's unit
weight. This suits weights such as TF-IDF. A zero byte is an escape code for an id or weight stored separately in
full, so the encoding is lossless for any weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, struct

# Number of most frequent words that get their own unit weight. The rest are still encoded, just less compactly.
MOST_UNITS = 250_000
UINT8_MAX = 255

PACKED_FIELD_TYPES = {
    "steps": "binary",
    "multiples": "binary",
    "full_ids": "array<bigint>",
    "full_weights": "array<double>",
}


@dataclass(frozen=True, eq=False)
class BagPacker:
    """Bag-of-words codec holding ascending word ids (``words``) and their unit weights (``units``).

    ``units`` has one extra entry, used for ids greater than the last word id.
    """

    words: np.ndarray
    units: np.ndarray

    @classmethod
    def suited_to(cls, weights: DataFrame) -> BagPacker:
        """Fit a packer that uses each word's minimum ``weight`` as its unit. Weights must be positive."""
        word_stats = weights.groupBy("word_id").agg(
            F.min("weight").cast("double").alias("unit"), count("*").alias("uses")
        )
        top_words = (
            word_stats.orderBy(desc("uses"), "word_id")
            .limit(MOST_UNITS)
            .toArrow()
            .sort_by("word_id")
        )
        return cls(
            top_words["word_id"].to_numpy(),
            np.append(top_words["unit"].to_numpy(), 1.0),
        )

    def pack(self, weights: DataFrame, key: str) -> DataFrame:
        """Encode ``(key, word_id, weight)`` rows as ``(key, bag)``. Each batch is packed before the shuffle."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by([(key, "ascending"), ("word_id", "ascending")])
                keys, word_ids, values = (column.to_numpy() for column in batch.columns)
                unique_keys, group_starts = np.unique(keys, return_index=True)
                deltas = np.diff(word_ids, prepend=0)
                units = self._units_of(word_ids)
                deltas[group_starts] = deltas[(deltas < 0) | (deltas > UINT8_MAX)] = 0
                multiples = np.rint(values / units)
                multiples[(multiples > UINT8_MAX) | (multiples * units != values)] = 0
                encoded = (
                    _to_binary_array(deltas, group_starts),
                    _to_binary_array(multiples, group_starts),
                )
                escaped = (
                    _to_filtered_list_array(word_ids, deltas == 0, group_starts),
                    _to_filtered_list_array(values, multiples == 0, group_starts),
                )
                yield pa.record_batch(
                    [unique_keys, *encoded, *escaped], names=[key, *PACKED_FIELD_TYPES]
                )

        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {key: "bigint", **PACKED_FIELD_TYPES}.items()
        )
        entries = weights.selectExpr(
            f"bigint({key}) {key}", "bigint(word_id) word_id", "double(weight) weight"
        )
        partial_bags = entries.mapInArrow(pack_batches, schema)
        return partial_bags.groupBy(key).agg(
            collect_list(struct(*PACKED_FIELD_TYPES)).alias("bag")
        )

    def unpack(
        self, bags: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode bags into parallel arrays of row indices, word ids and weights."""
        bags = bags.combine_chunks()
        deltas, multiples, full_ids, full_weights = bags.flatten().flatten()
        rows = np.repeat(
            pc.list_parent_indices(bags).to_numpy(), pc.binary_length(deltas).to_numpy()
        )
        deltas, multiples = (
            np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
            for encoded in (deltas, multiples)
        )
        prefix_sums = np.cumsum(deltas, dtype=np.int64)
        is_restart = deltas == 0
        word_ids = (
            prefix_sums
            + (full_ids.flatten().to_numpy() - prefix_sums[is_restart])[
                np.cumsum(is_restart) - 1
            ]
        )
        values = multiples * self._units_of(word_ids)
        values[multiples == 0] = full_weights.flatten().to_numpy()
        return rows, word_ids, values

    def unit_entries(
        self, bags: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode bags as in ``unpack`` and scale each one to unit L2 norm."""
        rows, word_ids, values = self.unpack(bags)
        return (
            rows,
            word_ids,
            values / np.sqrt(np.bincount(rows, values * values))[rows],
        )

    def _units_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.units[np.searchsorted(self.words, word_ids)]


def _to_binary_array(numbers: np.ndarray, group_starts: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        [
            group.tobytes()
            for group in np.split(numbers.astype(np.uint8), group_starts)[1:]
        ],
        pa.binary(),
    )


def _to_filtered_list_array(
    values: np.ndarray, mask: np.ndarray, group_starts: np.ndarray
) -> pa.ListArray:
    indices = np.flatnonzero(mask)
    offsets = np.append(np.searchsorted(indices, group_starts), len(indices))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[indices])
