"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantised to integers, so scores and rankings are exact, and are materialized with their norms and their
angles to a few reference directions. Anchors and candidates are then cogrouped into bounded-size tiles, where
``angle_filter`` uses those angles to prune pairs before scoring. The search runs once within each label for
positives, and once across labels for negatives. Only the reference directions are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from clickloom.llm.angle_filter import (
    MAX_SCORE,
    NO_SCORE,
    EligibilityFilter,
    Vectors,
    WindowSearch,
    compute_angles,
    fit_reference_directions,
)
from clickloom.llm.arrays import to_list_array, to_matrix
from clickloom.llm.lookups import join_narrow
from clickloom.operators.joins import join_unskewed
from clickloom.operators.ranking import top_per_group
from clickloom.sizing import shuffle_partitions
from clickloom.workspace import materialize

NUM_REFERENCES = 32

# Maximum vectors, and components per vector, sampled to fit the reference directions. These do not affect results.
SAMPLE_ROWS = 1_024
SAMPLE_COMPONENTS = 4_096

# Number of candidate vector components per tile. The same limit applies to the tile's anchors.
VALUES_PER_TILE = 1 << 21


@dataclass(frozen=True)
class MiningRule:
    """Negatives score ``least_percent`` to ``most_percent`` of their positive; higher ones may be mislabelled."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    numbers_per_tile: int = VALUES_PER_TILE,
) -> DataFrame:
    """Return the top negatives for each anchor's top positives, given ``vec_id``, ``embedding`` and ``label``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Each
    component x is quantised to floor(scale * x), scores are inner products with the anchor, and ties are broken by
    ascending id. Positives share the anchor's label. A positive scoring below 0 has an empty score window and
    produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped; zero vectors are kept. Rows
    are deduplicated by id, keeping the smallest label and vector. Only vectors of the same dimension are compared,
    and pairs whose norms multiply to 2**62 or more are not scored. Empty input returns no rows. Other columns are
    only used to evaluate ``is_anchor``.
    """
    if (
        min(rule.positives, rule.negatives) < 1
        or not 0 <= rule.least_percent <= rule.most_percent <= 100
    ):
        raise ValueError(
            "mining needs a positive, a negative, and a window within 0 to 100 percent"
        )
    candidates = _with_angles(
        _filter_valid_embeddings(embeddings, is_anchor), rule.scale
    )
    anchors = candidates.filter("is_anchor")

    def find_top_k(
        probes: DataFrame,
        group_keys: Sequence[str],
        eligible: EligibilityFilter,
        count: int,
    ) -> DataFrame:
        matches = _search_tiles(
            probes, candidates, group_keys, eligible, count, numbers_per_tile
        )
        return top_per_group(
            matches, ["anchor_id", "positive_id"], [desc("score"), "vec_id"], count
        )

    full_window = _window_struct(lit(0), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE))
    unbounded_probes = anchors.withColumn("windows", array(full_window))
    positives = find_top_k(
        unbounded_probes, ["width", "label"], _is_different_id, rule.positives
    )

    score = col("score").cast("decimal(19, 0)")
    low = ceil(score * rule.least_percent / 100)
    high = floor(score * rule.most_percent / 100)
    window = _window_struct(col("vec_id"), col("score"), low, high)
    windows = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(collect_list(window).alias("windows"))
    )
    probes = join_unskewed(
        anchors, windows.withColumnRenamed("anchor_id", "vec_id"), ["vec_id"]
    )
    negatives = find_top_k(probes, ["width"], _is_different_label, rule.negatives)
    renamed = negatives.withColumnsRenamed(
        {"place": "rank", "vec_id": "negative_id", "score": "negative_score"}
    )
    return renamed.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    columns = (
        col("vec_id").cast("long"),
        "label",
        col("embedding").cast("array<double>"),
    )
    df = embeddings.select(*columns, is_anchor.eqNullSafe(True).alias("is_anchor"))
    return df.dropna(subset=["vec_id", "label"]).filter(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
    )


def _with_angles(df: DataFrame, scale: int) -> DataFrame:
    """Materialize one row per id with quantised ``components``, ``width`` (dimension), ``norm`` and ``angles``."""

    def quantise(vectors: np.ndarray) -> np.ndarray:
        return np.floor(
            np.clip(vectors, -MAX_SCORE / scale, MAX_SCORE / scale) * scale
        ).astype(np.int64)

    sample_df = (
        df.orderBy(xxhash64("vec_id"))
        .limit(SAMPLE_ROWS)
        .select(F.slice("embedding", 1, SAMPLE_COMPONENTS))
    )
    vectors = sample_df.toArrow().column(0).to_numpy()
    sample = np.zeros((max(len(vectors), 1), max([1, *map(len, vectors)])))
    for i, vector in enumerate(vectors):
        sample[i, : len(vector)] = vector
    directions = fit_reference_directions(quantise(sample), NUM_REFERENCES)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]):
                group = batch.filter(pc.equal(batch["width"], width))
                components = quantise(to_matrix(group["embedding"], width.as_py()))
                features = {
                    "components": to_list_array(
                        components.ravel(), group["width"].to_numpy()
                    ),
                    "norm": np.linalg.norm(components, axis=1),
                    "angles": to_list_array(
                        compute_angles(directions, components).ravel(),
                        np.full(len(group), NUM_REFERENCES),
                    ),
                }
                yield pa.record_batch(
                    {
                        name: group[name]
                        for name in ("vec_id", "label", "is_anchor", "width")
                    }
                    | features
                )

    first = F.min(struct("label", "embedding")).alias("first")
    deduplicated = df.groupBy("vec_id").agg(
        first, bool_or("is_anchor").alias("is_anchor")
    )
    with_width = deduplicated.select(
        "vec_id", "first.*", "is_anchor", size("first.embedding").alias("width")
    )
    base_schema = (
        f"vec_id long, label {dict(df.dtypes)['label']}, is_anchor boolean, width int"
    )
    return materialize(
        with_width.mapInArrow(
            compute_features,
            f"{base_schema}, components array<long>, norm double, angles array<float>",
        )
    )


def _search_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    eligible: EligibilityFilter,
    count: int,
    numbers_per_tile: int,
) -> DataFrame:
    """Return the top candidates per tile for each of the probes' score ``windows``, matching on ``group_keys``.

    Each group, however large, is hashed into candidate buckets (``slab``) and anchor buckets (``party``). Every
    combination of an anchor bucket and a candidate bucket forms one tile.
    """

    def search_tile(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        windows = pc.list_flatten(anchor_table["windows"]).combine_chunks()
        anchor_indices = np.repeat(
            np.arange(len(anchor_table)),
            pc.list_value_length(anchor_table["windows"]).to_numpy(),
        )
        lower_bounds = windows.field("low").to_numpy()
        upper_bounds = windows.field("high").to_numpy()
        labels = pc.unique(anchor_table["label"])
        search = WindowSearch(
            _to_vectors(anchor_table, labels),
            anchor_indices,
            lower_bounds,
            upper_bounds,
            count,
        )
        if len(anchor_table) and len(candidate_table):
            search.offer(_to_vectors(candidate_table, labels), eligible)
        window_indices, ranks = np.nonzero(search.scores != NO_SCORE)
        columns = {
            name: windows.field(name).take(window_indices)
            for name in ("positive_id", "positive_score")
        }
        matches = {
            "vec_id": search.ids[window_indices, ranks],
            "score": search.scores[window_indices, ranks],
        }
        return pa.table(
            {"anchor_id": search.anchors.ids[anchor_indices[window_indices]]}
            | columns
            | matches
        )

    def count_buckets(row_count: Column) -> Column:
        return ceil(
            row_count * (col("width") + NUM_REFERENCES) / numbers_per_tile
        ).cast("int")

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed = join_narrow(df, bucket_counts, group_keys).withColumn(
            bucket_col, pmod(xxhash64("vec_id"), col(bucket_col)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Tiles are compute-heavy for their size, so repartition explicitly to avoid coalescing them into a few tasks.
        return replicated.repartition(
            shuffle_partitions(candidates.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    tile_keys = [*group_keys, "party", "slab"]
    count_exprs = count_buckets(count_if("is_anchor")).alias("party"), count_buckets(
        F.count("*")
    ).alias("slab")
    bucket_counts = materialize(
        candidates.groupBy(*group_keys).agg(*count_exprs).filter("party > 0")
    )
    schema = (
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    anchor_groups = group_by_tile(probes, "party", "slab")
    candidate_groups = group_by_tile(
        candidates.toDF(*candidates.columns), "slab", "party"
    )
    return anchor_groups.cogroup(candidate_groups).applyInArrow(search_tile, schema)


def _to_vectors(table: pa.Table, labels: pa.Array) -> Vectors:
    """Convert a table to ``Vectors``, encoding labels of any type as their index in ``labels``, or -1 if absent."""
    width = table["width"][0].as_py() if len(table) else 0
    return Vectors(
        ids=table["vec_id"].to_numpy(),
        labels=pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        components=to_matrix(table["components"], width),
        norms=table["norm"].to_numpy(),
        angles=to_matrix(table["angles"], NUM_REFERENCES).astype(np.float64),
    )


def _window_struct(*fields: Column) -> Column:
    names = "positive_id", "positive_score", "low", "high"
    return struct(
        *(
            field.cast("long").alias(name)
            for field, name in zip(fields, names, strict=True)
        )
    )


def _is_different_id(anchors: Vectors, block: Vectors) -> np.ndarray:
    return anchors.ids[:, None] != block.ids


def _is_different_label(anchors: Vectors, block: Vectors) -> np.ndarray:
    return anchors.labels[:, None] != block.labels
