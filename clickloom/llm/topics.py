"""Topic clustering for unlabelled corpora: spherical k-means on hashed words, using only built-in Spark functions.

A text's profile is a term-frequency vector that hashes the stems of its longer words into a few dozen buckets. The
component along its language's mean profile is removed; otherwise texts would simply cluster by language. Profiles are
integers, so sums are exact and the topics are independent of partitioning. The arithmetic uses one column per term,
because Spark generates code for column expressions but interprets higher-order array functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.columns import array_literal, let
from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

TOPICS = 8
TERMS = 32

# Words are stemmed to a prefix of this length. Shorter words are mostly stop words and are ignored.
STEM_LENGTH = 5

# Fixed-point scale: the L2 norm of each profile and centroid.
UNIT = 10_000

# Convergence threshold on an iteration's relative gain in total similarity to the centroids.
TOLERANCE = 0.03

PROFILE, USUAL, DEPARTURE = (
    [f"_{name}{term}" for term in range(TERMS)]
    for name in ("profile", "usual", "departure")
)


@dataclass(frozen=True)
class TopicModel:
    """The mean profile (``usual``) per ``language``, and the topic centroids in residual space, strongest first."""

    languages: DataFrame
    centres: list[list[int]]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Replace ``profile`` with ``topic``. Requires a ``lang`` column. Null profiles get the first topic."""
        topic_label = concat(
            lit("topic "), _nearest_centroid(self.centres) if self.centres else lit(1)
        )
        assigned_df = _with_residual(profiles, self.languages).withColumn(
            "topic", topic_label
        )
        return assigned_df.select(*profiles.drop("profile").columns, "topic")


def word_profile(words: Column) -> Column:
    """Return the square roots of the relative term frequencies, scaled by ``UNIT``. Null if no word is long enough."""

    def hash_word(word: Column) -> Column:
        stem = lower(substring(word, 1, STEM_LENGTH))
        return when(length(word) >= STEM_LENGTH, char(pmod(xxhash64(stem), lit(TERMS))))

    def build_profile(encoded_terms: Column) -> Column:
        def sqrt_frequency(term: Column) -> Column:
            other_count = octet_length(replace(encoded_terms, term))
            return (UNIT * sqrt(1 - other_count / octet_length(encoded_terms))).cast(
                "int"
            )

        return when(
            encoded_terms != "",
            transform(array_literal(map(chr, range(TERMS)), "string"), sqrt_frequency),
        )

    # Each word is encoded as one character, so a term's count is the drop in length when it is removed.
    return let(array_join(transform(words, hash_word), ""), build_profile)


def fit_topics(materialized_profiles: DataFrame, n_topics: int = TOPICS) -> TopicModel:
    """Run k-means to convergence on all ``(lang, profile)`` rows, seeded with the residuals with the lowest hashes.

    A null language forms its own group. Returns fewer topics if there are too few distinct profiles, and no topics
    if there are no profiles.
    """
    valid_df = materialized_profiles.select("lang", "profile").dropna(subset="profile")
    mean_profile = expr(
        f"array({', '.join(f'int(sum(profile[{term}]) / count(*))' for term in range(TERMS))}) AS usual"
    )
    language_means = materialize(valid_df.groupBy(_language()).agg(mean_profile))
    residuals_df = _with_residual(valid_df, language_means).selectExpr(
        "*", f"sqrt({_dot_product_sql(DEPARTURE, DEPARTURE)}) AS length"
    )
    normalized_exprs = (
        f"int({column} * {UNIT} / greatest(length, 1)) AS {column}"
        for column in DEPARTURE
    )
    normalized_df = (
        materialize(residuals_df.selectExpr("length", *normalized_exprs))
        .filter("length >= 1")
        .drop("length")
    )
    seeds_df = normalized_df.distinct().orderBy(xxhash64(*DEPARTURE)).limit(n_topics)
    centroids = list(map(list, seeds_df.collect()))
    similarity = 0.0

    points_df = normalized_df.selectExpr(
        *map(_non_null_double_sql, DEPARTURE, DEPARTURE)
    )
    while centroids:
        sums_df = (
            points_df.withColumn("number", _nearest_centroid(centroids))
            .groupBy("number")
            .sum(*DEPARTURE)
        )
        cluster_sums = sorted(
            (total for _, *total in sorted(sums_df.collect())),
            key=lambda total: -math.hypot(*total),
        )
        norms = [math.hypot(*total) or 1 for total in cluster_sums]
        centroids = [
            [round(UNIT * x / norm) for x in total]
            for total, norm in zip(cluster_sums, norms)
        ]
        previous_similarity = similarity
        similarity = sum(norms)
        if similarity <= (1 + TOLERANCE) * previous_similarity:
            break
    return TopicModel(language_means, centroids)


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("language")


def _with_residual(profiles: DataFrame, language_means: DataFrame) -> DataFrame:
    """Add the component of each profile orthogonal to its language's mean profile, or zeros for a null profile.

    The parallel component only reflects text length.
    """
    joined_df = join_lookup(
        profiles.select("*", _language()), language_means, ["language"], "left"
    )
    element_exprs = [
        f"get({column}, {term})"
        for column in ("profile", "usual")
        for term in range(TERMS)
    ]
    flattened_df = joined_df.selectExpr(
        "*", *map(_non_null_double_sql, element_exprs, PROFILE + USUAL)
    )
    projected_df = flattened_df.selectExpr(
        "*",
        f"({_dot_product_sql(PROFILE, USUAL)}) / greatest({_dot_product_sql(USUAL, USUAL)}, 1) AS _along",
    )
    residual_exprs = (
        f"{profile} - _along * {mean} AS {residual}"
        for profile, mean, residual in zip(PROFILE, USUAL, DEPARTURE)
    )
    return projected_df.selectExpr("*", *residual_exprs)


def _nearest_centroid(centroids: list[list[int]]) -> Column:
    """Return the 1-based index of the centroid most similar to the row's residual. Ties go to the lowest index."""
    distance_exprs = (
        f"-({_dot_product_sql(DEPARTURE, centroid)})" for centroid in centroids
    )
    struct_exprs = (
        f"struct({distance}, {index} AS number)"
        for index, distance in enumerate(distance_exprs, 1)
    )
    return expr(f"array_min(array({', '.join(struct_exprs)})).number")


def _non_null_double_sql(value: str, name: str) -> str:
    """Build SQL that casts ``value`` to a non-nullable double, so the generated code can skip null checks."""
    return f"coalesce(double({value}), 0D) AS {name}"


def _dot_product_sql(left: Iterable, right: Iterable) -> str:
    return " + ".join(f"{x} * {y}" for x, y in zip(left, right))
