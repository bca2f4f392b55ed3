"""Infer locations from geohashes, where a longer common prefix means a smaller enclosing area."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    left,
    lit,
    max_by,
    sequence,
    startswith,
    struct,
    when,
)

from clickloom.operators.joins import join_lookup
from clickloom.workspace import materialize

# Prefix length of a region (about 150 km across). Geohashes are sorted per key and region to reduce hot-key skew.
REGION_CHARS = 3


def is_blank(geohash_col: str) -> Column:
    """Check whether a geohash is missing, which the logs record as null or an empty string."""
    return coalesce(geohash_col, lit("")) == ""


def shared_prefixes(log: DataFrame, key: str) -> DataFrame:
    """Return each key's ``located_rows`` count and the longest geohash prefix common to any two of those rows.

    Duplicate geohashes count separately, ties go to the lexicographically smallest prefix, and a key with one located
    row gets its full geohash. The longest common prefix occurs between adjacent values in sort order, so only those
    are compared: first the distinct geohashes within each region, then one geohash from each of the key's regions.
    """
    geohash = coalesce("user_geohash", lit("")).alias("geohash")
    locations = log.groupBy(key, geohash).agg(
        count_if(~is_blank("user_geohash")).alias("rows")
    )
    locations = locations.withColumn("region", left("geohash", lit(REGION_CHARS)))
    duplicate_geohash = when(col("rows") > 1, col("geohash")).otherwise("")
    per_region = _merge_adjacent_geohashes(
        locations, [key, "region"], duplicate_geohash
    )
    per_key = _merge_adjacent_geohashes(per_region, [key], col("shared"))
    prefix = when(col("rows") == 1, col("geohash")).otherwise(col("shared"))
    return per_key.select(
        key, col("rows").alias("located_rows"), prefix.alias("shared_prefix")
    )


def fill_item_geohashes(catalog: DataFrame, item_prefixes: DataFrame) -> DataFrame:
    """Fill missing catalog geohashes with the item's ``shared_prefix``, falling back to an empty string."""
    was_missing = is_blank("item_geohash")
    geohash = when(was_missing, coalesce("shared_prefix", lit(""))).otherwise(
        col("item_geohash")
    )
    joined = join_lookup(
        catalog, item_prefixes.select("item_id", "shared_prefix"), ["item_id"], "left"
    )
    return joined.select(
        "item_id",
        geohash.alias("item_geohash"),
        "category_id",
        was_missing.alias("was_missing"),
    )


def user_areas(geotagged_buys: DataFrame, min_share: float) -> DataFrame:
    """Compute ``user_area``: the longest prefix covering ``min_share`` of a user's purchases, including repeats."""
    locations = geotagged_buys.groupBy("user_id", "user_geohash").count()
    counts = (
        _explode_prefixes(locations, "user_geohash")
        .groupBy("user_id", "prefix")
        .agg(F.sum("count").alias("votes"))
    )
    return _longest_prefix_by_share(counts, "user_id", min_share).toDF(
        "user_id", "user_area"
    )


def buyer_areas(geotagged_buys: DataFrame, min_share: float) -> DataFrame:
    """Compute ``buyer_area``: the longest prefix where ``min_share`` of an item's buyers bought it at least once."""
    locations = geotagged_buys.select("item_id", "user_id", "user_geohash").distinct()
    buyer_count = count_distinct("user_id").alias("votes")
    counts = (
        _explode_prefixes(locations, "user_geohash")
        .groupBy("item_id", "prefix")
        .agg(buyer_count)
    )
    return _longest_prefix_by_share(counts, "item_id", min_share).toDF(
        "item_id", "buyer_area"
    )


def item_places(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each item's distinct outlet geohashes as ``place``, or its ``buyer_area`` if it has none."""
    outlets = materialize(
        catalog.filter(~is_blank("item_geohash"))
        .select("item_id", "item_geohash")
        .distinct()
    )
    fallback_areas = areas.join(
        outlets.select("item_id").distinct(), "item_id", "left_anti"
    )
    return outlets.union(fallback_areas).toDF("item_id", "place")


def with_nearest_place(stored_pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the item's ``nearest_place`` to ``user_area`` by longest prefix match, and the length as ``shared_chars``.

    Ties go to the smallest geohash. A hot item has many users and many outlets, so a direct join would fan out.
    Instead, a lookup maps each item's prefixes to their smallest geohash, and each area joins on its own few prefixes.
    """
    keys = ["item_id", "user_area"]
    lookup = (
        _explode_prefixes(locations, "place")
        .groupBy("item_id", "prefix")
        .agg(F.min("place").alias("place"))
    )
    area_prefixes = _explode_prefixes(
        materialize(stored_pairs.select(keys).dropna().distinct()), "user_area"
    )
    prefix_len = F.length("prefix")
    nearest_aggs = max_by("place", prefix_len).alias("nearest_place"), F.max(
        prefix_len
    ).alias("shared_chars")
    matches = (
        join_lookup(area_prefixes, lookup, ["item_id", "prefix"])
        .groupBy(keys)
        .agg(*nearest_aggs)
    )
    return join_lookup(stored_pairs, matches, keys, "left").select(
        *stored_pairs.columns, *matches.columns[len(keys) :]
    )


def _merge_adjacent_geohashes(
    df: DataFrame, group_cols: list[str], row_prefix: Column
) -> DataFrame:
    """Aggregate each group into its total ``rows``, maximum ``geohash`` and longest ``shared`` prefix.

    The candidates are the common prefixes of adjacent geohashes and the ``row_prefix`` already found for each row.
    """
    previous = lag("geohash", default="").over(
        Window.partitionBy(*group_cols).orderBy("geohash")
    )
    lengths = sequence(lit(0), F.length("geohash"))
    match_lengths = F.filter(
        lengths, lambda length: startswith("previous", left("geohash", length))
    )
    compared = df.withColumn("previous", previous).withColumn(
        "common", left("geohash", array_max(match_lengths))
    )
    candidates = (
        struct(-F.length(prefix), prefix.alias("prefix"))
        for prefix in (row_prefix, col("common"))
    )
    return compared.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        F.max("geohash").alias("geohash"),
        F.min(least(*candidates))["prefix"].alias("shared"),
    )


def _explode_prefixes(df: DataFrame, geohash_col: str) -> DataFrame:
    """Explode each row into one row per geohash ``prefix``, including the empty prefix."""
    exploded = df.withColumn("prefix", explode(sequence(lit(0), F.length(geohash_col))))
    return exploded.withColumn("prefix", left(geohash_col, "prefix"))


def _longest_prefix_by_share(
    counts: DataFrame, key: str, min_share: float
) -> DataFrame:
    """Return each key's longest prefix with at least ``min_share`` of its total ``votes``, if there is one.

    The empty prefix holds the total. Ties go to the lexicographically smallest prefix.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"a share must be above 0 and at most 1, not {min_share}")
    counts = materialize(counts)
    threshold = Fraction(min_share).limit_denominator(1_000_000)
    totals = counts.filter("prefix = ''").selectExpr(key, "votes AS total")
    meets_threshold = (
        col("votes") * threshold.denominator >= col("total") * threshold.numerator
    )
    candidates = join_lookup(counts.filter("prefix != ''"), totals, [key]).filter(
        meets_threshold
    )
    return candidates.groupBy(key).agg(
        F.min(struct(-F.length("prefix"), "prefix"))["prefix"]
    )
