"""Text formats for exchanging feature vectors with other teams and tools.

Sparse lines follow the LibSVM convention, ``head index:value ...`` with one-based indices. Dense lines list every
value. The line prefix, ``head``, is a binary label or a ``user-item`` key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
)

from clickloom.functions.formatting import format_numeric_field
from clickloom.functions.parsing import (
    DECIMAL_PATTERN,
    IDENTIFIER_PATTERN,
    is_finite,
    is_full_match,
)
from clickloom.sizing import spread

MAX_SPARSE_INDEX = 999_999

# Default feature counts for internal and imported dense files.
DENSE_WIDTH = 20
IMPORTED_WIDTH = 88

LABEL_PATTERN = "([01])"
KEY_PART_PATTERN = f"({IDENTIFIER_PATTERN})"
HEAD_TYPES = {"label": "int", "user_id": "long", "item_id": "long"}
SPARSE_COLUMNS = ("feature_indices", "feature_values")


@dataclass(frozen=True)
class Layout:
    """A line format: the prefix regex, the columns its groups capture, and whether there is a trailing label."""

    name: str
    head: str
    head_columns: tuple[str, ...]
    ends_with_label: bool = False
    label_is_placeholder: bool = False


SPARSE_LABELED = Layout("sparse_labeled", LABEL_PATTERN, ("label",))
SPARSE_KEYED = Layout(
    "sparse_keyed", f"{KEY_PART_PATTERN}-{KEY_PART_PATTERN}", ("user_id", "item_id")
)
DENSE_LABELED = Layout("dense_labeled", f"{LABEL_PATTERN},", ("label",))
DENSE_KEYED = Layout(
    "dense_keyed", f"{KEY_PART_PATTERN}-{KEY_PART_PATTERN},", ("user_id", "item_id")
)
IMPORTED_TRAIN = Layout(
    "imported_train",
    f"{KEY_PART_PATTERN},{KEY_PART_PATTERN} ++",
    ("user_id", "item_id"),
    ends_with_label=True,
)
IMPORTED_TEST = Layout(
    "imported_test",
    IMPORTED_TRAIN.head,
    ("user_id", "item_id"),
    ends_with_label=True,
    label_is_placeholder=True,
)
LAYOUTS = (
    SPARSE_LABELED,
    SPARSE_KEYED,
    DENSE_LABELED,
    DENSE_KEYED,
    IMPORTED_TRAIN,
    IMPORTED_TEST,
)


def parse_sparse(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``raw_line`` into prefix columns and zero-based ``feature_indices`` with their ``feature_values``.

    Blank lines and ``#`` comments are skipped. A line is rejected, with its parsed columns set to null, unless its
    indices are strictly increasing between 1 and ``MAX_SPARSE_INDEX`` and all its values are finite.
    """
    line = col("raw_line")
    split_df = spread(
        lines_df.filter(~line.rlike(r"\A *+(?:#|\z)")), "line_id"
    ).withColumns(
        {
            "_indices": regexp_extract_all(line, lit(" ([0-9]++):")).try_cast(
                "array<int>"
            ),
            "_values": regexp_extract_all(line, lit(":([^ ]++)")).try_cast(
                "array<double>"
            ),
        }
    )
    indices = col("_indices")
    values = col("_values")
    last_index = aggregate(
        indices, lit(0), lambda previous, index: when(index > previous, index)
    )
    is_valid = (
        is_full_match(line, f" *+{layout.head}(?: ++[0-9]++:{DECIMAL_PATTERN})*+ *+")
        & (last_index <= MAX_SPARSE_INDEX)
        & _all_finite(values)
    )
    features = {
        "feature_indices": transform(indices, lambda index: index - 1),
        "feature_values": values,
    }
    return _nullify_rejected(
        is_valid, split_df, lines_df.columns, _head_columns(layout) | features
    )


def parse_dense(lines_df: DataFrame, layout: Layout, width: int) -> DataFrame:
    """Parse ``raw_line`` into prefix columns and ``features``, rejecting lines without ``width`` finite values."""
    line = col("raw_line")
    tokens = split(regexp_replace(line, rf"\A *+{layout.head}", ""), " +")
    split_df = spread(lines_df, "line_id").withColumn(
        "_values", F.slice(tokens, 1, width).try_cast("array<double>")
    )

    suffix = f" ++{LABEL_PATTERN}" if layout.ends_with_label else ""
    line_pattern = f" *+{layout.head}{DECIMAL_PATTERN}(?: ++{DECIMAL_PATTERN}){{{width - 1}}}+{suffix} *+"
    is_valid = is_full_match(line, line_pattern) & _all_finite(col("_values"))
    return _nullify_rejected(
        is_valid,
        split_df,
        lines_df.columns,
        _head_columns(layout) | {"features": col("_values")},
    )


def pair_key() -> Column:
    """Build the ``user-item`` prefix of a keyed line."""
    return concat_ws("-", "user_id", "item_id")


def sparse_line(df: DataFrame, head: Column, features: Sequence[str]) -> Column:
    """Format ``head index:value ...``. Null features are omitted without shifting later indices; zeros are written."""
    entries = [
        concat(lit(f"{index}:"), format_numeric_field(df.schema[name]))
        for index, name in enumerate(features, 1)
    ]
    return concat_ws(" ", head, *entries)


def dense_values(
    df: DataFrame, features: Sequence[str], separator: str = " ", null: str = "0"
) -> Column:
    """Format the feature values of a dense line. Nulls default to 0, matching how the models treat them."""
    return concat_ws(
        separator,
        *(
            coalesce(format_numeric_field(df.schema[name]), lit(null))
            for name in features
        ),
    )


def dense_line(values: Column, *, labeled: bool, keyed: bool) -> Column:
    """Format ``label,user-item,values``, where the label and the key are each optional."""
    prefix_columns = [col("label")] * labeled + [pair_key()] * keyed
    return concat_ws(",", *prefix_columns, values)


def _head_columns(layout: Layout) -> dict[str, Column]:
    raw_fields = {
        name: regexp_extract("raw_line", rf"\A *+{layout.head}", group)
        for group, name in enumerate(layout.head_columns, 1)
    }
    if layout.ends_with_label and not layout.label_is_placeholder:
        raw_fields["label"] = substring_index(rtrim("raw_line"), " ", -1)
    return {
        name: raw_fields.get(name, lit(None)).try_cast(data_type)
        for name, data_type in HEAD_TYPES.items()
    }


def _all_finite(values: Column) -> Column:
    return (size(values) == 0) | (
        is_finite(array_min(values)) & is_finite(array_max(values))
    )


def _nullify_rejected(
    is_valid: Column,
    df: DataFrame,
    passthrough: Sequence[str],
    parsed: dict[str, Column],
) -> DataFrame:
    validated_df = df.withColumn("accepted", coalesce(is_valid, lit(False)))
    columns = [
        when(col("accepted"), value).alias(name) for name, value in parsed.items()
    ]
    return validated_df.select(*passthrough, "accepted", *columns).drop("raw_line")
