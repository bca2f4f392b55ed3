"""A crash-safe Parquet table with one row per key and support for upserts.

The *base* files are range-partitioned and sorted by key, with statistics and a Bloom filter, so scans and lookups
can skip most of them. An upsert writes only the changed rows, which are merged with the base on read. Changes are
compacted periodically: ranges with a high enough ratio of changes are rewritten, the remaining changes are merged
with each other, and unchanged ranges are left untouched.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import running_totals
from clickloom.sizing import fits_broadcast
from clickloom.sources.file_set import ROWS_PER_FILE, FileSet, Version
from clickloom.workspace import materialize, scratch_scope

# A key range is rewritten once its ratio of changed rows to base rows reaches this threshold.
COMPACTION_THRESHOLD = 0.25

# Data skipping granularity: readers skip row groups by statistics or Bloom filter, and pages by statistics.
BASE_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 1_000,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class KeyedTable:
    """A single-writer, merge-on-read table at ``path``, initially empty.

    When rows share a key, the one with the highest ``precedence`` is kept, which defaults to the latest write.
    If the precedence is derived from the data, the result is independent of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Column | None = None,
        changes_per_merge: int = 16,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.files = FileSet(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.precedence = precedence
        self.changes_per_merge = changes_per_merge
        self.rows_per_file = rows_per_file

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.files.current())

    def read(self) -> DataFrame:
        """Read the latest committed version. Filters on the keys are pushed down to the file scan.

        The base is not shuffled if the default precedence is used and the changed keys are small enough to broadcast.
        """
        base_files, _, change_files = _get_version_files(self.files.current())
        df = self._stored_rows(base_files)
        changes = self._stored_rows(change_files)
        changed_keys = changes.select(struct(self.keys).alias("_key"))
        if (
            base_files
            and change_files
            and self.precedence is None
            and fits_broadcast(changed_keys)
        ):
            unchanged = df.join(
                broadcast(changed_keys), struct(self.keys) == col("_key"), "left_anti"
            )
            df = unchanged.unionByName(self._prevailing(changes))
        elif change_files:
            df = self._prevailing(df.unionByName(changes))
        return df.filter(~col("_deleted")).select(self.schema.names)

    def upsert(self, changes: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``changes``, which must have one row per key. Rows matching ``deleted`` delete their key."""
        base_files, range_files, previous_change_files = _get_version_files(
            self.files.current()
        )
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        metadata_columns = lit(self.files.next_number()).cast("long").alias(
            "_version"
        ), is_deleted.alias("_deleted")
        change_files = previous_change_files + self.files.write(
            changes.select(*self.schema.names, *metadata_columns)
        )
        self.files.commit(base=base_files, ranges=range_files, changes=change_files)
        if (
            len({name.partition("/")[0] for name in change_files})
            > self.changes_per_merge
        ):
            self.compact()

    def compact(self, threshold: float = COMPACTION_THRESHOLD) -> None:
        """Rewrite ranges whose ratio of changed rows is at least ``threshold``, and merge the remaining changes."""
        base_files, range_files, change_files = _get_version_files(self.files.current())
        if not change_files:
            return
        changes = self._prevailing(self._stored_rows(change_files))
        ranges = self._ranges(range_files)
        with scratch_scope(self.files.spark):
            to_rewrite, deferred_files = [], []
            if base_files:
                assigned = self._with_range(changes, ranges)
                range_counts = assigned.groupBy("_base", "_rows").count().collect()
                to_rewrite = [
                    name
                    for name, n_rows, n_changes in range_counts
                    if n_changes >= threshold * n_rows
                ]
                changes, deferred = assigned.filter(
                    col("_base").isin(to_rewrite)
                ), assigned.filter(~col("_base").isin(to_rewrite))
                if len(to_rewrite) < len(range_counts):
                    deferred_files = self.files.write(deferred.drop("_base", "_rows"))
                changes = self._prevailing(
                    self._stored_rows(to_rewrite).unionByName(
                        changes.drop("_base", "_rows")
                    )
                )
            if to_rewrite or not base_files:
                new_files, new_ranges = self._write_base(
                    changes.filter(~col("_deleted"))
                )
                range_files = self.files.write(
                    ranges.filter(~col("_base").isin(to_rewrite))
                    .unionByName(new_ranges)
                    .coalesce(1)
                )
                base_files = sorted(set(base_files) - set(to_rewrite)) + new_files
        self.files.commit(base=base_files, ranges=range_files, changes=deferred_files)

    def _write_base(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        """Write sorted base files, and return the names and key ranges of the non-empty ones."""
        # Parquet does not write Bloom filters for dictionary-encoded columns.
        leading_key = self.keys[0]
        bloom = {
            f"parquet.bloom.filter.enabled#{leading_key}": True,
            f"parquet.enable.dictionary#{leading_key}": False,
        }
        sorted_df = df.repartitionByRange(*self.keys).sortWithinPartitions(self.keys)
        new_files = self.files.write(
            sorted_df,
            maxRecordsPerFile=self.rows_per_file,
            **BASE_WRITE_OPTIONS,
            **bloom,
        )
        by_file = self.files.read(new_files, self.schema).groupBy(
            col("_file").alias("_base")
        )
        ranges = by_file.agg(
            F.min(struct(self.keys)).alias("first"), count("*").alias("_rows")
        )
        arrow_ranges = ranges.select("first.*", "_base", "_rows").toArrow()
        return arrow_ranges["_base"].to_pylist(), self.files.spark.createDataFrame(
            arrow_ranges, self._range_schema()
        )

    def _range_schema(self) -> StructType:
        key_schema = StructType([self.schema[key] for key in self.keys]).toNullable()
        return key_schema.add("_base", "string").add("_rows", "long")

    def _ranges(self, file_names: Iterable[str]) -> DataFrame:
        """Read the range index: each base file's minimum key, name (``_base``) and row count (``_rows``)."""
        return self.files.read(file_names, self._range_schema()).drop("_file")

    def _with_range(self, changes: DataFrame, ranges: DataFrame) -> DataFrame:
        """Assign each change to the last range starting at or before its key, by sorting both together.

        Keys below the lowest range boundary are assigned to the first range.
        """
        combined = ranges.withColumn("_begins", lit(1)).unionByName(
            changes, allowMissingColumns=True
        )
        flagged = materialize(combined.fillna(0, ["_begins"]))
        numbered = materialize(
            running_totals(
                flagged, [*self.keys, desc("_begins")], {"_number": "_begins"}
            )
        )
        range_starts = numbered.filter("_begins = 1").select(
            "_number", "_base", "_rows"
        )
        assigned = numbered.filter("_begins = 0").select(
            *changes.columns, expr("greatest(_number, 1) AS _number")
        )
        return join_lookup(assigned, range_starts, ["_number"]).drop("_number")

    def _stored_rows(self, file_names: Iterable[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        return self.files.read(file_names, storage_schema).drop("_file")

    def _prevailing(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence, which may be a tombstone."""
        rank = (
            col("_version")
            if self.precedence is None
            else struct(self.precedence, "_version")
        )
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(self.keys).agg(
            *(max_by(name, rank).alias(name) for name in value_columns)
        )


def _get_version_files(version: Version) -> tuple[list[str], list[str], list[str]]:
    return tuple(
        list(version.get(file_type, [])) for file_type in ("base", "ranges", "changes")
    )
