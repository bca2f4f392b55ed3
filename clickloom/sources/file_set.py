"""Versioned tables of immutable Parquet files, where a write only touches the files it replaces.

New files are written to new directories and become visible once the next numbered manifest in ``versions`` lists
them. Manifests are published atomically, so an interrupted write leaves either the old version or the new one.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from clickloom.sources.tables import literal_table
from clickloom.workspace import (
    DataFolderManager,
    RollingFilePublisher,
    glob_paths,
    read_text,
)

# Retain the files of this many versions for readers that started before the latest commit.
RETAINED_VERSIONS = 3

ROWS_PER_FILE = 1_000_000

# A version's manifest: its file names, grouped by role.
Version = Mapping[str, Sequence[str]]


def file_name() -> Column:
    """Return the name of each row's source file as it appears in the manifest."""
    return substring_index("_metadata.file_path", "/", -2)


class FileSet:
    """The manifests and data files of the table at ``path``. A writer expires only the files it wrote itself."""

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int = RETAINED_VERSIONS
    ):
        if kept_versions < 1:
            raise ValueError("the latest version must be kept")
        self.spark = spark
        self.path = path
        self.kept_versions = kept_versions
        self._own = DataFolderManager(spark, f"{path}/data")
        self._own_lists = RollingFilePublisher(spark, kept_versions)

    def current(self) -> Version:
        """Return the latest manifest, or an empty one before the first commit."""
        return next(iter(self._latest(1)), {})

    def read(self, file_names: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given files, adding each row's source file name as ``_file``."""
        paths = [f"{self.path}/data/{name}" for name in file_names]
        if not paths:
            return literal_table(
                self.spark, [], StructType(list(schema)).add("_file", "string")
            )
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("_file", file_name())
        )

    def write(self, rows: DataFrame, **options) -> list[str]:
        """Write ``rows`` to new, uncommitted data files and return their names."""
        return self._own.fill(rows.write.options(**options).parquet)

    def next_number(self) -> int:
        return 1 + max(
            (int(PurePosixPath(path).stem) for path in self._lists()), default=0
        )

    def commit(self, **manifest: Sequence[str]) -> None:
        """Commit the files as a new version, and expire this writer's files that no retained version references."""
        self._own_lists.publish(
            f"{self.path}/versions/{self.next_number():09d}.json", json.dumps(manifest)
        )
        self._own.keep_only(self._needed())

    def superseded(self) -> list[str]:
        """List data files from earlier runs that no retained version references. The table owner must delete them."""
        referenced_files = self._needed()
        paths = glob_paths(self.spark, f"{self.path}/data/*/part-*")
        return [
            path
            for path in paths
            if "/".join(path.split("/")[-2:]) not in referenced_files
        ]

    def _needed(self) -> set[str]:
        return {
            name
            for manifest in self._latest(self.kept_versions)
            for names in manifest.values()
            for name in names
        }

    def _latest(self, count: int) -> list[Version]:
        return [
            json.loads(read_text(self.spark, path)) for path in self._lists()[-count:]
        ]

    def _lists(self) -> list[str]:
        return sorted(glob_paths(self.spark, f"{self.path}/versions/*.json"))


class CopyOnWriteTable:
    """A table that applies updates and deletes by rewriting only the files that contain changed rows.

    The more tightly changed rows are clustered by ``order``, the fewer files are rewritten. Rewritten files preserve
    the sort order and size limit, so later changes are equally cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.files = FileSet(spark, path)
        self.schema = schema
        self.order = order
        self.rows_per_file = rows_per_file

    def exists(self) -> bool:
        return bool(self.files.current())

    def create(self, rows: DataFrame) -> None:
        """Create or replace the table with ``rows``."""
        self.files.commit(
            rows=self._write(
                rows.select(self.schema.names).repartitionByRange(*self.order)
            )
        )

    def read(self) -> DataFrame:
        return self._rows(self.files.current().get("rows", [])).drop("_file")

    def rewrite(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``transform_fn`` to all rows of the files that contain a row selected by ``filter_fn``.

        Returns those rows before and after the rewrite. Finding the files reads only the columns that ``filter_fn``
        uses, and skips data based on their statistics.
        """
        current_files = self.files.current().get("rows", [])
        affected_files = {
            name
            for (name,) in filter_fn(self._rows(current_files))
            .select("_file")
            .distinct()
            .collect()
        }
        before_df = self._rows(sorted(affected_files)).drop("_file")
        if not affected_files:
            return before_df, before_df
        new_files = self._write(transform_fn(before_df).select(self.schema.names))
        self.files.commit(
            rows=[name for name in current_files if name not in affected_files]
            + new_files
        )
        return before_df, self._rows(new_files).drop("_file")

    def _write(self, rows: DataFrame) -> list[str]:
        return self.files.write(
            rows.sortWithinPartitions(*self.order), maxRecordsPerFile=self.rows_per_file
        )

    def _rows(self, file_names: Iterable[str]) -> DataFrame:
        return self.files.read(file_names, self.schema)
