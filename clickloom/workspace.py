"""Storage for intermediate tables, and for job outputs when no output directory is given.

Everything is stored under ``spark.checkpoint.dir``, which is shared by all executors, so materialized
results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

COPY_BUFFER_BYTES = 1 << 20

# Codec for tables of similar text lines. The window of Spark's default codec is too small to find the repetition.
LINE_COMPRESSION = "zstd"

# Scratch directories created so far in the innermost ``materialize_and_clean_up`` or ``scratch_scope``.
_created_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    directory = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not directory:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="clickloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique directory path named after the job."""
    if output:
        return str(output).rstrip("/")
    return f"{shared_folder(spark)}/clickloom/outputs/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted no later than application exit."""
    directory = f"{shared_folder(spark)}/clickloom/scratch/{uuid.uuid4().hex}"
    filesystem, path = _get_filesystem_and_path(spark, directory)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _created_scratch_folders.get([]).append(directory)
    return directory


def materialize(
    rows: DataFrame, read_as: StructType | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, optionally with the schema ``read_as``.

    Unlike a cache, the table survives executor loss and gives readers column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(read_as or rows.schema).parquet(path)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the scratch directories that ``build`` created."""
    scratch_dirs: list[str] = []
    token = _created_scratch_folders.set(scratch_dirs)
    try:
        df = build()
    finally:
        _created_scratch_folders.reset(token)
    result = materialize(df)
    for directory in scratch_dirs:
        filesystem, path = _get_filesystem_and_path(df.sparkSession, directory)
        filesystem.delete(path, True)
    return result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in this context and delete them on exit."""
    token = _created_scratch_folders.set(scratch_dirs := [])
    try:
        yield
    finally:
        _created_scratch_folders.reset(token)
        for directory in scratch_dirs:
            filesystem, path = _get_filesystem_and_path(spark, directory)
            filesystem.delete(path, True)


class DataFolderManager:
    """Creates and tracks data directories under ``parent``, so that cleanup only deletes what it created."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made = {}

    def fill(self, write: Callable[[str], None]) -> list[str]:
        """Call ``write`` with a new directory path, and return the data file paths relative to the parent."""
        directory = uuid.uuid4().hex
        write(f"{self._parent}/{directory}")
        paths = glob_paths(self._spark, f"{self._parent}/{directory}/part-*")
        self._made[directory] = [
            f"{directory}/{path.rpartition('/')[2]}" for path in paths
        ]
        return list(self._made[directory])

    def keep_only(self, referenced_files: Collection[str]) -> None:
        for directory, file_names in list(self._made.items()):
            self._made[directory] = retained = [
                name for name in file_names if name in referenced_files
            ]
            for name in set(file_names) - set(retained) if retained else [directory]:
                filesystem, path = _get_filesystem_and_path(
                    self._spark, f"{self._parent}/{name}"
                )
                filesystem.delete(path, True)
            if not retained:
                del self._made[directory]


class RollingFilePublisher:
    """Publishes small files sequentially, retaining the latest ``kept``. Only deletes files that it published."""

    def __init__(self, spark: SparkSession, kept: int):
        self._spark = spark
        self._kept = kept
        self._made = []

    def publish(self, location: str, text: str) -> None:
        """Write a new file atomically."""
        filesystem, path = _get_filesystem_and_path(self._spark, location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(filesystem.create(temp_path, False)) as output_stream:
            output_stream.write(text.encode())
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise FileExistsError(f"another writer has made {location}")
        self._made.append(location)
        if len(self._made) > self._kept:
            filesystem, path = _get_filesystem_and_path(self._spark, self._made.pop(0))
            filesystem.delete(path, False)


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that Spark can read."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    matches = filesystem.globStatus(path) or []
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength() for status in matches
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that other libraries resolve it the same way as Spark."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def concatenate_files(
    spark: SparkSession, parts: Iterable[str], target: str, prefix: str = ""
) -> None:
    """Overwrite ``target`` with ``prefix`` followed by the contents of ``parts``, using constant memory."""
    filesystem, path = _get_filesystem_and_path(spark, target)
    with closing(filesystem.create(path, True)) as output_stream:
        output_stream.write(prefix.encode())
        for part in parts:
            filesystem, path = _get_filesystem_and_path(spark, part)
            with closing(filesystem.open(path)) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, COPY_BUFFER_BYTES
                )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
