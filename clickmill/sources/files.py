"""File system utilities that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so paths resolve as in Spark: local, HDFS or object store.
Arbitrary caller-supplied paths are never deleted; only an ``OwnFolder`` can be removed.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import UTC, datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark ignores files whose names start with an underscore or a dot.
DATA_FILES = "[!_.]*"

# Empty marker file written next to CSV files whose fields may contain line breaks.
MULTI_LINE = "_MULTI_LINE"

_COMPLETE = "_SUCCESS"
_WRITER_FILES = (
    f"{{part-*,.*.crc,.spark-staging-*,_temporary,{_COMPLETE},{MULTI_LINE}}}"
)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _split_parent_and_name(spark: SparkSession, path: str) -> list[str]:
    return _qualify_path(spark, path).rsplit("/", 1)


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    statuses = _glob_statuses(spark, pattern)
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses))
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match ``pattern`` without fetching their names."""
    return len(_glob_statuses(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    return count(spark, pattern) > 0


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder containing entries that Spark would read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return exists(
        spark, f"{path}/{DATA_FILES}" if fs.isDirectory(hadoop_path) else path
    )


def require_input(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing or is a folder without data."""
    if not has_data(spark, path):
        raise FileNotFoundError(f"No {what} found at {path}")


def require_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains one of the ``inputs``."""
    for path in inputs:
        if f"{_qualify_path(spark, path)}/".startswith(
            f"{_qualify_path(spark, output)}/"
        ):
            raise ValueError(f"The output folder {output} holds the input {path}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_footer_schema(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's footer without triggering a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = _get_hadoop_handles(spark.sparkContext)[1]
    footer = parquet.ParquetFileReader.readFooter(
        hadoop_conf, _get_fs_and_path(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Ensure ``folder`` has a ``_SUCCESS`` marker, even if the output committer writes none."""
    touch(spark, f"{folder}/{_COMPLETE}")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match ``pattern`` and have a ``_SUCCESS`` marker."""
    return [path.rpartition("/")[0] for path in glob(spark, f"{pattern}/{_COMPLETE}")]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a ``target`` that doesn't exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _get_fs_and_path(spark, target)[1]
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_to_replaced(spark: SparkSession, folder: str) -> None:
    """Move ``folder`` into a sibling ``_replaced`` folder, which readers ignore."""
    parent, name = _split_parent_and_name(spark, folder)
    move(
        spark, folder, f"{parent}/_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty staging folder that replaces ``folder`` if the block succeeds.

    Existing content stays readable during the block and is untouched if it fails. On success, it
    is moved to ``_replaced``.
    """
    with OwnFolder(
        spark, f"{_split_parent_and_name(spark, folder)[0]}/_new-{uuid.uuid4().hex}"
    ) as staging:
        yield staging.path
    if exists(spark, folder):
        move_to_replaced(spark, folder)
    move(spark, staging.path, folder)


def replacing_output(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Return a context manager for overwriting a job's output, using ``replacing`` if needed.

    Raises ``FileExistsError`` if ``folder`` is a file or contains anything but previous output.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entry_count = count(spark, f"{folder}/*")
    if entry_count > count(spark, f"{folder}/{_WRITER_FILES}") or fs.isFile(
        hadoop_path
    ):
        raise FileExistsError(f"{folder} holds something other than earlier output")
    return replacing(spark, folder) if entry_count else nullcontext(folder)


class OwnFolder:
    """A folder created by this run. As a context manager, it is removed if the block fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        if exc_type:
            self.remove()

    def remove(self) -> None:
        """Remove the folder and its contents."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._system.deleteOnExit(self._location)
