"""Versioned storage for tables and models. New versions are written alongside the current one."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.operators.frames import create_literal_df
from clickmill.sources import files
from clickmill.sources.parquet_files import append_parquet


class VersionStore:
    """A store of ``version=N`` folders in which the latest complete version is current.

    An update can read the current version while writing the next, and a crash at any point leaves
    the current one readable. To limit storage in long-running streams, each writer retains the
    last ``keep`` versions it wrote. It never deletes versions created by other writers.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        self.spark = spark
        self._folder = folder
        self._keep = keep
        self._written: deque[files.OwnFolder] = deque()

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` if there is none."""
        return max(
            files.list_complete_folders(self.spark, f"{self._folder}/version=*"),
            default=None,
        )

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield a new, empty folder that becomes the current version if the block succeeds."""
        existing_versions = files.glob(self.spark, f"{self._folder}/version=*")
        version_number = (
            int(existing_versions[-1].rpartition("=")[2]) + 1
            if existing_versions
            else 0
        )
        with files.OwnFolder(
            self.spark, f"{self._folder}/version={version_number:010d}"
        ) as version:
            yield version.path
        files.mark_complete(self.spark, version.path)
        self._written.append(version)
        if len(self._written) > self._keep:
            self._written.popleft().remove()


class VersionedTable(VersionStore):
    """A Parquet table backed by a ``VersionStore``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keep: int = 3
    ):
        super().__init__(spark, folder, keep)
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        version_path = self.current()
        if version_path is None:
            return create_literal_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(version_path)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the new current version."""
        with self.next() as folder:
            df.select(*self._schema.names).write.mode("append").parquet(folder)


class MergeOnReadTable:
    """A table whose rows are combined by ``merge``, which must be order-independent and idempotent.

    Updates are appended, merged on read, and compacted once they are larger than the base table.
    The amortized cost of an update therefore depends on its own size rather than the table's.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._merged = VersionedTable(spark, folder, schema)

    def read(self) -> DataFrame:
        """Read the base table and merge in any pending updates."""
        version_path = self._merged.current()
        base_df = self._merged.read()
        if version_path is None or not files.has_data(
            self._spark, f"{version_path}/_updates/rows"
        ):
            return base_df
        updates_df = self._spark.read.schema(self._schema).parquet(
            f"{version_path}/_updates/rows"
        )
        return self._merge(base_df.union(updates_df))

    def update(self, updates_df: DataFrame) -> None:
        """Append ``updates_df``, whose rows must already be merged, and compact if needed."""
        version_path = self._merged.current()
        if version_path is None:
            self._merged.write(updates_df)
            return
        append_parquet(
            updates_df.select(*self._schema.names), f"{version_path}/_updates/rows"
        )
        if 2 * files.size(self._spark, f"{version_path}/_updates") > files.size(
            self._spark, version_path
        ):
            self._merged.write(self.read())
