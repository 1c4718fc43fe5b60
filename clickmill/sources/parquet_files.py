"""Staged Parquet writes with crash recovery.

New rows are written to a hidden staging folder inside the table, then moved into place. A failure
during staging leaves the table unchanged. A commit interrupted during the move is completed by the
next writer. Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files

_STAGING_DIR = "_staging"
_REPLACEMENTS_DIR = "_replacements"


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Replace any previous output in ``folder`` with ``df``, and return the written table."""
    with files.replacing_output(df.sparkSession, folder) as target:
        df.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_parquet(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to ``table``. Each new partition is committed with a single rename."""
    _write_staged(df, table, partition_by, _STAGING_DIR)


def replace_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str], max_records_per_file: int
) -> None:
    """Overwrite the partitions present in ``df``, moving their old files to ``_replaced``."""
    _write_staged(
        df,
        table,
        partition_by,
        _REPLACEMENTS_DIR,
        maxRecordsPerFile=max_records_per_file,
    )


def recover_pending_appends(
    spark: SparkSession, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Complete interrupted commits. Call this before checking what is missing from ``table``."""
    for staging_dir in (_REPLACEMENTS_DIR, _STAGING_DIR):
        for staging_path in files.list_complete_folders(
            spark, f"{table}/{staging_dir}/*"
        ):
            _commit_staged_partitions(
                spark,
                staging_path,
                table,
                len(partition_by),
                staging_dir == _REPLACEMENTS_DIR,
            )


def _write_staged(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    staging_dir: str,
    **options: int,
) -> None:
    spark = df.sparkSession
    with files.OwnFolder(spark, f"{table}/{staging_dir}/{uuid.uuid4().hex}") as staging:
        df.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
            staging.path
        )
    files.mark_complete(spark, staging.path)
    _commit_staged_partitions(
        spark, staging.path, table, len(partition_by), staging_dir == _REPLACEMENTS_DIR
    )
    staging.remove()


def _commit_staged_partitions(
    spark: SparkSession, staging_path: str, table: str, depth: int, overwrite: bool
) -> None:
    for folder in files.glob(spark, staging_path + "/*=*" * depth):
        parts = folder.split("/")
        target = "/".join([table, *parts[len(parts) - depth :]])
        if overwrite and files.exists(spark, target):
            files.move_to_replaced(spark, target)
        if not files.exists(spark, target):
            files.move(spark, folder, target)
            continue
        for path in files.glob(spark, f"{folder}/{files.DATA_FILES}"):
            files.move(spark, path, f"{target}/{path.rpartition('/')[2]}")
