"""Scratch storage for intermediate data, shared by all executors and resilient to executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clickmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/clickmill-{purpose}-{uuid.uuid4().hex}"
    files.OwnFolder(spark, folder).remove_at_exit()
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that multiple actions don't recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
