"""Readers for job inputs in text or Parquet format."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from clickmill.operators.parsing import conform_to_schema, require_parseable_timestamps
from clickmill.operators.products import REQUIRED_EVENT_COLUMNS
from clickmill.operators.records import parse_records
from clickmill.schemas import (
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    LONG,
    PRODUCT_SCHEMA,
    USER_SCHEMA,
    build_schema,
    require_columns,
)
from clickmill.sources import files
from clickmill.sources.csv_files import read_csv_as_strings, read_written_csv
from clickmill.sources.feed import read_feed
from clickmill.sources.json_files import JsonLayout, read_documents, read_users_json
from clickmill.sources.stored import read_with_schema

# Sort key for the rows of a product master.
PRODUCT_MASTER_ORDER = ("row_no",)

_MAX_PARTITION_DEPTH = 3


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a (possibly partitioned) Parquet folder."""
    return path.rstrip("/").endswith(".parquet") or any(
        files.exists(spark, f"{path}/{'*=*/' * depth}*.parquet")
        for depth in range(_MAX_PARTITION_DEPTH + 1)
    )


def read_raw_events(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read untyped event records from CSV files (see ``feed``) or a Parquet archive of them.

    An archive stores either raw lines or parsed fields. All event fields of a ``malformed`` record
    are null.
    """
    files.require_input(spark, path, "raw events")
    if not is_parquet(spark, path):
        return read_feed(spark, path, multi_line)
    df = spark.read.parquet(path)
    if "line" in df.columns:
        return parse_records(df)
    return df.withColumn("malformed", lit(False))


def read_user_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read fetched JSON documents from files or a Parquet table (export_id, fetched_at, body)."""
    files.require_input(spark, path, "user documents")
    return (
        spark.read.parquet(path)
        if is_parquet(spark, path)
        else read_documents(spark, path)
    )


def read_events(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = REQUIRED_EVENT_COLUMNS,
    strict: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read typed events, raising an error that lists any missing ``required_columns``.

    Other columns are optional. With ``strict``, also fail fast on any timestamp that is present
    but unparseable.
    """
    df, is_text = _open_table(spark, path, required_columns, "events", multi_line)
    if strict:
        require_parseable_timestamps(df)
    return conform_to_schema(df, _prune_schema(EVENT_SCHEMA, df), markers=is_text)


def read_users(
    spark: SparkSession, path: str, json_layout: JsonLayout = "lines"
) -> DataFrame:
    """Read user profiles from JSON or Parquet."""
    files.require_input(spark, path, "user profiles")
    if is_parquet(spark, path):
        return read_with_schema(spark, [path], USER_SCHEMA)
    return read_users_json(spark, path, json_layout)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read a product master with a ``row_no`` sort key, derived from file order if missing."""
    df, is_text = _open_table(spark, path, PRODUCT_SCHEMA.names, "products")
    if "row_no" in df.columns:
        return conform_to_schema(
            df, build_schema(PRODUCT_SCHEMA, row_no=LONG), markers=is_text
        )
    row_id = monotonically_increasing_id().alias("row")
    sort_key = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    return conform_to_schema(
        df.withColumn("row_no", sort_key), PRODUCT_SCHEMA, "row_no", markers=is_text
    )


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table written by a feature job."""
    df, is_text = _open_table(spark, folder, FEATURE_COLUMNS, "features")
    return (
        read_written_csv(spark, folder, _prune_schema(FEATURE_SCHEMA, df))
        if is_text
        else df
    )


def _open_table(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str],
    dataset_name: str,
    multi_line: bool = True,
) -> tuple[DataFrame, bool]:
    """Read a table without casting, check its required columns and return ``(df, is_text)``."""
    files.require_input(spark, path, dataset_name)
    is_text = not is_parquet(spark, path)
    df = (
        read_csv_as_strings(spark, path, multi_line)
        if is_text
        else spark.read.parquet(path)
    )
    return require_columns(df, required_columns, dataset_name), is_text


def _prune_schema(schema: StructType, df: DataFrame) -> StructType:
    return StructType([field for field in schema if field.name in df.columns])
