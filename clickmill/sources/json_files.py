"""Readers and writers for JSON Lines, and readers for files containing one array of profiles."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    substr,
    when,
)
from pyspark.sql.types import StructType

from clickmill.functions.nested import finite_leaf, rewrite_leaves
from clickmill.operators.documents import is_malformed_body, parse_profiles
from clickmill.operators.json_arrays import split_arrays
from clickmill.schemas import QUALITY_RESULT_SCHEMA, USER_COLUMNS, USER_SCHEMA
from clickmill.sources import files

# One profile per line, or one array per file with snake_case or camelCase keys. Arrays may be any
# size. The "indented" layouts assume two-space indentation and are read without a shuffle.
JsonLayout = Literal[
    "lines",
    "arrays",
    "camel-case-arrays",
    "indented-arrays",
    "indented-camel-case-arrays",
]


def write_json(df: DataFrame, folder: str) -> None:
    """Write ``df`` as JSON Lines, replacing any previous output in ``folder``.

    Null fields are written explicitly. NaN and infinity, which JSON doesn't support, become null.
    """
    sanitized_df = df.selectExpr(*rewrite_leaves(df.schema, finite_leaf))
    with files.replacing_output(df.sparkSession, folder) as target:
        sanitized_df.write.mode("append").json(target, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType, dataset_name: str
) -> DataFrame:
    """Read the output of ``write_json``. A malformed line fails the read."""
    files.require_input(spark, path, dataset_name)
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: ``export_id`` (path), ``fetched_at`` (mtime) and ``body``."""
    files.require_input(spark, path, "user documents")
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("export_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def read_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON arrays in any layout as one ``body`` per object. Malformed JSON fails the read."""
    files.require_input(spark, path, "user documents")
    fragments_df = spark.read.text(path, lineSep="}", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("text"),
    )
    body = col("body")
    parse_error = raise_error(concat(lit("Not a JSON array: "), "file_name"))
    validated_body = when(is_malformed_body(body), parse_error).otherwise(body)
    return split_arrays(fragments_df).select(validated_body.alias("body"))


def read_indented_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON arrays with two-space indentation as one ``body`` per object.

    JSON strings can't contain unescaped newlines, so a closing brace at that indent always ends an
    array element, which makes the files splittable. A malformed fragment fails the read.
    """
    files.require_input(spark, path, "user documents")
    fragment = btrim("value", lit(" \r\n"))
    is_last = fragment.endswith("\n]") | (fragment == "[]")
    body = concat(lit("["), substr(fragment, lit(2)), when(is_last, "").otherwise("}]"))
    parse_error = raise_error(
        concat(lit("Not an indented JSON array: "), "_metadata.file_path")
    )
    fragments_df = spark.read.text(
        path, lineSep="\n  }", recursiveFileLookup=True
    ).filter(fragment != "]")
    return fragments_df.select(
        when(is_malformed_body(body), parse_error).otherwise(body).alias("body")
    )


def write_users_json(users: DataFrame, folder: str) -> None:
    """Write nested profiles, one per line."""
    write_json(users.select(*USER_COLUMNS), folder)


def read_users_json(
    spark: SparkSession, path: str, layout: JsonLayout = "lines"
) -> DataFrame:
    """Read nested profiles."""
    if layout == "lines":
        return read_json(spark, path, USER_SCHEMA, "user profiles")
    reader = read_indented_arrays if layout.startswith("indented") else read_arrays
    profiles_df = parse_profiles(reader(spark, path), camel_case="camel-case" in layout)
    return profiles_df.select(*USER_COLUMNS)


def write_quality_results(results: DataFrame, folder: str) -> None:
    """Write the data quality results as a single file, since there are only a few dozen metrics."""
    write_json(results.repartition(1), folder)


def read_quality_results(spark: SparkSession, path: str) -> DataFrame:
    """Read saved data quality results into a single partition to avoid downstream shuffles."""
    return read_json(spark, path, QUALITY_RESULT_SCHEMA, "validation results").coalesce(
        1
    )
