"""Readers for externally written Parquet with schema drift in column names and types.

For example, pandas stores timestamps in nanoseconds, writes integers as doubles when a value is
missing, and writes numbers as strings when a column contains a non-numeric value.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from clickmill.operators.frames import union_batches
from clickmill.operators.parsing import conform_to_schema, find_matching_fields
from clickmill.schemas import NOT_NUMERIC, STRING, build_schema
from clickmill.sources import files


def read_with_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    base_path: str | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read ``paths``, which may be partitions under ``base_path``, and conform them to ``schema``.

    With ``keep_others``, extra columns are kept after the declared ones. A numeric column that is
    non-numeric in any file, or missing from all files, is flagged ``NOT_NUMERIC`` in its metadata.
    """
    schema_groups = read_schema_groups(spark, paths, base_path)

    def get_extra_columns(df: DataFrame) -> list[str]:
        declared_columns = {
            match.name
            for name in schema.names
            for match in find_matching_fields(df.schema, name)
        }
        return [
            name for name in df.columns if keep_others and name not in declared_columns
        ]

    result_df = union_batches(
        *[conform_to_schema(df, schema, *get_extra_columns(df)) for df in schema_groups]
    )
    for field in schema:
        if isinstance(field.dataType, NumericType):
            source_fields = [
                match
                for df in schema_groups
                for match in find_matching_fields(df.schema, field.name)
            ]
            if not source_fields or not all(
                isinstance(match.dataType, NumericType) for match in source_fields
            ):
                result_df = result_df.withMetadata(field.name, {NOT_NUMERIC: True})
    return result_df


def read_schema_groups(
    spark: SparkSession,
    paths: Sequence[str],
    base_path: str | None = None,
    exact: bool = False,
) -> list[DataFrame]:
    """Read ``paths`` without casting, returning one DataFrame per group of compatible files.

    Schema merging is tried first. Files are grouped by their footer schemas only if merging fails,
    or if ``exact`` requires every file in a group to have the same columns.
    """
    # Spark can only read nanosecond timestamps as longs. Other files are unaffected.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    options = {"basePath": base_path} if base_path else {}
    if not exact:
        try:
            return [spark.read.options(**options).parquet(*paths, mergeSchema=True)]
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
    paths_by_schema = defaultdict(list)
    listing_df = (
        spark.read.schema(build_schema(unread=STRING))
        .options(**options)
        .parquet(*paths)
    )
    for path in sorted(map(unquote, listing_df.inputFiles())):
        paths_by_schema[files.read_parquet_footer_schema(spark, path)].append(path)
    return [
        spark.read.options(**options).parquet(*group_paths)
        for group_paths in paths_by_schema.values()
    ]
