"""Read and write the CSV files that jobs exchange: header row, commas and doubled quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

from clickmill.functions.nested import finite_leaf, rewrite_leaves
from clickmill.operators.parsing import conform_to_schema
from clickmill.sources import files

# By default Spark trims values, escapes with backslashes and truncates timestamps to milliseconds.
# Multi-line CSV files aren't splittable (one task reads each), so cap the records per file.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 250_000,
}

# Quoted fields may contain line breaks, and a header mismatch fails the read. Unless
# charToEscapeQuoteEscaping is set to the quote, the parser uses NUL and strips it from the data.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "enforceSchema": False,
}

# A Unicode non-character, used as the null marker to distinguish "" from a null field.
_NULL_SENTINEL = chr(0xFFFF)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV, overwriting any previous output in ``folder``.

    Nested columns are serialized as JSON. NaN and infinite values are written as empty fields.
    """
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = df.selectExpr(*rewrite_leaves(df.schema, finite_leaf)).withColumns(
        {name: to_json(name, {"ignoreNullFields": "false"}) for name in nested_columns}
    )
    with files.replacing_output(df.sparkSession, folder) as target:
        flat_df.write.mode("append").options(**WRITE_OPTIONS).csv(target)
        files.touch(df.sparkSession, f"{target}/{files.MULTI_LINE}")


def read_csv_as_strings(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a common header into string columns named after that header.

    Without ``multi_line``, fields can't contain line breaks and large files are split across tasks.
    """
    files.require_input(spark, path, "CSV files")
    return spark.read.options(**READ_OPTIONS).csv(path, multiLine=multi_line)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files by header name into ``schema``. Missing and unparseable values become null."""
    return conform_to_schema(
        read_csv_as_strings(spark, path, multi_line), schema, markers=True
    )


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back a flat table written by ``write_csv`` losslessly: "" and "NA" remain strings."""
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    return reader.csv(folder, nullValue=_NULL_SENTINEL, mode="FAILFAST")
