"""Save and load fitted encodings, so that new data is encoded exactly like the training data."""

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from clickmill.operators.features import Encodings
from clickmill.operators.frames import create_literal_df, union_batches
from clickmill.operators.statistics import ColumnStats
from clickmill.schemas import DOUBLE, STRING, build_schema
from clickmill.sources.versions import VersionedTable

# Frequency encodings and price statistics share one table, so a refit replaces both atomically.
_ENCODING_SCHEMA = build_schema(column_name=STRING, value=STRING, encoded=DOUBLE)


def save_encodings(encodings: Encodings, folder: str) -> None:
    """Save fitted encodings as the current version in ``folder``."""
    spark = encodings.shares.sparkSession
    price_stats = [
        ("price", name, value) for name, value in asdict(encodings.price).items()
    ]
    encodings_df = union_batches(
        encodings.shares, create_literal_df(spark, price_stats, _ENCODING_SCHEMA)
    )
    VersionedTable(spark, folder, _ENCODING_SCHEMA).write(encodings_df)


def load_encodings(spark: SparkSession, folder: str) -> Encodings:
    """Load the latest encodings saved in ``folder``."""
    table = VersionedTable(spark, folder, _ENCODING_SCHEMA)
    if table.current() is None:
        raise FileNotFoundError(f"No saved encodings found at {folder}")
    encodings_df = table.read()
    is_price = col("column_name") == "price"
    price_stats = dict(
        encodings_df.filter(is_price).select("value", "encoded").collect()
    )
    return Encodings(encodings_df.filter(~is_price), ColumnStats(**price_stats))
