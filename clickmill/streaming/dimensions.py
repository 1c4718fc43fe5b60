"""Streaming jobs that maintain the user and product dimension tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill import scratch
from clickmill.functions.times import utc_now
from clickmill.operators.cleaning import get_valid_events
from clickmill.operators.frames import create_literal_df
from clickmill.operators.joins import anti_join, bloom_prefilter
from clickmill.operators.products import merge_states, build_product_state
from clickmill.operators.profiles import distinct_user_ids, generate_synthetic_profiles
from clickmill.schemas import PRODUCT_STATE_SCHEMA, PRODUCT_SCHEMA, USER_SCHEMA
from clickmill.sources import files
from clickmill.sources.parquet_files import append_parquet, recover_pending_appends
from clickmill.sources.versions import MergeOnReadTable
from clickmill.streaming.runner import ONCE, Batch, Pace, start_stream


def stream_refresh_users(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    seed: int,
    today: date | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Append a synthetic profile for each new user in the incoming event files.

    Profiles are immutable. Ages are relative to ``today``, which defaults to the generation date.
    """

    def process_batch(batch: Batch) -> None:
        recover_pending_appends(spark, table)
        ids_df = scratch.checkpoint(distinct_user_ids(batch.raw))
        existing_df = bloom_prefilter(
            read_streamed_users(ids_df.sparkSession, table), ids_df, ids_df.count()
        )
        new_ids_df = scratch.checkpoint(anti_join(ids_df, existing_df, "id"))
        if not new_ids_df.isEmpty():
            append_parquet(
                generate_synthetic_profiles(
                    new_ids_df, seed, today or utc_now().date()
                ),
                table,
            )

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def read_streamed_users(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``stream_refresh_users``."""
    if not files.has_data(spark, table):
        return create_literal_df(spark, [], USER_SCHEMA)
    return spark.read.schema(USER_SCHEMA).parquet(table)


def stream_products(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    as_of: datetime | None = None,
    pace: Pace = ONCE,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Upsert products from incoming events. Late-arriving events never overwrite newer values."""
    product_table = MergeOnReadTable(spark, table, PRODUCT_STATE_SCHEMA, merge_states)

    def process_batch(batch: Batch) -> None:
        product_table.update(build_product_state(get_valid_events(batch.raw, as_of)))

    return start_stream(spark, source, process_batch, checkpoint, pace, multi_line)


def read_streamed_products(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``stream_products``."""
    state_df = MergeOnReadTable(spark, table, PRODUCT_STATE_SCHEMA, merge_states).read()
    return state_df.select(*PRODUCT_SCHEMA.names, "last_event_time")
