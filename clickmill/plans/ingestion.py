"""Raw event ingestion jobs: event cleaning and synthetic user profile generation."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from clickmill.functions.rules import ingestion_rules
from clickmill.operators.accounting import outcome_counts, aggregate_row_outcomes
from clickmill.operators.metering import MetricsObserver
from clickmill.operators.parsing import parse_events
from clickmill.operators.profiles import build_user_profiles
from clickmill.schemas import EVENT_COLUMNS
from clickmill.sources import files
from clickmill.sources.inputs import read_raw_events
from clickmill.sources.json_files import write_users_json
from clickmill.sources.outputs import Format, write_and_count, write_table


@dataclass(frozen=True)
class IngestCounts:
    """Record counts by outcome for an ingestion run. Each record is counted once."""

    malformed: int
    dropped_price: int
    dropped_time: int
    dropped_duplicate: int
    kept: int


def run_ingestion(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    file_format: Format = "text",
    multi_line: bool | None = None,
) -> IngestCounts:
    """Clean the raw events in ``source`` and write them to ``output`` (CSV by default).

    Valid events have a positive price and a timestamp no later than ``as_of``. They are
    deduplicated across all files, and the counts are collected in the same pass as the write.
    """
    files.require_no_overlap(spark, output, source)
    records = parse_events(read_raw_events(spark, source, multi_line), "malformed")
    rules = {"malformed": ~col("malformed"), **ingestion_rules(as_of)}
    observer = MetricsObserver(
        aggregate_row_outcomes(records, rules), outcome_counts(rules)
    )
    valid_events = observer.rows.filter(col("reason").isNull()).select(*EVENT_COLUMNS)
    write_table(valid_events, output, file_format)
    counts = observer.read()
    return IngestCounts(
        malformed=counts["malformed"],
        dropped_price=counts["price"],
        dropped_time=counts["event_time"],
        dropped_duplicate=counts["duplicate"],
        kept=counts["kept"],
    )


def run_user_profiles(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int,
    today: date,
    file_format: Format = "text",
    multi_line: bool | None = None,
) -> int:
    """Write a synthetic profile for each user in the raw events to ``output`` (JSON by default).

    Returns the number of users. Ages are relative to ``today``.
    """
    files.require_no_overlap(spark, output, source)
    profiles = build_user_profiles(
        read_raw_events(spark, source, multi_line), seed, today
    )
    return write_and_count(profiles, output, file_format, write_users_json)
