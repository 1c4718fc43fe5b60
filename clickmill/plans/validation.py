"""Validation jobs: data quality checks, cleaning and reporting for the lake."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.rules import VALID_EVENT_TYPES, validation_rules
from clickmill.operators.accounting import rejected_rows
from clickmill.operators.cleaning import clean_users, drop_partition_columns
from clickmill.operators.dedup import dedup_keep_first
from clickmill.operators.frames import create_literal_df
from clickmill.operators.metering import MetricsObserver
from clickmill.operators.products import build_products
from clickmill.operators.profiling import profile_duplicate_keys
from clickmill.operators.quality import (
    cast_to_schema,
    audit_events,
    audit_products,
    audit_users,
)
from clickmill.operators.report import build_full_report
from clickmill.schemas import EVENT_SCHEMA, QUALITY_RESULT_SCHEMA
from clickmill.scratch import checkpoint
from clickmill.session import run_concurrently
from clickmill.sources import files
from clickmill.sources.csv_files import read_written_csv, write_csv
from clickmill.sources.days import read_event_partitions
from clickmill.sources.json_files import read_quality_results, write_quality_results
from clickmill.sources.lake import Lake
from clickmill.sources.outputs import Format, write_table
from clickmill.sources.parquet_files import write_parquet
from clickmill.sources.snapshots import read_latest_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationOutputs:
    """Output paths of a validation run, under its root directory."""

    root: str

    @property
    def events(self) -> str:
        """Path to the validated clickstream events."""
        return f"{self.root}/events"

    @property
    def users(self) -> str:
        """Path to the validated users."""
        return f"{self.root}/users"

    @property
    def products(self) -> str:
        """Path to the derived products."""
        return f"{self.root}/products"

    @property
    def results(self) -> str:
        """Path to the data quality results, stored as JSON."""
        return f"{self.root}/quality_results"


def run_validation(
    spark: SparkSession,
    lake: str | Lake,
    output: str,
    as_of: datetime,
    allowed: Collection[str] = VALID_EVENT_TYPES,
    file_format: Format = "text",
) -> DataFrame:
    """Validate all stored events and the latest user snapshot, and derive the products.

    Writes the three tables as CSV and then the quality results, which it also returns. Products
    come from all stored events, so one that validation rejects can still set a product's price.
    """
    lake = Lake.at(lake)
    files.require_input(spark, lake.events, "stored events")
    snapshot = read_latest_snapshot(spark, lake.users, keep_others=True)
    stored_events = read_event_partitions(spark, lake.events, keep_others=True)
    output_paths = ValidationOutputs(output)

    def write_events() -> list[Sequence]:
        audit = audit_events(stored_events, as_of, allowed)
        observer = MetricsObserver(audit.rows, audit.figures)
        valid_events = drop_partition_columns(
            observer.rows.filter("valid").drop("valid", "copies")
        )
        write_table(valid_events, output_paths.events, file_format)
        return [
            (section, audit.dataset, name, value)
            for (section, name), value in observer.read().items()
        ]

    def write_users() -> list[Sequence]:
        audit = audit_users(snapshot)
        write_table(clean_users(audit.rows), output_paths.users, file_format)
        return audit.results().collect()

    def write_products() -> list[Sequence]:
        audit = audit_products(
            checkpoint(build_products(cast_to_schema(stored_events, EVENT_SCHEMA)))
        )
        write_table(audit.rows, output_paths.products, file_format)
        return audit.results().collect()

    metrics = run_concurrently(spark, write_events, write_users, write_products)
    results = create_literal_df(
        spark, [row for rows in metrics for row in rows], QUALITY_RESULT_SCHEMA
    )
    write_quality_results(results, output_paths.results)
    return results


def run_quality_report(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Build a report from saved quality results and write it as a single CSV file."""
    files.require_no_overlap(spark, output, results)
    report = build_full_report(read_quality_results(spark, results))
    write_csv(report, output)
    return read_written_csv(spark, output, report.schema)


def run_quarantine(
    spark: SparkSession,
    lake: str | Lake,
    output: str,
    as_of: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    allowed: Collection[str] = VALID_EVENT_TYPES,
) -> DataFrame:
    """Copy the stored events that validation removes to ``output``, each with its reason.

    They are written as Parquet, which keeps their broken values exactly as they are.
    """
    lake = Lake.at(lake)
    files.require_input(spark, lake.events, "stored events")
    stored_events = read_event_partitions(spark, lake.events, first_day, last_day)
    return write_parquet(
        rejected_rows(stored_events, validation_rules(as_of, allowed)), output
    )


def clean_products(products: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on product id, keeping the first row by ``order_by``; log the number removed."""
    duplicate_count = (
        profile_duplicate_keys(products, "product_id").first().surplus_rows
    )
    log.info("Removed %d rows that repeat a product id", duplicate_count)
    return dedup_keep_first(products, ["product_id"], order_by)
