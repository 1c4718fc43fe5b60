"""Test that streams match batch results regardless of batching, ordering, failures and replays."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, when

from clickmill.operators.cleaning import drop_partition_columns
from clickmill.operators.profiles import build_user_profiles
from clickmill.plans.features import run_encoding_fit
from clickmill.queries import streams
from clickmill.queries.tables import get_feature_input_paths, load
from clickmill.schemas import EVENT_SCHEMA, FEATURE_SCHEMA
from clickmill.sources import files
from clickmill.sources.days import read_event_partitions
from clickmill.sources.feed import write_feed
from clickmill.streaming import counts, dimensions, events
from clickmill.streaming.runner import Pace
from tests.builders import HEADER, NOW, data_file_mtimes, line, rows, values, write_file
from tests.compare import assert_same_table, run_sql
from tests.faults import Stopped, stopped_at
from tests.work import measure


@dataclass
class StreamCase:
    start: Callable
    read: Callable
    sql: str | None


def read_days(spark, table, schema=EVENT_SCHEMA):
    return drop_partition_columns(read_event_partitions(spark, table, schema=schema))


CASES = {
    "events": StreamCase(
        events.stream_ingest_events, read_days, streams.STREAM_INGEST_EVENTS_SQL
    ),
    "features": StreamCase(
        events.stream_event_features,
        partial(read_days, schema=FEATURE_SCHEMA),
        streams.STREAM_EVENT_FEATURES_SQL,
    ),
    "users": StreamCase(
        dimensions.stream_refresh_users, dimensions.read_streamed_users, None
    ),
    "products": StreamCase(
        dimensions.stream_products,
        dimensions.read_streamed_products,
        streams.STREAM_PRODUCTS_SQL,
    ),
    "quality": StreamCase(
        counts.stream_quality_counts,
        counts.read_quality_counts,
        streams.STREAM_QUALITY_COUNTS_SQL,
    ),
    "hourly": StreamCase(
        counts.stream_hourly_events,
        counts.read_hourly_events,
        streams.STREAM_HOURLY_EVENTS_SQL,
    ),
}


def fail_before_batch_commit(monkeypatch) -> None:
    """Inject a failure after a micro-batch is written but before its checkpoint commit."""
    for module in (events, dimensions, counts):

        def start_failing_stream(
            spark, source, write_batch, *args, original=module.start_stream
        ):
            def write_then_fail(batch):
                write_batch(batch)
                raise Stopped("Stopped before the commit")

            return original(spark, source, write_then_fail, *args)

        monkeypatch.setattr(module, "start_stream", start_failing_stream)


@pytest.mark.parametrize("name", CASES)
def test_output_is_exactly_once_across_failures_and_replays(
    spark, awkward_tables, folder, name
):
    case = CASES[name]
    raw_df = load(spark, awkward_tables, "raw_events")
    source = f"{folder}/feed"
    table = f"{folder}/table"
    settings = {"seed": 1, "today": NOW.date()} if name == "users" else {"as_of": NOW}
    if name == "features":
        extract_path, master_path = get_feature_input_paths(awkward_tables)
        run_encoding_fit(spark, extract_path, master_path, f"{folder}/encodings")
        settings |= {"products": master_path, "encodings": f"{folder}/encodings"}

    def run_stream() -> None:
        paths = {"source": source, "table": table, "checkpoint": f"{folder}/checkpoint"}
        case.start(spark, **paths, **settings).awaitTermination()

    # Split the input so that duplicate events and rows from the same load span the restarts.
    # One user appears only in the second half.
    split_id = when(col("user_id") == "6", 0).otherwise(
        monotonically_increasing_id() % 2
    )
    split_df = raw_df.withColumn("half", split_id)
    write_feed(split_df.filter("half = 1"), source)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="before the commit"
    ):
        fail_before_batch_commit(patch)
        run_stream()
    run_stream()
    write_feed(split_df.filter("half = 0"), source)
    with stopped_at(files, "mark_complete"):
        run_stream()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="before the commit"
    ):
        fail_before_batch_commit(patch)
        run_stream()
    run_stream()

    if case.sql:
        expected = run_sql(awkward_tables, case.sql)
    else:
        expected = build_user_profiles(raw_df, 1, NOW.date())
    assert_same_table(case.read(spark, table), expected)

    mtimes_before = data_file_mtimes(table)
    run_stream()
    assert data_file_mtimes(table) == mtimes_before


def test_running_stream_picks_up_new_files(spark, folder):
    source = f"{folder}/feed"
    table = f"{folder}/table"
    write_file(f"{source}/a.csv", HEADER, line(user_id=1))
    checkpoint = f"{folder}/progress"
    trigger = Pace(every="200 milliseconds")
    query = dimensions.stream_refresh_users(
        spark, source, table, checkpoint, seed=0, pace=trigger
    )
    try:
        query.processAllAvailable()
        staged_file = write_file(
            f"{folder}/b.csv", HEADER, line(user_id="01"), line(user_id=2)
        )
        files.move(spark, staged_file, f"{source}/b.csv")
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(dimensions.read_streamed_users(spark, table), "id") == [1, 2]


def test_batch_without_valid_events_produces_empty_output(spark, folder):
    source = f"{folder}/feed"
    write_file(f"{source}/a.csv", HEADER, line(price=0))
    for name in ("events", "products", "hourly"):
        table = f"{folder}/{name}"
        CASES[name].start(spark, source, table, f"{table}_progress").awaitTermination()
        assert CASES[name].read(spark, table).isEmpty()


@pytest.mark.parametrize("multi_line", [False, True])
def test_quarantines_only_unclosed_quote_record_and_accepts_reordered_header(
    spark, folder, multi_line
):
    source, table, quarantine = (
        f"{folder}/{name}" for name in ("feed", "table", "quarantine")
    )
    # Inject one synthetic malformed record.
    records = [line(user_id=n, brand='"open' if n == 1 else "Acme") for n in range(100)]
    write_file(f"{source}/load_date=2025-01-07/a.csv", HEADER, *records)
    write_file(
        f"{source}/b.csv",
        "price,event_time",
        "5,2025-01-01",
        "5.0,2025-01-01",
        "0,",
        "1,",
    )

    def run_stream() -> None:
        paths = source, table, quarantine, f"{folder}/progress"
        events.stream_deliveries(
            spark, *paths, NOW, Pace(None, 1), multi_line
        ).awaitTermination()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="before the commit"
    ):
        fail_before_batch_commit(patch)
        run_stream()
    run_stream()
    assert values(read_days(spark, table), "user_id") == [None, 0, *range(2, 100)]
    assert values(events.read_quarantine(spark, quarantine), "line") == [records[1]]
    assert rows(events.read_batch_reports(spark, quarantine).drop("batch")) == [
        (0, 1, 1, 1, 1),
        (1, 0, 0, 0, 99),
    ]


@pytest.mark.parametrize("name", ["events", "users", "products", "hourly"])
def test_incremental_batch_does_not_shuffle_or_rewrite_full_table(spark, folder, name):
    settings = {"seed": 1} if name == "users" else {}

    def ingest_batch(ids: range) -> None:
        records = [line(user_id=n, product_id=n) for n in ids]
        write_file(f"{folder}/feed/{ids[0]}.csv", HEADER, *records)
        paths = [f"{folder}/{subdir}" for subdir in ("feed", "table", "progress")]
        CASES[name].start(spark, *paths, **settings).awaitTermination()

    ingest_batch(range(20_000))
    metrics = measure(spark, lambda: ingest_batch(range(19_950, 20_050)))
    assert metrics.shuffled_rows < 2000 and metrics.written_rows <= 100
