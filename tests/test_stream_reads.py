"""Test that streams read each input line only once. The malformed record is synthetic."""

import pytest

from clickmill.operators.features import Encodings
from clickmill.operators.statistics import ColumnStats
from clickmill.schemas import FEATURE_SCHEMA, PRODUCT_SCHEMA
from clickmill.sources.days import read_event_partitions
from clickmill.sources.encodings import save_encodings
from clickmill.streaming import events
from tests.builders import HEADER, NOW, line, rows, table, write_file
from tests.work import measure

LINES = [
    HEADER,
    *[line(user_id=1)] * 500,
    *[line(user_id="", product_id="")] * 2,
    "",
    line(user_id=2, brand='"two\n\nlines"'),
    line(user_id=3, price=0),
    line(user_id=4, brand='"open'),
]


@pytest.fixture
def settings(folder) -> dict:
    write_file(f"{folder}/feed/a.csv", *LINES)
    write_file(f"{folder}/feed/empty.csv")
    paths = {"source": "feed", "table": "table", "checkpoint": "progress"}
    paths = {name: f"{folder}/{path}" for name, path in paths.items()}
    return paths | {"as_of": NOW, "multi_line": True}


def test_ingestion_reads_each_line_once(spark, settings, caplog):
    metrics = measure(
        spark, lambda: events.stream_ingest_events(spark, **settings).awaitTermination()
    )
    output_df = read_event_partitions(spark, settings["table"])
    assert rows(output_df, "user_id", "product_id", "brand") == [
        (None, None, "Acme"),
        (1, "p1", "Acme"),
        (2, "p1", "two\n\nlines"),
    ]
    assert "has 1 malformed records" in caplog.text
    assert metrics.read_rows < 1.5 * len(LINES)


def test_feature_stream_reads_each_line_once_and_prunes_unused_columns(
    spark, folder, settings, monkeypatch
):
    settings |= {"products": f"{folder}/products", "encodings": f"{folder}/encodings"}
    table(spark, PRODUCT_SCHEMA, ("p1", "tools", "Own", 8.0)).write.parquet(
        settings["products"]
    )
    frequencies_df = table(
        spark, "column_name string, value string, encoded double", ("brand", "Own", 0.5)
    )
    save_encodings(
        Encodings(frequencies_df, ColumnStats(1.0, 2.0, 9.0)), settings["encodings"]
    )
    checkpointed_columns = set()
    original_checkpoint = type(frequencies_df).checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    def run_stream() -> None:
        events.stream_event_features(spark, **settings).awaitTermination()

    monkeypatch.setattr(type(frequencies_df), "checkpoint", checkpoint_spy)
    assert measure(spark, run_stream).read_rows < 1.5 * len(LINES)
    assert (
        "user_id" in checkpointed_columns and "category_id" not in checkpointed_columns
    )
    output_df = read_event_partitions(spark, settings["table"], schema=FEATURE_SCHEMA)
    assert rows(output_df, "user_id", "brand", "brand_encoded", "price") == [
        (None, "unknown", 0.0, 2.0),
        (1, "Own", 0.5, 8.0),
        (2, "Own", 0.5, 8.0),
    ]
