"""Tests for CSV and JSON round trips and safe directory handling. Malformed data is synthetic."""

import gzip
import json
import math
import random
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import DateType

from clickmill import scratch
from clickmill.queries.tables import load
from clickmill.schemas import EVENT_SCHEMA, RAW_EVENT_SCHEMA, USER_SCHEMA, build_schema
from clickmill.sources.csv_files import read_csv, read_written_csv, write_csv
from clickmill.sources.feed import read_feed, write_feed
from clickmill.sources.json_files import read_users_json, write_users_json
from clickmill.sources.versions import VersionedTable
from tests.builders import (
    HEADER,
    data_file_mtimes,
    events,
    line,
    rows,
    table,
    users,
    values,
    write_file,
)
from tests.compare import assert_same_table


def test_csv_round_trip_preserves_strings_doubles_and_timestamps(spark, folder):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\0",
        "NA",
        "\xe9",
        "\U0001f600",
    ]

    def random_string() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    timestamps = [datetime.min, datetime.max, datetime(2024, 3, 10, 2, 30, 0, 1), None]
    records = [
        (
            random_string(),
            rng.random() * 10 ** rng.randint(-300, 300),
            rng.choice(timestamps),
            random_string(),
        )
        for _ in range(3000)
    ]
    input_df = table(
        spark, "a string, x double, t timestamp_ntz, z string", *records, (None,) * 4
    )
    write_csv(input_df, folder)
    assert rows(read_written_csv(spark, folder, input_df.schema)) == rows(input_df)


def test_csv_output_is_readable_by_pandas(spark, folder):
    write_csv(events(spark, {"brand": ' "A", \\ and\nB'}), folder)
    (filename,) = data_file_mtimes(folder)
    pandas_df = pd.read_csv(Path(folder, filename))
    assert list(pandas_df.columns) == EVENT_SCHEMA.names and list(pandas_df.brand) == [
        ' "A", \\ and\nB'
    ]


def test_read_csv_maps_columns_by_header_name(spark, folder):
    write_file(
        f"{folder}/a.csv", "price,extra,brand", "1d,x,NA", "2.5,y, B ", end="\r\n"
    )
    assert rows(read_csv(spark, folder, EVENT_SCHEMA), "price", "brand", "user_id") == [
        (None, None, None),
        (2.5, " B ", None),
    ]


def test_read_csv_rejects_mismatched_headers(spark, folder):
    write_file(f"{folder}/a.csv", "price,user_id", "1,2")
    write_file(f"{folder}/b.csv", "user_id,price", "2,1")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, folder, EVENT_SCHEMA).collect()


def test_read_csv_handles_multiline_file_larger_than_partition_size(
    spark, configure, folder
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    edge_cases = {
        "category_code": '5" disk',
        "brand": '"two\nlines"',
        "user_session": '7" x',
    }
    write_file(
        f"{folder}/a.csv", HEADER, *[line(user_id=n, **edge_cases) for n in range(300)]
    )
    assert rows(read_csv(spark, folder, EVENT_SCHEMA), "user_id", "brand", "price") == [
        (n, "two\nlines", 5.0) for n in range(300)
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    records = [line(user_id=n, brand='"A ""B"", C"') for n in range(300)]
    write_file(f"{folder}/a.csv", HEADER, *records)
    result_df = read_csv(spark, folder, EVENT_SCHEMA, multi_line=False)
    assert result_df.rdd.getNumPartitions() > 1
    assert rows(result_df, "user_id", "brand") == [(n, 'A "B", C') for n in range(300)]


def test_csv_round_trip_preserves_nested_columns_as_json(spark, folder):
    users_df = users(
        spark, {"id": 1, "company": {"address": {"city": 'A "B", C'}}, "hair": {}}
    )
    write_csv(users_df, folder)
    assert_same_table(read_csv(spark, folder, USER_SCHEMA), users_df)


def test_read_feed_applies_headers_to_split_and_compressed_files(
    spark, configure, folder
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    bom_header = chr(0xFEFF) + HEADER
    records = [line(user_id=n) for n in range(300)]
    write_file(f"{folder}/big.csv", bom_header, *records, end="\r\n")
    Path(folder, "small.csv.gz").write_bytes(
        gzip.compress(b"user_id,event_time\n300,2025-01-01\n")
    )
    feed_df = read_feed(spark, folder).dropna(subset="event_time")
    assert feed_df.rdd.getNumPartitions() > 5
    assert sorted(map(int, values(feed_df, "user_id"))) == list(range(301))


def test_feed_round_trip_preserves_values_and_load_date(spark, awkward_tables, folder):
    raw_df = load(spark, awkward_tables, "raw_events").replace("", None)
    write_feed(raw_df, folder)
    assert_same_table(
        read_feed(spark, folder).select(*raw_df.columns).replace("", None), raw_df
    )


def test_feed_round_trip_preserves_quotes_and_line_breaks(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\n", "\r", "\r\n", "a"]
    records = [
        (
            *["".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in EVENT_SCHEMA],
            date(2025, 1, 1),
        )
        for _ in range(2000)
    ]
    raw_df = table(
        spark, build_schema(RAW_EVENT_SCHEMA, load_date=DateType()), *records
    )
    write_feed(raw_df, folder)
    assert rows(read_feed(spark, folder), *raw_df.columns) == rows(raw_df)


def test_load_date_defaults_to_file_arrival_date(spark, folder):
    write_file(f"{folder}/a.csv", HEADER, line())
    (load_date,) = values(read_feed(spark, folder), "load_date")
    assert abs(load_date - date.today()).days <= 1


def test_json_output_is_standard_and_keeps_null_fields(spark, folder):
    write_users_json(
        users(spark, {"id": 2**63 - 1, "height": math.nan, "hair": {}}), folder
    )
    (filename,) = data_file_mtimes(folder)
    profile = json.loads(Path(folder, filename).read_text(), parse_constant=pytest.fail)
    assert list(profile) == USER_SCHEMA.names and profile["id"] == 2**63 - 1
    assert [profile[key] for key in ("height", "bank", "hair")] == [
        None,
        None,
        {"color": None, "type": None},
    ]


def test_json_arrays_require_explicit_layout(spark, folder):
    write_file(f"{folder}/users.json", json.dumps([{"id": 1}, {"id": 2}], indent=2))
    assert values(read_users_json(spark, folder, "arrays"), "id") == [1, 2]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_users_json(spark, folder).collect()


def test_camel_case_layout_maps_keys_to_snake_case(spark, folder):
    write_file(
        f"{folder}/users.json", '[{"firstName": "Ada", "address": {"stateCode": "UT"}}]'
    )
    for layout, expected in {
        "camel-case-arrays": ("Ada", "UT"),
        "arrays": (None, None),
    }.items():
        users_df = read_users_json(spark, folder, layout)
        assert rows(users_df, "first_name", "address.state_code") == [expected]


def test_indented_json_array_is_split_across_partitions(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    profiles = [
        {"id": n, "firstName": "a\n  }", "hair": {"type": "]"}} for n in range(300)
    ]
    text = json.dumps([{}, *profiles, {}], indent=2)
    write_file(f"{folder}/users.json", *text.split("\n"), end="\r\n")
    write_file(f"{folder}/none.json", "[]")
    split_df = read_users_json(spark, folder, "indented-camel-case-arrays")
    assert split_df.rdd.getNumPartitions() > 5 and split_df.count() == 302
    assert_same_table(split_df, read_users_json(spark, folder, "camel-case-arrays"))
    write_file(f"{folder}/cut.json", text[:40])
    with pytest.raises(Exception, match="Not an indented JSON array.*cut.json"):
        read_users_json(spark, folder, "indented-arrays").collect()


def test_write_csv_overwrites_only_previous_output(spark, folder):
    write_csv(events(spark, {"user_id": 1}), f"{folder}/out")
    write_csv(events(spark, {"user_id": 2}), f"{folder}/out")
    assert values(read_csv(spark, f"{folder}/out", EVENT_SCHEMA), "user_id") == [2]
    (backup_dir,) = Path(folder, "_replaced").iterdir()
    assert values(read_csv(spark, str(backup_dir), EVENT_SCHEMA), "user_id") == [1]

    unrelated_file = write_file(f"{folder}/mine/notes.txt", "keep me")
    for target in (folder, f"{folder}/mine", unrelated_file):
        with pytest.raises(FileExistsError):
            write_csv(events(spark, {}), target)
    assert Path(unrelated_file).exists()


def test_failed_overwrite_preserves_previous_output(spark, folder):
    write_csv(events(spark, {}), f"{folder}/out")
    initial_mtimes = data_file_mtimes(folder)
    with pytest.raises(Exception, match="stopped"):
        write_csv(
            spark.range(2).filter(raise_error("stopped").isNull()), f"{folder}/out"
        )
    assert data_file_mtimes(folder) == initial_mtimes
    assert [path.name for path in Path(folder).iterdir()] == ["out"]


def test_failed_write_preserves_current_version(spark, folder):
    schema = spark.range(1).schema
    versioned_table = VersionedTable(spark, folder, schema)
    assert versioned_table.read().isEmpty()
    versioned_table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        versioned_table.write(spark.range(2).filter(raise_error("stopped").isNull()))
    assert values(VersionedTable(spark, folder, schema).read(), "id") == [0, 1]
    versioned_table.write(versioned_table.read().selectExpr("id + 1 AS id"))
    assert values(versioned_table.read(), "id") == [1, 2]


def test_writer_removes_only_its_own_old_versions(spark, folder):
    schema = spark.range(1).schema
    VersionedTable(spark, folder, schema).write(spark.range(1))
    second_writer = VersionedTable(spark, folder, schema, keep=2)
    for _ in range(4):
        second_writer.write(spark.range(1))
    assert sorted(int(path.name[-1]) for path in Path(folder).iterdir()) == [0, 3, 4]


def test_scratch_folders_are_created_under_shared_folder(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_shared_folder(spark)
    first_dir, second_dir = (
        scratch.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and shared_dir in first_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "test")
