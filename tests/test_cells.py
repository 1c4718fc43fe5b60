"""Tests for parsing cell values, CSV lines and JSON documents. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from clickmill.functions.cells import (
    coerce_numeric,
    parse_event_time,
    parse_integer,
    parse_text,
)
from clickmill.functions.labels import event_weight, normalize_event_type
from clickmill.operators.documents import parse_profiles, unreadable_documents
from clickmill.operators.parsing import conform_to_schema
from clickmill.operators.records import parse_records
from clickmill.schemas import EVENT_SCHEMA
from tests.builders import rows, table, values

# Each Hypothesis example triggers a Spark job, so batch a whole column of values per example.
columns = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def apply(spark, transform, cells) -> list:
    input_df = table(spark, "n int, cell string", *enumerate(cells))
    return [
        value
        for _, value in sorted(input_df.select("n", transform(col("cell"))).collect())
    ]


def assert_parses_as(spark, parser, expected: dict) -> None:
    assert dict(zip(expected, apply(spark, parser, expected), strict=True)) == expected


def test_parses_timestamps_as_utc(spark):
    noon = datetime(2025, 1, 10, 12)
    assert_parses_as(
        spark,
        parse_event_time,
        {
            "2025-01-10": datetime(2025, 1, 10),
            "  2025-01-10 12:00:00 ": noon,
            "2025-01-10T12:00:00Z": noon,
            "2025-01-10 12:00:00 UTC": noon,
            "2025-01-10 17:30:00+05:30": noon,
            "2025-01-10T11:30:00-00:30 ": noon,
            "2025-01-11T06:00:00+18:00": noon,
            "2025-01-10 12:00:00.5": noon.replace(microsecond=500_000),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "1582-10-10": datetime(1582, 10, 10),
            "0001-01-01": datetime.min,
        },
    )


def test_unsupported_formats_and_invalid_timestamps_parse_as_null(spark):
    assert_parses_as(
        spark,
        parse_event_time,
        dict.fromkeys(
            [
                None,
                "",
                "NULL",
                "now",
                "2025",
                "2025-1-10",
                "10/01/2025",
                "2025-02-29",
                "0000-01-01",
                "2025-01-10 12:00",
                "2025-01-10 24:00:00",
                "2025-01-10 12:00:60",
                "2025-01-10Z",
                "2025-01-10 12:00:00.1234567",
                "2025-01-10 12:00:00+18:01",
                "2025-01-10 12:00:00 CET",
                "2025-01-10\n",
                "\t2025-01-10",
            ]
        ),
    )


@columns
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-1080, 1080),
        ),
        min_size=30,
    )
)
def test_utc_offset_conversion_matches_python(spark, cases):
    aware_times = [
        time.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for time, offset in cases
    ]
    expected = [time.astimezone(UTC).replace(tzinfo=None) for time in aware_times]
    assert (
        apply(spark, parse_event_time, [time.isoformat() for time in aware_times])
        == expected
    )


def test_strict_mode_rejects_malformed_timestamps_but_allows_missing_values(spark):
    def parse_strict(cell):
        return parse_event_time(cell, strict=True)

    assert apply(spark, parse_strict, ["NA", None, "2025-01-10"]) == [
        None,
        None,
        datetime(2025, 1, 10),
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable event time: soon"):
        apply(spark, parse_strict, ["2025-01-10", "soon"])


def test_coerce_numeric_parses_valid_values_and_nulls_invalid_values(spark):
    invalid = [
        "1d",
        "1f",
        "0x1p3",
        "Infinity",
        "NaN",
        "1e999",
        "12,50",
        "$3",
        ".",
        "e5",
        "5\n",
    ]
    valid = {
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        " -1.5E+2 ": -150.0,
        "+007": 7.0,
        "1e-999": 0.0,
    }
    assert_parses_as(spark, coerce_numeric, valid | dict.fromkeys(invalid))


def test_parse_integer_parses_valid_values_and_nulls_invalid_values(spark):
    invalid = ["7.0", "7e0", "7L", "guest", "", "- 7", str(2**63), chr(0x0667)]
    valid = {"07": 7, " +7 ": 7, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    assert_parses_as(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_null_markers_require_exact_match(spark):
    unchanged = {text: text for text in (" ", " NA", "na", "Null", "unknown")}
    assert_parses_as(
        spark,
        parse_text,
        unchanged | dict.fromkeys([None, "", "NA", "#N/A N/A", "-1.#QNAN"]),
    )


def test_event_types_are_normalized_and_weighted(spark):
    padded = f"\t Add_To_Cart\xa0{chr(0x3000)}\n"
    assert_parses_as(
        spark, normalize_event_type, {padded: "add_to_cart", "A B": "a b", None: None}
    )
    assert_parses_as(
        spark, event_weight, {"purchase": 3, "cart": 2, "view": 1, "Cart": 1, None: 1}
    )
    assert_parses_as(
        spark,
        lambda event_type: event_weight(event_type, {"view": 5}, 0),
        {"view": 5, "cart": 0},
    )


def test_conform_to_schema_converts_zoned_timestamps_and_adds_missing_columns(spark):
    input_df = spark.sql(
        "SELECT TIMESTAMP '2024-11-03 04:15:00Z' AS event_time, 3 AS price, 1 AS x"
    )
    conformed_df = conform_to_schema(input_df, EVENT_SCHEMA)
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in EVENT_SCHEMA
    ]
    assert rows(conformed_df, "event_time", "price", "brand") == [
        (datetime(2024, 11, 3, 4, 15), 3.0, None)
    ]


def records(spark, *lines):
    numbered_lines = [("f.csv", line_no, text) for line_no, text in enumerate(lines)]
    lines_df = table(
        spark, "file_name string, line_no int, line string", *numbered_lines
    )
    parsed_df = parse_records(lines_df, ["a", "b"])
    return [tuple(row)[2:] for row in sorted(parsed_df.collect())]


def test_csv_fields_are_mapped_by_header(spark):
    assert records(
        spark, 'x,"b",a', "1,2,3", "", 'x,"b",a', "1,2", ' , ,""""', ',"1,2",\\'
    ) == [
        (False, "3", "2"),
        (False, None, "2"),
        (False, '"', " "),
        (False, "\\", "1,2"),
    ]


def test_invalid_quoting_and_extra_fields_are_flagged_as_malformed(spark):
    malformed_lines = ['"open,2', 'in"side,2', '"1"x,2', ' "1",2', "1,2,", '"1","2",""']
    assert records(spark, "a,b", *malformed_lines) == [(True, None, None)] * len(
        malformed_lines
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert records(spark, "a,b", '"' + 'x,""' * 200_000 + '",2') == [
        (False, 'x,"' * 200_000, "2")
    ]


@columns
@given(
    st.lists(st.tuples(*[st.text('a, "\\', max_size=5)] * 2), min_size=40),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, input_rows, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(input_rows)
    assert records(spark, "a,b", *buffer.getvalue().splitlines()) == [
        (False, *row) for row in input_rows
    ]


def documents(spark, *bodies):
    return table(spark, "export_id int, body string", *enumerate(bodies))


def test_type_mismatch_nulls_only_affected_field(spark):
    body = json.dumps(
        [
            {
                "age": "forty",
                "id": 1,
                "phone": 555,
                "role": "",
                "hair": "none",
                "height": 180,
            },
            {
                "id": "2",
                "age": 3,
                "phone": "555",
                "role": ["x"],
                "hair": {},
                "height": "NaN",
            },
        ]
    )
    profiles_df = parse_profiles(documents(spark, body))
    assert rows(
        profiles_df, "position", "id", "age", "phone", "role", "hair", "height"
    ) == [
        (0, 1, None, None, "", None, 180.0),
        (1, None, 3, "555", None, (None, None), None),
    ]


def test_only_json_objects_are_parsed_as_profiles(spark):
    body = (
        '[1, {"id": 1, "id": 2}, null, "{\\"id\\": 9}", [{"id": 8}], {"\\u0069d": 3}]'
    )
    assert values(parse_profiles(documents(spark, body)), "id") == [2, 3]
    assert unreadable_documents(documents(spark, body, "[]")).isEmpty()


def test_document_must_be_single_json_array(spark):
    one = '{"id": 1}'
    bodies = [
        None,
        "",
        one,
        f"[{one}",
        f"[{one}] x",
        f"[{one}]]",
        f"[{one}],[]",
        "[{'id': 1}]",
    ]
    assert parse_profiles(documents(spark, *bodies)).isEmpty()
    assert unreadable_documents(documents(spark, *bodies)).count() == len(bodies)
