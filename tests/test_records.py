"""Test reassembly of multiline CSV records. The malformed input is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from clickmill.operators.records import join_quoted_lines
from clickmill.sources.feed import read_feed
from tests.builders import HEADER, line, rows, table, write_file
from tests.work import measure

LINES_SCHEMA = "file_name string, block bigint, line_no bigint, line string"
CELL_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",]*)"""
LINE_FRAGMENTS = (
    '"',
    '","',
    'a,"b',
    'c",d',
    'e","f',
    '5" x',
    "plain,1",
    "",
    '"g",h',
    'i""j',
    'k"l"m"',
)


def is_record(text: str) -> bool:
    return re.fullmatch(f"{CELL_PATTERN}(?:,{CELL_PATTERN})*", text) is not None


def assemble_records_sequentially(lines: list[str]) -> list[tuple[int, str]]:
    records, start_line = dict(enumerate(lines)), None
    for line_no, text in enumerate(lines):
        if text.count('"') % 2 == 0:
            continue
        if start_line is None or not is_record(f'"{text}'):
            start_line = line_no if is_record(f'{text}"') else None
            continue
        if is_record(merged := "\n".join(lines[start_line : line_no + 1])):
            records = {
                i: record
                for i, record in records.items()
                if not start_line < i <= line_no
            }
            records[start_line] = merged
        start_line = None
    return sorted(records.items())


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_records_do_not_depend_on_block_boundaries(spark, block_lines):
    rng = random.Random(0)
    files = {
        f"{n:03d}.csv": rng.choices(LINE_FRAGMENTS, k=rng.randint(1, 40))
        for n in range(200)
    }
    lines = [
        (name, line_no // block_lines, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    expected = [
        (name, *record)
        for name, texts in files.items()
        for record in assemble_records_sequentially(texts)
    ]
    actual = join_quoted_lines(table(spark, LINES_SCHEMA, *lines))
    assert rows(actual, "file_name", "line_no", "line") == expected


def test_large_multiline_file_does_not_cause_task_skew(spark, configure, folder):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    records = [line(user_id=n, brand='"two\nlines"') for n in range(10_000)]
    write_file(f"{folder}/large.csv", HEADER, *records)

    def read_records() -> None:
        multiline_df = read_feed(spark, folder, multi_line=True).filter(
            col("brand") == "two\nlines"
        )
        assert multiline_df.count() == len(records)

    assert measure(spark, read_records).skewed_rows < len(records) / 3
