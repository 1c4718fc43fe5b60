"""Generate small versions of the e-commerce tables in which nearly every row is an edge case.

All data is synthetic, including the personal details and the corrupted text.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from clickmill.queries.tables import SCHEMAS, path
from clickmill.schemas import DOUBLE, EVENT_COLUMNS, LONG, USER_SCHEMA

EVENT_TYPES = [
    *["page_view", "click", "add_to_cart", "purchase"] * 4,
    "view",
    "cart",
    "signup",
    "Purchase",
    " click",
    "\tCART\xa0",
    "",
    "NA",
    "\xc9RROR",
    None,
]
PRODUCT_IDS = (
    ["p1"] * 6 + [f"p{n}" for n in range(2, 16)] + ["P1", "p1 ", "", "null", None]
)
TEXTS = [
    "tools",
    "toys",
    "Toys",
    "unknown",
    "",
    " ",
    "NULL",
    None,
    None,
    'say "hi"',
    "a,b",
    "back\\",
    "two\nlines",
    "dos\r\nend",
    "#hash",
    "\U0001f600",
    chr(0xFF5E),
    "x" * 7000,
]
PRICES = [
    5.0,
    5.0,
    0.1 + 0.2,
    12.5,
    99.99,
    1e-7,
    1e15,
    0.0,
    -3.0,
    math.nan,
    math.inf,
    None,
]
USER_IDS = [1, 1, 1, 2, 3, 4, 5, 6, -7, 2**63 - 1, None]
SESSIONS = ["s1", "s1", "s2", "s3", "S1", " ", "", "None", None]
TIMES = [
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 28),
    datetime(2025, 1, 3, 23, 59, 59, 999999),
    datetime(2025, 1, 4),
    *[datetime(2025, 1, day, hour) for day in (5, 10, 11, 26) for hour in (0, 13, 23)],
    datetime(2025, 1, 25),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 0, 0, 0, 1),
    None,
]
TIME_TEXTS = [
    "2025-01-10",
    " 2025-01-10 13:00:00 ",
    "2025-01-10T13:00:00Z",
    "2025-01-10 13:00:00.000 UTC",
    "2025-01-11T01:00:00+02:00",
    "2025-01-31T19:00:00-05:00",
    "2025-01-10T18:00:00+18:00",
    "2025-01-10T18:00:00+18:01",
    "2025-02-30",
    "0000-01-01",
    "2025-01-10 24:00:00",
    "now",
    "2025-01-10 13:00",
    "2025-1-5",
    "2025-01-10 13:00:00.1234567",
    "2025-01-10Z",
    "",
    "NaN",
]
PRICE_TEXTS = [
    "5",
    "5.",
    " 5.0 ",
    "+.5e1",
    "1d",
    "12,50",
    "$3",
    "1e999",
    "0x10",
    "\t5",
    "N/A",
    ".",
]
ID_TEXTS = ["01", "+1", " 2 ", "1.0", "guest", str(2**63), "-0", "\t3", "<NA>"]


def write_tables(output_dir: str, seed: int = 5) -> None:
    """Write all seven tables to ``output_dir``."""
    dice = random.Random(seed)
    load_dates = [date(2025, 1, day) for day in (10, 11, 12, 20, 31)]
    snapshot_dates = [date(2024, 12, 1), date(2024, 12, 21), date(2025, 1, 10)]
    tables = {
        "event_lines": _random_lines(dice),
        "raw_events": [
            row | {"load_date": dice.choice(load_dates)}
            for row in _generate_with_duplicates(dice, _random_raw_event, 500)
        ],
        "stored_events": [
            _with_partition_columns(dice, row)
            for row in _generate_with_duplicates(dice, _random_event, 500)
        ],
        "event_extract": _generate_with_duplicates(dice, _random_event, 700),
        "product_master": [
            _random_product(dice, row_no) for row_no in dice.sample(range(99), 30)
        ],
        "user_snapshots": [
            row | {"snapshot_date": dice.choice(snapshot_dates)}
            for row in _generate_with_duplicates(dice, _random_profile, 24)
        ],
        "user_exports": _random_exports(dice),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, path(output_dir, name), write_statistics=False)


def _generate_with_duplicates(
    dice: random.Random, row_factory, count: int
) -> list[dict]:
    rows = [row_factory(dice) for _ in range(count)]
    return rows + dice.choices(rows, k=count // 2)


def _random_event(dice: random.Random) -> dict:
    choices = (
        TIMES,
        EVENT_TYPES,
        PRODUCT_IDS,
        ["1", "01", None],
        TEXTS,
        TEXTS,
        PRICES,
        USER_IDS,
        SESSIONS,
    )
    return dict(zip(EVENT_COLUMNS, map(dice.choice, choices), strict=True))


def _random_raw_event(dice: random.Random) -> dict:
    row = {
        name: None if value is None else str(value)
        for name, value in _random_event(dice).items()
    }
    for name, raw_values in dict(
        event_time=TIME_TEXTS, price=PRICE_TEXTS, user_id=ID_TEXTS
    ).items():
        if dice.random() < 0.35:
            row[name] = dice.choice(raw_values)
    return row


def _with_partition_columns(dice: random.Random, event: dict) -> dict:
    partition_date = (event["event_time"] or datetime(2025, 1, 10)) - timedelta(
        days=dice.random() < 0.1
    )
    return event | {
        "year": partition_date.year,
        "month": partition_date.month,
        "day": partition_date.day,
    }


def _random_product(dice: random.Random, row_no: int) -> dict:
    return {
        "row_no": row_no,
        "product_id": dice.choice(PRODUCT_IDS[5:] + [None]),
        "category_code": dice.choice(TEXTS),
        "brand": dice.choice(TEXTS),
        "price": dice.choice(
            [*PRICE_TEXTS, "0", "-4", "19.99", "250", "7.25", "1e3", None]
        ),
    }


def _random_lines(dice: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\n", "").replace("\r", "")
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text or "," in text or dice.random() < 0.1 else text

    layouts = [
        EVENT_COLUMNS,
        EVENT_COLUMNS[:-1],
        ("channel", *reversed(EVENT_COLUMNS)),
        ("Brand", " price", "price", "event_time"),
    ]
    files = {"only_header.csv": [",".join(EVENT_COLUMNS)]}
    for file_index, columns in enumerate(layouts):
        header = ",".join(map(format_csv_field, columns))
        valid = [
            ",".join(format_csv_field(row.get(name, "web")) for name in columns)
            for row in _generate_with_duplicates(dice, _random_raw_event, 60)
        ]
        malformed = [text[: dice.randrange(60)] for text in valid[:12]] + [
            "",
            " ",
            header,
            ",,,",
            valid[0] + ",",
            valid[1] + ",x",
            'a"b,c',
            '"a"b,c',
            ' "a",b',
            '"',
        ]
        files[f"events_{file_index}.csv"] = [
            header,
            *dice.sample(valid + malformed, len(valid + malformed)),
        ]
    rows = [
        {"file_name": name, "line_no": 3 + 2 * line_index, "line": text}
        for name, lines in files.items()
        for line_index, text in enumerate(lines)
    ]
    return dice.sample(rows, len(rows))


def _value(dice: random.Random, data_type: DataType, misfits: list):
    if dice.random() < 0.15:
        return dice.choice([None, *misfits])
    if isinstance(data_type, StructType):
        fields = [] if dice.random() < 0.1 else data_type
        return {field.name: _value(dice, field.dataType, misfits) for field in fields}
    if data_type == DOUBLE:
        non_finite_values = [] if misfits else [math.nan, math.inf]
        return dice.choice([170.25, 0.1 + 0.2, 80, -1e-9, *non_finite_values])
    if data_type == LONG:
        return dice.choice([-1, 0, 30, 30, 30, 100, 101])
    return dice.choice(
        ["Reno", "female", "", " ", "007", "~x", '{"a": "b\\"}', "\U0001f600", "NA"]
    )


def _random_profile(dice: random.Random, misfits: list | tuple = ()) -> dict:
    profile = {
        field.name: _value(dice, field.dataType, list(misfits)) for field in USER_SCHEMA
    }
    return profile | {
        "id": dice.choice(USER_IDS + ([11, 12, "1", 2**63] if misfits else []))
    }


def _random_exports(dice: random.Random) -> list[dict]:
    mistyped_values = [
        "forty",
        "NaN",
        7,
        1.5,
        True,
        [],
        [{"city": "Reno"}],
        {"lat": "north"},
    ]
    non_object_items = [None, 3, "text", '{"id": 99}', [{"id": 98}]]
    bodies = []
    for export_id in range(12):
        items = [
            _random_profile(dice, mistyped_values) | {"extra": [1]}
            for _ in range(dice.randrange(5))
        ]
        items += non_object_items if export_id % 4 == 0 else [{}]
        bodies.append(
            json.dumps(dice.sample(items, len(items)), indent=dice.choice([None, 2]))
        )
    bodies += [
        bodies[1],
        bodies[2][:-5],
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        '{"id": 1}',
        '[{"id": 1}] x',
        "[{'id': 1}]",
        '[{"id": 1}],[{"id": 2}]',
        '[{"id": 1}]]',
    ]
    return [
        {
            "export_id": export_id,
            "fetched_at": datetime(2025, 1, dice.choice([11, 12])),
            "body": body,
        }
        for export_id, body in enumerate(bodies)
    ]
