"""Builders for small test inputs. All users, products and sessions are synthetic."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.operators.frames import create_literal_df
from clickmill.schemas import EVENT_COLUMNS, EVENT_SCHEMA, USER_SCHEMA

NOW = datetime(2025, 2, 1)
HEADER = ",".join(EVENT_COLUMNS)

_DEFAULT_EVENT = {
    "event_time": datetime(2025, 1, 6, 12),
    "event_type": "click",
    "product_id": "p1",
    "category_id": "1",
    "category_code": "tools",
    "brand": "Acme",
    "price": 5.0,
    "user_id": 1,
    "user_session": "s1",
}


def january(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, minute)


def table(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, rows, struct_type)


def events(spark: SparkSession, *changes: dict) -> DataFrame:
    """Build one event per dict in ``changes``, overriding fields of a valid default event."""
    return create_literal_df(
        spark,
        [(_DEFAULT_EVENT | overrides).values() for overrides in changes],
        EVENT_SCHEMA,
    )


def users(spark: SparkSession, *profiles: dict) -> DataFrame:
    """Build one user row per profile, with ``age`` defaulting to 30."""
    rows = [
        [({"age": 30} | profile).get(name) for name in USER_SCHEMA.names]
        for profile in profiles
    ]
    return create_literal_df(spark, rows, USER_SCHEMA)


def line(**changes) -> str:
    """Return a valid default event as a CSV line, with the given fields overridden."""
    return ",".join(str(value) for value in (_DEFAULT_EVENT | changes).values())


def write_file(path: str, *lines: str, end: str = "\n") -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(text + end for text in lines).encode())
    return path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def data_file_mtimes(data_dir: str) -> dict[str, int]:
    """Return the mtime of each data file under ``data_dir``, to verify that none was rewritten."""
    relative_paths = (
        path.relative_to(data_dir)
        for path in Path(data_dir).rglob("*")
        if path.is_file()
    )
    data_files = (
        path
        for path in relative_paths
        if not any(part[0] in "_." for part in path.parts)
    )
    return {str(path): (data_dir / path).stat().st_mtime_ns for path in data_files}
