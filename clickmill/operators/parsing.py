"""Parse and cast DataFrames to conform to a target schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, from_json, lit, struct, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from clickmill.functions.cells import (
    coerce_numeric,
    is_missing_cell,
    parse_event_time,
    parse_integer,
    parse_text,
)
from clickmill.functions.nested import is_floating
from clickmill.functions.quoting import quote_identifier
from clickmill.functions.times import from_nanoseconds, to_timestamp_ntz
from clickmill.operators.frames import with_columns_once
from clickmill.schemas import DOUBLE, EVENT_SCHEMA, STRING, TIME


class TimestampParseError(ValueError):
    """Raised when ``count`` of ``rows_read`` rows have a non-missing but unparseable timestamp."""

    def __init__(self, rows_read: int, count: int, example: str):
        super().__init__(
            f"{count} of {rows_read} event times are unreadable, such as {example!r}"
        )
        self.rows_read, self.count = rows_read, count


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a string cell as ``data_type``, returning null if it is missing or unparseable."""
    if data_type == STRING:
        return parse_text(cell)
    if data_type == TIME:
        return parse_event_time(cell)
    if data_type == DOUBLE:
        return coerce_numeric(cell)
    if isinstance(data_type, IntegralType):
        return parse_integer(cell).try_cast(data_type)
    if isinstance(data_type, StructType):
        return from_json(parse_text(cell), data_type)
    return parse_text(cell).try_cast(data_type)


def find_matching_fields(source_schema: StructType, name: str) -> list[StructField]:
    """Return the fields matching ``name`` or its camelCase form, e.g. firstName for first_name."""
    first, *rest = name.split("_")
    candidates = dict.fromkeys([name, first + "".join(map(str.title, rest))])
    return [
        source_schema[candidate]
        for candidate in candidates
        if candidate in source_schema.names
    ]


def coerce_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` to ``target_type``, or null on failure. Struct fields are matched by name."""
    if source_type == target_type:
        return value
    if source_type == STRING:
        return parse_cell(value, target_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = [
            resolve_field(value.getField, source_type, field).alias(field.name)
            for field in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, StructType) or isinstance(target_type, StructType):
        return lit(None).cast(target_type)
    if target_type == TIME and source_type == TimestampType():
        return to_timestamp_ntz(value)
    if target_type == TIME and isinstance(source_type, IntegralType):
        return from_nanoseconds(value)
    if isinstance(target_type, IntegralType) and is_floating(source_type):
        return when(value % 1 == 0, value.try_cast(target_type))
    return value.try_cast(target_type)


def resolve_field(
    get_column: Callable[[str], Column], source_schema: StructType, field: StructField
) -> Column:
    """Cast and coalesce the source fields matching ``field``. Return null if none match."""
    values = [
        coerce_value(
            get_column(source_field.name), source_field.dataType, field.dataType
        )
        for source_field in find_matching_fields(source_schema, field.name)
    ]
    return coalesce(*values) if values else lit(None).cast(field.dataType)


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str, markers: bool = False
) -> DataFrame:
    """Select the columns of ``schema``, cast to their declared types, followed by ``extra_columns``.

    Missing columns are filled with null, and strings are parsed where another type is declared.
    With ``markers``, empty strings and null markers such as ``NA`` in string columns become null.
    """
    source_schema = df.schema
    simple_exprs = {}
    parse_exprs = {}
    for field in schema:
        matches = [
            (match.name, match.dataType)
            for match in find_matching_fields(source_schema, field.name)
        ]
        if matches != [(field.name, field.dataType)]:
            exprs = (
                parse_exprs
                if any(dtype == STRING != field.dataType for _, dtype in matches)
                else simple_exprs
            )
            exprs[field.name] = resolve_field(
                lambda name: col(quote_identifier(name)), source_schema, field
            )
        elif markers and field.dataType == STRING:
            simple_exprs[field.name] = parse_text(col(field.name))
    df = df.withColumns(simple_exprs)
    return (with_columns_once(df, parse_exprs) if parse_exprs else df).select(
        *schema.names, *extra_columns
    )


def require_parseable_timestamps(events: DataFrame) -> None:
    """Raise ``TimestampParseError`` if any non-missing ``event_time`` string cannot be parsed."""
    if events.schema["event_time"].dataType != STRING:
        return
    cell = col("event_time")
    is_unparseable = ~is_missing_cell(cell) & parse_event_time(cell).isNull()
    row_count, error_count = events.agg(F.count("*"), count_if(is_unparseable)).first()
    if error_count:
        raise TimestampParseError(
            row_count, error_count, events.filter(is_unparseable).first().event_time
        )


def parse_events(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse a raw feed into the nine typed event columns, followed by ``extra_columns``."""
    return conform_to_schema(raw_df, EVENT_SCHEMA, *extra_columns, markers=True)


def parse_event_fields(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's raw and parsed event time, price and user id, for inspecting the parsing.

    With ``strict``, an unparseable timestamp fails the job.
    """
    return raw_df.select(
        col("event_time").alias("time_text"),
        col("price").alias("price_text"),
        col("user_id").alias("user_text"),
        parse_event_time(col("event_time"), strict).alias("event_time"),
        coerce_numeric(col("price")).alias("price"),
        parse_integer(col("user_id")).alias("user_id"),
    )
