"""Parse string cells into typed values.

Spark's casts are too permissive ("now" as a timestamp, "1d" as a number), so each parser validates
the format first. Missing or malformed cells become null. Parsing is independent of the session
and system time zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    make_dt_interval,
    raise_error,
    rtrim,
    substring,
    when,
)

from clickmill.functions.quoting import string_array_literal

# Missing-value markers used by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z| UTC|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = (
    rf"^ *+{_DATE_PATTERN}(?:[ T]{_TIME_OF_DAY_PATTERN}(?:{_TIMEZONE_PATTERN})?)? *+\z"
)
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"


def is_missing_cell(cell: Column) -> Column:
    """Check whether a cell is null, empty or a missing-value marker such as ``NA``."""
    return cell.isNull() | array_contains(string_array_literal(MISSING_MARKERS), cell)


def parse_text(cell: Column) -> Column:
    """Replace missing-value markers with null, preserving case and whitespace in other values."""
    return when(~array_contains(string_array_literal(MISSING_MARKERS), cell), cell)


def parse_event_time(cell: Column, strict: bool = False) -> Column:
    """Parse an ISO date or datetime to UTC. The time zone is ``Z``, ``UTC``, an offset or absent.

    With ``strict``, a non-missing but malformed cell fails the job instead of returning null.
    """
    # The cast keeps the wall-clock time and ignores the zone, so subtract the offset explicitly.
    tz_suffix = substring(rtrim(cell), -6, 6)
    sign = substring(tz_suffix, 1, 1)
    minutes = substring(tz_suffix, 2, 2).cast("int") * 60 + substring(
        tz_suffix, 5, 2
    ).cast("int")
    has_offset = sign.isin("+", "-") & (substring(tz_suffix, 4, 1) == ":")
    offset = when(~has_offset, 0).when(sign == "-", -minutes).otherwise(minutes)
    utc = cell.try_cast("timestamp_ntz") - make_dt_interval(mins=offset)
    parsed = when(cell.rlike(_TIMESTAMP_PATTERN), utc)
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable event time: "), cell))
    return coalesce(parsed, when(~is_missing_cell(cell), parse_error))


def coerce_numeric(cell: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or null if invalid."""
    return when(cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double")))


def parse_integer(cell: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or null if invalid."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)
