"""Date and time helpers for event timestamps, which are stored as ``timestamp_ntz`` in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    dayofmonth,
    get,
    lit,
    lpad,
    make_dt_interval,
    month,
    pmod,
    timestamp_add,
    unix_micros,
    weekday,
    when,
    year,
)

from clickmill.functions.quoting import string_array_literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def to_timestamp_ntz(ts: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(ts), epoch)


def from_nanoseconds(count: Column) -> Column:
    """Convert Unix epoch nanoseconds to ``timestamp_ntz``, rounding down to the microsecond."""
    micros = call_function("div", count - pmod(count, lit(1000)), lit(1000))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def instant(dt: datetime | None) -> Column:
    """Convert ``dt`` to a UTC ``timestamp_ntz`` literal. Plain ``lit`` would apply the local zone.

    If ``dt`` is None, use the start time of the current query or streaming micro-batch.
    """
    if dt is None:
        return to_timestamp_ntz(current_timestamp())
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def date_parts(ts: Column) -> dict[str, Column]:
    """Return the lake's ``year``, ``month`` and ``day`` partition columns."""
    return {"year": year(ts), "month": month(ts), "day": dayofmonth(ts)}


def zero_pad(number: Column, width: int) -> Column:
    """Format an integer as a string, zero-padded to at least ``width`` digits if non-negative."""
    digits = number.cast("string")
    return when(number.between(0, 10**width - 1), lpad(digits, width, "0")).otherwise(
        digits
    )


def hour_of_day(ts: Column) -> Column:
    """Extract the hour, from 0 to 23."""
    return F.hour(ts).cast("tinyint")


def scale_hour(hour: Column) -> Column:
    """Scale the hour to [0, 1] using fixed bounds rather than the observed range."""
    return hour / 23.0


def hour_start(ts: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=F.hour(ts))


def weekday_name(ts: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(string_array_literal(WEEKDAYS), weekday(ts))


def time_features(ts: Column) -> dict[str, Column]:
    """Return the ``day_of_week``, ``hour_of_day`` and ``hour_normalized`` feature columns."""
    hour = hour_of_day(ts)
    return {
        "day_of_week": weekday_name(ts),
        "hour_of_day": hour,
        "hour_normalized": scale_hour(hour),
    }
