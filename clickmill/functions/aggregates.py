"""Shared aggregate expressions. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)


def row_weight(weight_col: str | None) -> Column:
    """Return the row's frequency weight from ``weight_col``, or 1 if no column is given."""
    return col(weight_col) if weight_col else lit(1)


def total(amount: Column, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(
        F.sum(amount if condition is None else when(condition, amount)), lit(0)
    )


def count_duplicate_keys(key: str) -> Column:
    """Return the row count minus the distinct ``key`` count. The struct makes null count once."""
    return count("*") - count_distinct(struct(key))


def latest_non_null(value_col: str, time_col: str) -> Column:
    """Return a struct with the latest non-null ``value`` and its timestamp, ``seen``.

    Null timestamps rank as latest and ties go to the greater value, so the result is independent
    of row order and duplicates.
    """
    ts, value = col(time_col), col(value_col)
    sort_key = struct(
        ts.isNull().alias("undated"), ts.alias("seen"), value.alias("value")
    )
    return F.max(when(value.isNotNull(), sort_key))
