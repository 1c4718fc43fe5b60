"""Data-quality checks. Each counts violations independently, without dropping any rows."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, NumericType, StructType

from clickmill.functions import rules
from clickmill.functions.aggregates import count_duplicate_keys, total
from clickmill.functions.cells import is_missing_cell
from clickmill.functions.nested import field_paths, is_floating
from clickmill.functions.quoting import quote_identifier, sql_text
from clickmill.functions.rules import VALID_EVENT_TYPES
from clickmill.functions.times import date_parts
from clickmill.operators.cleaning import nan_to_null
from clickmill.operators.dedup import count_copies
from clickmill.operators.frames import create_literal_df
from clickmill.operators.parsing import parse_cell, parse_events
from clickmill.schemas import (
    DAY_PARTITION_COLUMNS,
    EVENT_SCHEMA,
    NOT_NUMERIC,
    STRING,
    build_schema,
)

Checks = dict[str, Column]


def missing_checks(schema: StructType, nested: bool = False) -> Checks:
    """Build a null-or-NaN check per column and, with ``nested``, per dotted field path."""
    checks = {}
    for path, data_type in field_paths(schema):
        if nested or len(path) == 1:
            name = quote_identifier(*path)
            nan_clause = f" OR isnan({name})" if is_floating(data_type) else ""
            checks[".".join(path)] = expr(f"{name} IS NULL{nan_clause}")
    return checks


def city_check(schema: StructType) -> Checks:
    """Flag profiles with no address, or with a null or empty city."""
    city = col("address.city") if "address" in schema.names else lit(None)
    return {"city_from_address": coalesce(city, lit("")) == ""}


def event_type_check(allowed_types: Collection[str] = VALID_EVENT_TYPES) -> Checks:
    """Flag events whose type is null or not in ``allowed_types``."""
    return {"invalid_event_type_count": ~rules.has_valid_type(allowed_types)}


def event_range_checks(as_of: datetime | None) -> Checks:
    """Flag prices <= 0, future timestamps and missing sessions. Null prices and timestamps pass."""
    return {
        "invalid_price_count": col("price") <= 0,
        "future_event_count": ~rules.is_not_future(as_of),
        "empty_session_count": ~rules.has_session(),
    }


def user_range_checks() -> Checks:
    """Flag non-null ages outside the plausible range."""
    return {"invalid_age_count": ~rules.has_plausible_age()}


def is_numeric(schema: StructType, column: str) -> bool:
    """Return whether ``column`` exists and is stored with a numeric type throughout the table."""
    if column not in schema.names or schema[column].metadata.get(NOT_NUMERIC):
        return False
    return isinstance(schema[column].dataType, NumericType)


def count_checks(df: DataFrame, checks: Mapping[str, Column], *keys: str) -> DataFrame:
    """Run ``checks`` in one pass, returning ``row_count`` and ``hits`` per ``keys`` and ``metric``."""
    counts = [count_if(check).alias(f"_{i}") for i, check in enumerate(checks.values())]
    stack_args = ", ".join(f"{sql_text(name)}, _{i}" for i, name in enumerate(checks))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *counts)
        .selectExpr(
            *keys, "row_count", f"stack({len(checks)}, {stack_args}) AS (metric, hits)"
        )
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Count missing values per column, including zero counts. Empty strings are not missing."""
    counts = count_checks(df, missing_checks(df.schema))
    return counts.selectExpr("metric AS column_name", "hits AS missing_count")


def profile_missing_city(users: DataFrame) -> DataFrame:
    """Return a single-row count of profiles with no city."""
    return count_checks(users, city_check(users.schema)).selectExpr(
        "hits AS missing_count"
    )


def profile_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a single-row count of exact duplicates. Three identical rows count as 2."""
    return count_copies(nan_to_null(df)).agg(
        total(col("copies") - 1).alias("surplus_rows")
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row count of rows that duplicate an earlier ``key`` value, including null."""
    return df.agg(count_duplicate_keys(key).alias("surplus_rows"))


def profile_event_types(
    events: DataFrame, allowed_types: Collection[str] = VALID_EVENT_TYPES
) -> DataFrame:
    """Count rows for each event type not in ``allowed_types``, including null."""
    invalid_events = events.filter(~rules.has_valid_type(allowed_types))
    return invalid_events.groupBy("event_type").agg(count("*").alias("row_count"))


def profile_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a ``not_numeric`` type flag for each of ``columns``."""
    flags = [(name, not is_numeric(df.schema, name)) for name in columns]
    return create_literal_df(
        df.sparkSession,
        flags,
        build_schema(column_name=STRING, not_numeric=BooleanType()),
    )


def profile_ranges(events: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Count invalid prices, future timestamps, missing sessions and out-of-range ages."""
    counts = count_checks(events, event_range_checks(as_of)).union(
        count_checks(users, user_range_checks())
    )
    return counts.selectExpr("metric", "hits AS row_count")


def missing_values_by_day(events: DataFrame) -> DataFrame:
    """Return the count and fraction of missing values per day partition and event column."""
    return count_checks(
        events, missing_checks(EVENT_SCHEMA), *DAY_PARTITION_COLUMNS
    ).selectExpr(
        *DAY_PARTITION_COLUMNS,
        "metric AS column_name",
        "row_count",
        "hits AS missing_count",
        "hits / row_count AS missing_share",
    )


def missing_user_fields(snapshots: DataFrame) -> DataFrame:
    """Count missing values per snapshot and field at any depth. A null parent counts as missing."""
    schema = snapshots.drop("snapshot_date").schema
    checks = missing_checks(schema, nested=True) | city_check(schema)
    counts = count_checks(snapshots, checks, "snapshot_date")
    return counts.selectExpr(
        "snapshot_date", "metric AS field_path", "hits AS missing_count"
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its ``surplus_copies``. NaN is treated as null."""
    duplicates = count_copies(nan_to_null(df)).filter(col("copies") > 1)
    return duplicates.select(*df.columns, (col("copies") - 1).alias("surplus_copies"))


def daily_quality_metrics(
    events: DataFrame,
    as_of: datetime,
    allowed_types: Collection[str] = VALID_EVENT_TYPES,
) -> DataFrame:
    """Count event check violations, mispartitioned rows and duplicates per day partition."""
    expected_parts = [
        part.alias(name) for name, part in date_parts(col("event_time")).items()
    ]
    wrong_partition = col("event_time").isNotNull() & (
        struct(*expected_parts) != struct(*DAY_PARTITION_COLUMNS)
    )
    checks = (
        event_type_check(allowed_types)
        | event_range_checks(as_of)
        | {"misfiled_count": wrong_partition}
    )
    copies = col("copies")
    return (
        count_copies(nan_to_null(events))
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            total(copies).alias("row_count"),
            *[total(copies, check).alias(name) for name, check in checks.items()],
            total(copies - 1).alias("duplicate_count"),
        )
    )


def load_quality_counts(
    raw_df: DataFrame,
    as_of: datetime | None,
    allowed_types: Collection[str] = VALID_EVENT_TYPES,
) -> DataFrame:
    """Count event check violations per ``load_date`` in a raw feed."""
    null_checks = {
        "missing_price_count": col("price").isNull(),
        "missing_time_count": col("event_time").isNull(),
    }
    checks = event_type_check(allowed_types) | null_checks | event_range_checks(as_of)
    counts = [count_if(check).alias(name) for name, check in checks.items()]
    events_by_load = parse_events(raw_df, "load_date").groupBy("load_date")
    return events_by_load.agg(count("*").alias("row_count"), *counts)


def profile_cell_types(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable raw cells per load and non-string event column."""

    def count_cells(name: str) -> Column:
        cell = col(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(is_missing_cell(cell)).alias("missing_count"),
            count(parse_cell(cell, EVENT_SCHEMA[name].dataType)).alias(
                "readable_count"
            ),
        )

    typed_columns = [field.name for field in EVENT_SCHEMA if field.dataType != STRING]
    unparseable_count = col("rows") - col("missing_count") - col("readable_count")
    return (
        raw_df.groupBy("load_date")
        .agg(
            count("*").alias("rows"),
            array(*map(count_cells, typed_columns)).alias("columns"),
        )
        .select("load_date", "rows", inline("columns"))
        .select(
            "load_date",
            "column_name",
            "missing_count",
            unparseable_count.alias("unreadable_count"),
            "readable_count",
            (unparseable_count > 0).alias("wrong_type"),
        )
    )
