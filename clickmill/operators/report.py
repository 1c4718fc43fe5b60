"""Format data-quality results as a human-readable report."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    nullif,
    try_divide,
    try_element_at,
    when,
)

from clickmill.functions.quoting import string_array_literal
from clickmill.operators.quality import DUPLICATES, MISSING, RANGES, ROWS, SCHEMA

# Section headings, in display order.
SECTION_TITLES = {
    ROWS: "Row Counts",
    MISSING: "Missing Values",
    DUPLICATES: "Duplicates",
    SCHEMA: "Schema Issues",
    RANGES: "Range and Format Issues",
}

# Display label for each metric.
METRIC_LABELS = {
    "events_original": "Total rows read",
    "users_original": "Total rows read",
    "events_cleaned": "Rows after cleaning",
    "users_cleaned": "Rows after cleaning",
    "rows_dropped": "Rows dropped",
    "products": "Total unique products",
    "events_full_duplicates": "Fully duplicate rows found",
    "users_duplicate_ids": "Duplicate user IDs found",
    "products_duplicate_ids": "Duplicate product IDs found",
    "invalid_event_type_count": "Invalid event types",
    "price_not_numeric": "Price not numeric",
    "age_not_numeric": "Age not numeric",
    "invalid_price_count": "Price <= 0",
    "future_event_count": "Future event_time",
    "empty_session_count": "Empty user_session",
    "invalid_age_count": "Age outside 0-100 range",
}

_DATASET_ORDER = ("events", "users", "products", "total")


def retention_summary(results: DataFrame) -> DataFrame:
    """Return rows read, kept and dropped, plus percent dropped, for events, users and their total."""
    metric, value = col("metric"), col("value")
    counts = results.filter(
        (col("section") == ROWS) & col("dataset").isin("events", "users")
    )
    rows_dropped = col("rows_read") - col("rows_kept")
    drop_percent = coalesce(
        bround(try_divide(rows_dropped * 100, col("rows_read")), 1), lit(0.0)
    )
    return (
        counts.withColumn("dataset", explode(array("dataset", lit("total"))))
        .groupBy("dataset")
        .agg(
            F.sum(when(metric.endswith("_original"), value)).alias("rows_read"),
            F.sum(when(metric.endswith("_cleaned"), value)).alias("rows_kept"),
        )
        .withColumns({"rows_dropped": rows_dropped, "drop_percent": drop_percent})
    )


def quality_report(results: DataFrame) -> DataFrame:
    """Build the report rows for each dataset, with section, item and value as display strings.

    Only columns with missing values are listed. Passing schema and range checks show "No" or
    "None found" instead of 0.
    """
    dropped_counts = (
        retention_summary(results)
        .filter(col("dataset") != "total")
        .selectExpr(
            f"'{ROWS}' AS section",
            "dataset",
            "'rows_dropped' AS metric",
            "rows_dropped AS value",
        )
    )
    section = col("section")
    metric = col("metric")
    value = col("value")
    is_issue = section.isin(SCHEMA, RANGES)
    display_value = (
        when(
            is_issue & metric.endswith("_not_numeric"),
            when(value > 0, "Yes").otherwise("No"),
        )
        .when(is_issue & (value == 0), "None found")
        .otherwise(value.cast("string"))
    )
    item = when(section == MISSING, metric).otherwise(
        _lookup_label(metric, METRIC_LABELS)
    )
    return (
        results.unionByName(dropped_counts)
        .filter((section != MISSING) | (value > 0))
        .select(
            "dataset",
            _lookup_label(section, SECTION_TITLES).alias("section"),
            item.alias("item"),
            display_value.alias("value"),
        )
    )


def build_full_report(results: DataFrame) -> DataFrame:
    """Build the full report in display order: each dataset's rows, then the overall summary."""
    summary = (
        retention_summary(results)
        .filter(col("dataset") == "total")
        .selectExpr(
            "dataset",
            "'Summary' AS section",
            """stack(4,
            'Total rows read', string(rows_read),
            'Rows after cleaning', string(rows_kept),
            'Rows dropped', string(rows_dropped),
            'Drop percentage', string(drop_percent)) AS (item, value)""",
        )
    )

    def get_sort_key(column: str, order: Iterable[str]) -> Column:
        return nullif(array_position(string_array_literal(order), col(column)), lit(0))

    return (
        quality_report(results)
        .unionByName(summary)
        .orderBy(
            get_sort_key("dataset", _DATASET_ORDER),
            get_sort_key("section", SECTION_TITLES.values()),
            get_sort_key("item", METRIC_LABELS.values()).asc_nulls_last(),
            "item",
        )
    )


def _lookup_label(key: Column, labels: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(
            string_array_literal(labels), string_array_literal(labels.values())
        ),
        key,
    )
