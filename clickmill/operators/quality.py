"""Data-quality metrics for a validation run, in five sections across three datasets.

Each dataset's metrics are aggregates over one table, so they are computed in a single pass.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from clickmill.functions.aggregates import count_duplicate_keys, total
from clickmill.functions.quoting import sql_text
from clickmill.functions.rules import (
    VALID_EVENT_TYPES,
    first_failed_rule,
    user_rules,
    validation_rules,
)
from clickmill.operators import profiling
from clickmill.operators.cleaning import nan_to_null
from clickmill.operators.dedup import count_copies
from clickmill.operators.frames import union_batches
from clickmill.operators.parsing import conform_to_schema
from clickmill.operators.products import build_products
from clickmill.schemas import EVENT_SCHEMA, USER_SCHEMA

MISSING, DUPLICATES, SCHEMA, RANGES, ROWS = SECTIONS = (
    "missing_values",
    "duplicates",
    "schema_issues",
    "range_issues",
    "row_counts",
)


@dataclass(frozen=True)
class DatasetAudit:
    """Quality metrics for one dataset: aggregates over ``rows``, keyed by section and metric."""

    dataset: str
    rows: DataFrame
    figures: dict[tuple[str, str], Column]

    def results(self, sections: Collection[str] = SECTIONS) -> DataFrame:
        """Compute the metrics in ``sections`` as (section, dataset, metric, value) rows."""
        metric_keys = [key for key in self.figures if key[0] in sections]
        agg_exprs = [
            self.figures[key].alias(f"_{i}") for i, key in enumerate(metric_keys)
        ]
        stack_args = ", ".join(
            f"{sql_text(section)}, {sql_text(self.dataset)}, {sql_text(metric)}, bigint(_{i})"
            for i, (section, metric) in enumerate(metric_keys)
        )
        stack_expr = f"stack({len(metric_keys)}, {stack_args}) AS (section, dataset, metric, value)"
        return self.rows.agg(*agg_exprs).selectExpr(stack_expr)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, keeping extra columns, so mistyped columns can still be checked."""
    return conform_to_schema(
        df, schema, *[name for name in df.columns if name not in schema.names]
    )


def audit_events(
    stored_events: DataFrame,
    as_of: datetime,
    allowed_types: Collection[str] = VALID_EVENT_TYPES,
) -> DatasetAudit:
    """Audit stored events. Its rows are the distinct ones, with ``copies`` and ``valid``."""
    events = nan_to_null(cast_to_schema(stored_events, EVENT_SCHEMA))
    is_valid = first_failed_rule(validation_rules(as_of, allowed_types)).isNull()
    checks = {
        MISSING: profiling.missing_checks(events.schema),
        SCHEMA: profiling.event_type_check(allowed_types),
        RANGES: profiling.event_range_checks(as_of),
    }
    copies = col("copies")
    metrics = {
        key: total(copies, check) for key, check in _flatten_checks(checks).items()
    } | {
        (DUPLICATES, "events_full_duplicates"): total(copies - 1),
        (SCHEMA, "price_not_numeric"): _not_numeric(stored_events, "price"),
        (ROWS, "events_original"): total(copies),
        (ROWS, "events_cleaned"): count_if("valid"),
    }
    return DatasetAudit(
        "events", count_copies(events).withColumn("valid", is_valid), metrics
    )


def audit_users(snapshot: DataFrame) -> DatasetAudit:
    """Audit one snapshot of the user table."""
    users = cast_to_schema(snapshot, USER_SCHEMA)
    checks = {
        MISSING: profiling.missing_checks(users.schema)
        | profiling.city_check(users.schema),
        RANGES: profiling.user_range_checks(),
        ROWS: {"users_cleaned": first_failed_rule(user_rules()).isNull()},
    }
    metrics = {
        key: count_if(check) for key, check in _flatten_checks(checks).items()
    } | {
        (DUPLICATES, "users_duplicate_ids"): count_duplicate_keys("id"),
        (SCHEMA, "age_not_numeric"): _not_numeric(snapshot, "age"),
        (ROWS, "users_original"): count("*"),
    }
    return DatasetAudit("users", users, metrics)


def audit_products(products: DataFrame) -> DatasetAudit:
    """Audit the product table."""
    checks = {MISSING: profiling.missing_checks(products.schema)}
    metrics = {
        key: count_if(check) for key, check in _flatten_checks(checks).items()
    } | {
        (DUPLICATES, "products_duplicate_ids"): count_duplicate_keys("product_id"),
        (ROWS, "products"): count("*"),
    }
    return DatasetAudit("products", products, metrics)


def quality_results(
    events: DataFrame,
    users: DataFrame,
    as_of: datetime,
    sections: Collection[str] = SECTIONS,
    allowed_types: Collection[str] = VALID_EVENT_TYPES,
) -> DataFrame:
    """The figures of stored events, a user snapshot and the products derived from the events."""
    products = build_products(cast_to_schema(events, EVENT_SCHEMA))
    audits = (
        audit_events(events, as_of, allowed_types),
        audit_users(users),
        audit_products(products),
    )
    selected_audits = [
        audit for audit in audits if any(key[0] in sections for key in audit.figures)
    ]
    return union_batches(*[audit.results(sections) for audit in selected_audits])


def _flatten_checks(
    sections: dict[str, profiling.Checks],
) -> dict[tuple[str, str], Column]:
    return {
        (section, metric): check
        for section, checks in sections.items()
        for metric, check in checks.items()
    }


def _not_numeric(df: DataFrame, column: str) -> Column:
    return lit(int(not profiling.is_numeric(df.schema, column)))
