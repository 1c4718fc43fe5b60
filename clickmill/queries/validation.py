"""Lake validation queries: cleaned tables, rejected rows and the data quality report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill.functions.rules import user_rules, validation_rules
from clickmill.operators import cleaning, products, report
from clickmill.operators.accounting import drop_reasons
from clickmill.operators.dedup import dedup_keep_last
from clickmill.operators.quality import ROWS, quality_results
from clickmill.plans import validation
from clickmill.queries import shared_sql as sql
from clickmill.queries.tables import CUTOFF, get_archived_lake, read_current_users, load
from clickmill.schemas import (
    DAY_PARTITION_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    PRODUCT_SCHEMA,
    USER_SCHEMA,
    build_schema,
)
from clickmill.scratch import create_scratch_folder
from clickmill.sources.inputs import PRODUCT_MASTER_ORDER
from clickmill.sources.json_files import read_quality_results, write_quality_results


def validate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The validated clickstream: stored events that meet all four rules, without repeats."""
    return cleaning.validate_events(load(spark, sf_dir, "stored_events"), CUTOFF)


VALIDATE_EVENTS_SQL = (
    f"WITH {sql.VALIDATED_CTE} SELECT {sql.EVENT_COLUMNS_SQL} FROM validated"
)


def rejected_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the stored events that validation removes, each with the first rule it breaks."""
    folder = create_scratch_folder(spark, "quarantine")
    return validation.run_quarantine(spark, get_archived_lake(sf_dir), folder, CUTOFF)


REJECTED_EVENTS_SQL = f"""
SELECT *, coalesce({sql.REJECTION_REASON}, CASE WHEN row_number() OVER (
    PARTITION BY {sql.EVENT_COLUMNS_SQL}, year, month, day) > 1 THEN 'duplicate' END) AS reason
FROM stored_events QUALIFY reason IS NOT NULL
"""


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validated users from the latest snapshot."""
    return cleaning.clean_users(read_current_users(spark, sf_dir))


CLEAN_USERS_SQL = f"""
WITH {sql.LATEST_USERS_CTE}
SELECT * REPLACE (coalesce(gender, 'unknown') AS gender),
    if(address IS NULL, 'unknown', address.city) AS city
FROM latest_users WHERE {sql.IS_VALID_USER}
"""


def build_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The product table: each product's latest known values among all stored events."""
    return products.build_products(load(spark, sf_dir, "stored_events"))


BUILD_PRODUCTS_SQL = sql.latest_products("stored_events")


def dedup_products_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the product master by ID, keeping the first row as validation does."""
    return validation.clean_products(
        load(spark, sf_dir, "product_master"), PRODUCT_MASTER_ORDER
    )


DEDUP_PRODUCTS_KEEP_FIRST_SQL = """
SELECT * FROM product_master QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
"""


def dedup_products_keep_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the product master by ID, keeping the last row as feature preparation does."""
    return dedup_keep_last(
        load(spark, sf_dir, "product_master"), ["product_id"], PRODUCT_MASTER_ORDER
    )


DEDUP_PRODUCTS_KEEP_LAST_SQL = """
SELECT * FROM product_master QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)
"""


def validation_drop_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the events and users dropped by each validation step, in step order."""
    event_counts = drop_reasons(
        load(spark, sf_dir, "stored_events"), validation_rules(CUTOFF)
    )
    user_counts = drop_reasons(
        read_current_users(spark, sf_dir), user_rules(), deduplicate=False
    )
    return event_counts.select(lit("events").alias("dataset"), "*").union(
        user_counts.select(lit("users"), "*")
    )


VALIDATION_DROP_REASONS_SQL = f"""
WITH {sql.VALIDATED_CTE}, {sql.LATEST_USERS_CTE}, fates AS (
    SELECT 'events' AS dataset, reason FROM ({REJECTED_EVENTS_SQL})
    UNION ALL SELECT 'events', 'kept' FROM validated
    UNION ALL SELECT 'users', if(id IS NULL, 'id', if({sql.IS_VALID_USER}, 'kept', 'age'))
    FROM latest_users)
SELECT dataset, step, reason, count(fates.reason) AS row_count
FROM (VALUES ('events', 1, 'event_type'), ('events', 2, 'price'), ('events', 3, 'event_time'),
    ('events', 4, 'user_session'), ('events', 5, 'duplicate'), ('events', 6, 'kept'),
    ('users', 1, 'id'), ('users', 2, 'age'), ('users', 3, 'kept')) steps(dataset, step, reason)
LEFT JOIN fates USING (dataset, reason) GROUP BY ALL
"""


def validate_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the validation job on the lake and return the quality results that it wrote."""
    output = validation.ValidationOutputs(create_scratch_folder(spark, "validated"))
    validation.run_validation(spark, get_archived_lake(sf_dir), output.root, CUTOFF)
    return read_quality_results(spark, output.results)


_MISSING_VALUE_METRICS = [
    ("missing_values", dataset, field.name, f"count(*) - count({value})")
    for dataset, schema in dict(
        events=build_schema(EVENT_SCHEMA, DAY_PARTITION_SCHEMA),
        users=USER_SCHEMA,
        products=PRODUCT_SCHEMA,
    ).items()
    for field in schema
    for value in [
        sql.null_if_nan(field.name) if field.dataType == DOUBLE else field.name
    ]
]
_OTHER_METRICS = [
    (
        "missing_values",
        "users",
        "city_from_address",
        "count(*) - count(nullif(address.city, ''))",
    ),
    ("duplicates", "events", "events_full_duplicates", "count(*) - count(DISTINCT t)"),
    ("duplicates", "users", "users_duplicate_ids", "count(*) - count(DISTINCT [id])"),
    (
        "duplicates",
        "products",
        "products_duplicate_ids",
        "count(*) - count(DISTINCT product_id)",
    ),
    (
        "schema_issues",
        "events",
        "invalid_event_type_count",
        f"countif(NOT {sql.IS_VALID_TYPE})",
    ),
    ("schema_issues", "events", "price_not_numeric", "typeof(min(price)) <> 'DOUBLE'"),
    ("schema_issues", "users", "age_not_numeric", "typeof(min(age)) <> 'BIGINT'"),
    ("range_issues", "events", "invalid_price_count", "countif(price <= 0)"),
    (
        "range_issues",
        "events",
        "future_event_count",
        f"countif(event_time > {sql.CUTOFF_TIMESTAMP})",
    ),
    (
        "range_issues",
        "events",
        "empty_session_count",
        f"countif(NOT {sql.IS_VALID_SESSION})",
    ),
    ("range_issues", "users", "invalid_age_count", "countif(age < 0 OR age > 100)"),
    ("row_counts", "events", "events_original", "count(*)"),
    (
        "row_counts",
        "events",
        "events_cleaned",
        "any_value((SELECT count(*) FROM validated))",
    ),
    ("row_counts", "users", "users_original", "count(*)"),
    ("row_counts", "users", "users_cleaned", f"countif({sql.IS_VALID_USER})"),
    ("row_counts", "products", "products", "count(*)"),
]
_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, '{dataset}' AS dataset, '{metric}' AS metric,
        coalesce(({value})::BIGINT, 0) AS value FROM audited_{dataset} t"""
    for section, dataset, metric, value in _MISSING_VALUE_METRICS + _OTHER_METRICS
)
VALIDATE_DATASETS_SQL = f"""
WITH {sql.VALIDATED_CTE}, {sql.LATEST_USERS_CTE},
audited_events AS (SELECT * REPLACE ({sql.null_if_nan("price")} AS price) FROM stored_events),
audited_users AS (SELECT * FROM latest_users),
audited_products AS ({BUILD_PRODUCTS_SQL})
{_METRICS_SQL}
"""


def retention_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how many events and users pass validation, with the percentage dropped."""
    events = load(spark, sf_dir, "stored_events")
    users = read_current_users(spark, sf_dir)
    return report.retention_summary(
        quality_results(events, users, CUTOFF, sections=[ROWS])
    )


RETENTION_SUMMARY_SQL = f"""
WITH sums AS (
    SELECT coalesce(dataset, 'total') AS dataset, sum(row_count)::BIGINT AS rows_read,
        sum(row_count) FILTER (reason = 'kept')::BIGINT AS rows_kept,
        rows_read - rows_kept AS rows_dropped
    FROM ({VALIDATION_DROP_REASONS_SQL}) steps GROUP BY ROLLUP (steps.dataset))
SELECT *, if(rows_read = 0, 0, round_even(1000 * rows_dropped / rows_read, 0) / 10) AS drop_percent
FROM sums
"""


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the lake's quality results, run the report job, and return its lines per dataset."""
    events = load(spark, sf_dir, "stored_events")
    users = read_current_users(spark, sf_dir)
    folder = create_scratch_folder(spark, "report")
    write_quality_results(quality_results(events, users, CUTOFF), f"{folder}/results")
    report_df = validation.run_quality_report(
        spark, f"{folder}/results", f"{folder}/report"
    )
    return report_df.filter(col("dataset") != "total")


QUALITY_REPORT_SQL = f"""
WITH results AS ({VALIDATE_DATASETS_SQL})
SELECT dataset, title AS section, item, CASE
    WHEN metric LIKE '%numeric' THEN if(value = 1, 'Yes', 'No')
    WHEN title LIKE '%Issues' AND value = 0 THEN 'None found' ELSE value::VARCHAR END AS value
FROM results JOIN (VALUES
    ('%original', 'Row Counts', 'Total rows read'),
    ('%cleaned', 'Row Counts', 'Rows after cleaning'),
    ('products', 'Row Counts', 'Total unique products'),
    ('events_full%', 'Duplicates', 'Fully duplicate rows found'),
    ('users_duplicate%', 'Duplicates', 'Duplicate user IDs found'),
    ('products_duplicate%', 'Duplicates', 'Duplicate product IDs found'),
    ('invalid_event%', 'Schema Issues', 'Invalid event types'),
    ('price_not%', 'Schema Issues', 'Price not numeric'),
    ('age_not%', 'Schema Issues', 'Age not numeric'),
    ('invalid_price%', 'Range and Format Issues', 'Price <= 0'),
    ('future%', 'Range and Format Issues', 'Future event_time'),
    ('empty%', 'Range and Format Issues', 'Empty user_session'),
    ('invalid_age%', 'Range and Format Issues', 'Age outside 0-100 range')
) wording(pattern, title, item) ON metric LIKE pattern
UNION ALL
SELECT dataset, 'Missing Values', metric, value::VARCHAR FROM results
WHERE section = 'missing_values' AND value > 0
UNION ALL
SELECT dataset, 'Row Counts', 'Rows dropped', (max(value) - min(value))::VARCHAR FROM results
WHERE section = 'row_counts' AND dataset <> 'products' GROUP BY dataset
"""
