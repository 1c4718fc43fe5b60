"""DuckDB SQL expressions and common table expressions (CTEs) shared across queries."""

from pyspark.sql.types import DataType, StructType

from clickmill.schemas import (
    DOUBLE,
    EVENT_COLUMNS,
    LONG,
    STRING,
    USER_COLUMNS,
    USER_SCHEMA,
)

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
USER_COLUMNS_SQL = ", ".join(USER_COLUMNS)
CUTOFF_TIMESTAMP = "TIMESTAMP '2025-02-01 00:00:00'"
WEEK_START = "TIMESTAMP '2025-01-25 00:00:00'"

IS_VALID_TYPE = """coalesce(event_type IN
    ('page_view', 'click', 'purchase', 'add_to_cart', 'search', 'login', 'logout', 'signup'),
    false)"""
IS_VALID_PRICE = "coalesce(price > 0 AND price::VARCHAR NOT LIKE '%nan', false)"
IS_VALID_TIME = f"coalesce(event_time <= {CUTOFF_TIMESTAMP}, false)"
IS_VALID_SESSION = "coalesce(user_session <> '', false)"
IS_VALID_USER = "coalesce(id IS NOT NULL AND age BETWEEN 0 AND 100, false)"
REJECTION_REASON = f"""CASE WHEN NOT {IS_VALID_TYPE} THEN 'event_type' WHEN NOT {IS_VALID_PRICE} THEN 'price'
    WHEN NOT {IS_VALID_TIME} THEN 'event_time' WHEN NOT {IS_VALID_SESSION} THEN 'user_session' END"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
NORMALIZED_EVENT_TYPE = f"lower(regexp_replace(event_type, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"
EVENT_WEIGHT = """(CASE WHEN event_type = 'purchase' THEN 3
    WHEN event_type IN ('add_to_cart', 'cart') THEN 2 ELSE 1 END)::TINYINT"""
DAY_FLAGS = ", ".join(
    f"(dayname(event_time) = '{day}')::TINYINT AS day_of_week_{day.lower()}"
    for day in (
        "Friday",
        "Monday",
        "Saturday",
        "Sunday",
        "Thursday",
        "Tuesday",
        "Wednesday",
    )
)
DATE_PARTITION_EXPRS = """year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day"""


def null_if_nan(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    Uses a string comparison, as DuckDB may answer ``isnan`` from Parquet statistics that omit NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(isinf({expr}), NULL, {null_if_nan(expr)})"


def text_cell(cell: str) -> str:
    """Return SQL that replaces empty strings and missing-value markers with null."""
    return f"""CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
        '-1.#QNAN') THEN {cell} END"""


def time_cell(cell: str) -> str:
    """Return SQL that parses ``cell`` as a UTC timestamp, or null if invalid."""
    pattern = (
        r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        r"(Z| UTC|[+-]\d\d:[0-5]\d)?)? *"
    )
    local_time = rf"regexp_extract({cell}, '[\d-]{{10}}([ T][\d:.]+)?')"
    sign, hours, minutes = (
        rf"regexp_extract({cell}, '([+-])(\d\d):(\d\d) *$', {group})"
        for group in (1, 2, 3)
    )
    offset_minutes = (
        f"coalesce(try_cast({hours} AS INT) * 60 + try_cast({minutes} AS INT), 0)"
    )
    return f"""CASE WHEN regexp_full_match({cell}, '{pattern}') AND {offset_minutes} <= 1080
        AND NOT starts_with({local_time}, '0000')
        THEN try_cast({local_time} AS TIMESTAMP) - to_minutes(if({sign} = '-', -1, 1) * {offset_minutes}) END"""


def price_cell(cell: str) -> str:
    """Return SQL that parses ``cell`` as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END"""


def integer_cell(cell: str) -> str:
    """Return SQL that parses ``cell`` as a 64-bit integer, or null if invalid."""
    cast_expr = f"try_cast({cell} AS BIGINT)"
    return rf"CASE WHEN regexp_full_match({cell}, ' *[+-]?\d+ *') THEN {cast_expr} END"


def json_value(path: str, data_type: DataType) -> str:
    """Return SQL that extracts ``path`` from JSON column ``item``, or null on a type mismatch."""
    json_type = f"json_type(item, '{path}')"
    if isinstance(data_type, StructType):
        fields = [
            f"'{f.name}': {json_value(f'{path}.{f.name}', f.dataType)}"
            for f in data_type
        ]
        return f"CASE WHEN {json_type} = 'OBJECT' THEN {{{', '.join(fields)}}} END"
    allowed_types, target_type = {
        STRING: ("'VARCHAR'", "VARCHAR"),
        LONG: ("'BIGINT', 'UBIGINT'", "BIGINT"),
        DOUBLE: ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
    }[data_type]
    cast_expr = f"try_cast(json_extract_string(item, '{path}') AS {target_type})"
    return f"CASE WHEN {json_type} IN ({allowed_types}) THEN {cast_expr} END"


def latest_products(events_table: str) -> str:
    """Return SQL that selects each product's latest non-null attributes from ``events_table``."""
    latest_exprs = ", ".join(
        f"""first({name} ORDER BY event_time DESC NULLS FIRST, {name} DESC)
            FILTER ({name} IS NOT NULL) AS {name}"""
        for name in ("category_code", "brand", "price")
    )
    return f"""SELECT product_id, {latest_exprs}
        FROM (SELECT * REPLACE ({null_if_nan("price")} AS price) FROM {events_table})
        WHERE product_id IS NOT NULL GROUP BY product_id"""


def joined(cte_name: str, events_table: str, products_table: str = "master") -> str:
    """Return a CTE joining timestamped events to products, filling null categories and brands."""
    return f"""{cte_name} AS (
    SELECT user_id, e.product_id, event_time, {NORMALIZED_EVENT_TYPE} AS event_type, user_session,
        coalesce(p.category_code, 'unknown') AS category_code,
        coalesce(p.brand, 'unknown') AS brand, p.price
    FROM {events_table} e LEFT JOIN {products_table} p ON e.product_id IS NOT DISTINCT FROM p.product_id
    WHERE event_time IS NOT NULL)"""


def prepared(joined_table: str, fit_table: str) -> str:
    """Return the "prepared" CTE of features for ``joined_table``, fitted on ``fit_table``."""
    frequency_sql = f"count(*) / (SELECT count(*) FROM {fit_table}) AS share FROM {fit_table} GROUP BY ALL"
    min_price, max_price = (
        f"(SELECT {agg}(price) FROM {fit_table})" for agg in ("min", "max")
    )
    imputed_price = f"coalesce(r.price, (SELECT median(price) FROM {fit_table}))"
    return f"""prepared AS (
    SELECT user_id, product_id, event_time, event_type, {EVENT_WEIGHT} AS event_weight,
        category_code, coalesce(c.share, 0) AS category_code_encoded,
        brand, coalesce(b.share, 0) AS brand_encoded, {imputed_price} AS price,
        if({max_price} = {min_price}, 0, ({imputed_price} - {min_price}) / ({max_price} - {min_price})) AS price_normalized,
        hour(event_time)::TINYINT AS hour_of_day, hour(event_time) / 23 AS hour_normalized,
        user_session, {DAY_FLAGS}
    FROM {joined_table} r
    LEFT JOIN (SELECT category_code, {frequency_sql}) c USING (category_code)
    LEFT JOIN (SELECT brand, {frequency_sql}) b USING (brand))"""


def top_ten(counts_table: str, label: str, count: str) -> str:
    """Return SQL that ranks the top ten ``label`` values in ``counts_table`` by ``count``."""
    return f"""SELECT (row_number() OVER (ORDER BY {count} DESC, {label}))::INT AS rank,
        {label}, {count} FROM {counts_table} QUALIFY rank <= 10"""


_CELL_PARSERS = {"event_time": time_cell, "price": price_cell, "user_id": integer_cell}
TYPED_COLUMNS_SQL = ", ".join(
    f"{_CELL_PARSERS.get(name, text_cell)(f'cells.{name}')} AS {name}"
    for name in EVENT_COLUMNS
)

TYPED_CTE = f"typed AS (SELECT {TYPED_COLUMNS_SQL}, load_date FROM raw_events cells)"

INGESTED_CTE = f"""{TYPED_CTE},
ingested AS (SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM typed WHERE {IS_VALID_PRICE} AND {IS_VALID_TIME})"""

ACCEPTED_CTE = f"{INGESTED_CTE}, accepted AS (SELECT * FROM ingested WHERE {IS_VALID_TYPE} AND {IS_VALID_SESSION})"

VALIDATED_CTE = f"validated AS (SELECT DISTINCT * FROM stored_events WHERE ({REJECTION_REASON}) IS NULL)"

LATEST_USERS_CTE = """latest_users AS (
    SELECT * EXCLUDE (snapshot_date) FROM user_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots))"""

_PROFILE_COLUMNS_SQL = ", ".join(
    f"{json_value(f'$.{f.name}', f.dataType)} AS {f.name}" for f in USER_SCHEMA
)
FETCHED_CTE = f"""documents AS (
    SELECT export_id, fetched_at, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS items
    FROM user_exports),
fetched AS (
    SELECT {_PROFILE_COLUMNS_SQL}, export_id, fetched_at, place
    FROM (SELECT export_id, fetched_at, unnest(items) AS item,
          generate_subscripts(items, 1) AS place FROM documents)
    WHERE json_type(item) = 'OBJECT')"""

PRODUCT_MASTER_CTE = f"""master AS (
    SELECT row_no, product_id, category_code, brand, {price_cell("m.price")} AS price
    FROM product_master m QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id))"""

JOINED_CTE = f"{PRODUCT_MASTER_CTE}, {joined('joined', 'event_extract')}"

PREPARED_CTE = f"{JOINED_CTE}, {prepared('joined', 'joined')}"
