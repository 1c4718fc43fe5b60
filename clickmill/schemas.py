"""Declared schemas of the shop's tables. All timestamps are timezone-naive and represent UTC."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BYTE = ByteType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# Metadata key marking a numeric column that was cast from a non-numeric type.
NOT_NUMERIC = "not_numeric"


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


EVENT_SCHEMA = build_schema(
    event_time=TIME,
    event_type=STRING,
    product_id=STRING,
    category_id=STRING,
    category_code=STRING,
    brand=STRING,
    price=DOUBLE,
    user_id=LONG,
    user_session=STRING,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
RAW_EVENT_SCHEMA = build_schema(**dict.fromkeys(EVENT_COLUMNS, STRING))

DAY_PARTITION_SCHEMA = build_schema(year=INT, month=INT, day=INT)
DAY_PARTITION_COLUMNS = tuple(DAY_PARTITION_SCHEMA.names)

PRODUCT_SCHEMA = build_schema(
    product_id=STRING, category_code=STRING, brand=STRING, price=DOUBLE
)
PRODUCT_ATTRIBUTES = ("category_code", "brand", "price")
PRODUCT_STATE_SCHEMA = build_schema(
    PRODUCT_SCHEMA,
    last_event_time=TIME,
    category_code_seen=TIME,
    brand_seen=TIME,
    price_seen=TIME,
)

ADDRESS_SCHEMA = build_schema(
    address=STRING,
    city=STRING,
    state=STRING,
    state_code=STRING,
    postal_code=STRING,
    coordinates=build_schema(lat=DOUBLE, lng=DOUBLE),
    country=STRING,
)
USER_SCHEMA = build_schema(
    id=LONG,
    first_name=STRING,
    last_name=STRING,
    maiden_name=STRING,
    age=LONG,
    gender=STRING,
    email=STRING,
    phone=STRING,
    username=STRING,
    password=STRING,
    birth_date=STRING,
    image=STRING,
    blood_group=STRING,
    height=DOUBLE,
    weight=DOUBLE,
    eye_color=STRING,
    hair=build_schema(color=STRING, type=STRING),
    ip=STRING,
    address=ADDRESS_SCHEMA,
    mac_address=STRING,
    university=STRING,
    bank=build_schema(
        card_expire=STRING,
        card_number=STRING,
        card_type=STRING,
        currency=STRING,
        iban=STRING,
    ),
    company=build_schema(
        department=STRING, name=STRING, title=STRING, address=ADDRESS_SCHEMA
    ),
    ein=STRING,
    ssn=STRING,
    user_agent=STRING,
    crypto=build_schema(coin=STRING, wallet=STRING, network=STRING),
    role=STRING,
)
USER_COLUMNS = tuple(USER_SCHEMA.names)

FEATURE_SCHEMA = build_schema(
    user_id=LONG,
    product_id=STRING,
    event_time=TIME,
    event_type=STRING,
    event_weight=BYTE,
    category_code=STRING,
    category_code_encoded=DOUBLE,
    brand=STRING,
    brand_encoded=DOUBLE,
    price=DOUBLE,
    price_normalized=DOUBLE,
    hour_of_day=BYTE,
    hour_normalized=DOUBLE,
    user_session=STRING,
    day_of_week_friday=BYTE,
    day_of_week_monday=BYTE,
    day_of_week_saturday=BYTE,
    day_of_week_sunday=BYTE,
    day_of_week_thursday=BYTE,
    day_of_week_tuesday=BYTE,
    day_of_week_wednesday=BYTE,
)
# Columns in every feature table. The session and individual weekday flags are optional.
FEATURE_COLUMNS = tuple(
    FEATURE_SCHEMA.names[: FEATURE_SCHEMA.names.index("user_session")]
)

QUALITY_RESULT_SCHEMA = build_schema(
    section=STRING, dataset=STRING, metric=STRING, value=LONG
)


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "input"
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all required ``columns`` that are missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(
            f"Required columns are absent from the {table}: {', '.join(missing)}"
        )
    return df
