"""Parsing of fetched JSON documents, each an array of user profiles, into rows.

For a string field, Spark's JSON parser also accepts numbers, arrays and objects, and returns their
raw text. To distinguish those from real strings, every string in a document, including keys, is
prefixed with a marker character before parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from clickmill.functions.nested import finite_leaf, rewrite_leaves
from clickmill.operators.frames import with_columns_once
from clickmill.schemas import LONG, STRING, USER_SCHEMA, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "~"


def parse_profiles(
    documents: DataFrame, *extra_columns: str, camel_case: bool = False
) -> DataFrame:
    """Parse each ``body`` into one row per profile, with its ``position`` and ``extra_columns``.

    A body that isn't a valid JSON array yields no rows. A missing key or a type mismatch nulls
    only the affected field. With ``camel_case``, keys are expected in the form ``firstName``.
    """
    marked_body = regexp_replace("body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    items = array_compact(
        _parse_objects(marked_body, _to_marked_schema(USER_SCHEMA, camel_case))
    ).cast(ArrayType(USER_SCHEMA))
    # As a projection, the sixty checks would compile to a method too long for the JVM to optimise.
    fields_sql = ", ".join(rewrite_leaves(USER_SCHEMA, _coerce_leaf, "item"))
    profiles = expr(f"transform(items, item -> struct({fields_sql}))")
    return (
        with_columns_once(documents, {"items": items})
        .select(*extra_columns, posexplode(profiles).alias("position", "profile"))
        .select("profile.*", "position", *extra_columns)
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose ``body`` is malformed."""
    return documents.filter(is_malformed_body(col("body")))


def is_malformed_body(body: Column) -> Column:
    """Check whether ``body`` is null, truncated or otherwise not a single JSON array."""
    return _parse_objects(body, build_schema(id=LONG)).isNull()


def _parse_objects(body: Column, schema: StructType) -> Column:
    """Parse ``body`` into structs, nulling non-object elements. Return null if it isn't an array.

    One non-object element fails the whole array, so this falls back to parsing each element.
    """

    def parse_if_object(text: Column) -> Column:
        return when(text.startswith("{"), from_json(text, schema, _STRICT_JSON_OPTIONS))

    return coalesce(
        _parse_json_array(body, schema),
        transform(_parse_json_array(body, STRING), parse_if_object),
    )


def _parse_json_array(body: Column, kind: DataType) -> Column:
    # The parser ignores anything after the first value. Wrapping the body in an outer array,
    # followed by a sentinel element, turns trailing text into a parse error.
    wrapped_body = concat(lit("["), body, lit(",[]]"))
    outer_array = from_json(
        wrapped_body, ArrayType(ArrayType(kind)), _STRICT_JSON_OPTIONS
    )
    return get(F.filter(array(outer_array), lambda items: size(items) == 2), 0)[0]


def _to_marked_schema(kind: DataType, camel_case: bool) -> DataType:
    """Recursively rename the fields of ``kind`` to match the marker-prefixed JSON keys."""

    def to_marked_key(name: str) -> str:
        first, *rest = name.split("_")
        return _STRING_MARKER + (
            first + "".join(map(str.title, rest)) if camel_case else name
        )

    if not isinstance(kind, StructType):
        return kind
    return build_schema(
        **{
            to_marked_key(field.name): _to_marked_schema(field.dataType, camel_case)
            for field in kind
        }
    )


def _coerce_leaf(source: str, kind: DataType) -> str:
    if kind == STRING:
        return f"IF(startswith({source}, '{_STRING_MARKER}'), substring({source}, 2), NULL)"
    return finite_leaf(source, kind)
