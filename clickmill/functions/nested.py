"""Expressions over every field of a nested schema.

A profile has about sixty fields, so expressions are built as SQL strings and parsed in one call.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from clickmill.functions.quoting import quote_identifier

LeafRewriter = Callable[[str, DataType], str]


def is_floating(kind: DataType) -> bool:
    """Check whether the type is floating-point, and so can hold NaN or infinity."""
    return isinstance(kind, DoubleType | FloatType)


def field_paths(
    schema: StructType, *parents: str
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of every field, including structs."""
    for field in schema:
        yield (*parents, field.name), field.dataType
        if isinstance(field.dataType, StructType):
            yield from field_paths(field.dataType, *parents, field.name)


def rewrite_leaves(
    schema: StructType, rewrite: LeafRewriter, *parents: str
) -> list[str]:
    """Build select expressions that apply ``rewrite(identifier, type)`` to each leaf of ``schema``.

    Null structs stay null rather than becoming structs of nulls.
    """

    def rewrite_field(name: str, kind: DataType) -> str:
        source = quote_identifier(*parents, name)
        if not isinstance(kind, StructType):
            return rewrite(source, kind)
        fields = ", ".join(rewrite_leaves(kind, rewrite, *parents, name))
        return f"IF({source} IS NULL, NULL, struct({fields}))"

    return [
        f"{rewrite_field(field.name, field.dataType)} AS {quote_identifier(field.name)}"
        for field in schema
    ]


def finite_leaf(source: str, kind: DataType) -> str:
    """Rewrite a leaf field to replace NaN and infinite values with null."""
    if not is_floating(kind):
        return source
    return f"IF(abs({source}) < double('Infinity'), {source}, NULL)"


def row_fingerprint(schema: StructType) -> Column:
    """Hash the columns in ``schema`` with SHA-256 to compare wide rows without shuffling them.

    Null equals null, NaN equals NaN, and a null struct differs from a struct of nulls.
    """

    def normalize_negative_zero(source: str, kind: DataType) -> str:
        return f"{source} + 0" if is_floating(kind) else source

    fields_sql = ", ".join(rewrite_leaves(schema, normalize_negative_zero))
    return expr(f"unhex(sha2(to_json(struct({fields_sql})), 256))")
