"""Quote SQL identifiers and literals for large expressions that are parsed in one call."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(*path: str) -> str:
    """Quote a column name or nested field path as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(sql_text, values))})"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array column with one JVM call instead of several per value."""
    return expr(sql_array(values))
