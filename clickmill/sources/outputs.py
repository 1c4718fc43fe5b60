"""Writers for job outputs in text or Parquet format."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clickmill.operators.metering import MetricsObserver
from clickmill.session import run_concurrently
from clickmill.sources.csv_files import write_csv
from clickmill.sources.parquet_files import write_parquet

# Text is human-readable and portable. Parquet is several times faster for downstream jobs to read.
Format = Literal["text", "parquet"]


def write_table(
    df: DataFrame,
    folder: str,
    file_format: Format,
    write_text: Callable[[DataFrame, str], None] = write_csv,
) -> None:
    """Replace any previous output in ``folder`` with ``df``."""
    {"text": write_text, "parquet": write_parquet}[file_format](df, folder)


def write_tables(
    tables: Mapping[str, DataFrame], root: str, file_format: Format
) -> list[str]:
    """Write the tables concurrently, each to ``<root>/<name>``, and return the output paths."""
    dfs_by_folder = {f"{root}/{name}": df for name, df in tables.items()}
    write_tasks = [
        partial(write_table, df, folder, file_format)
        for folder, df in dfs_by_folder.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)
    return list(dfs_by_folder)


def write_and_count(
    df: DataFrame,
    folder: str,
    file_format: Format,
    write_text: Callable[[DataFrame, str], None] = write_csv,
) -> int:
    """Write ``df`` with ``write_table`` and return the number of rows written."""
    observer = MetricsObserver(df, {"rows": count("*")})
    write_table(observer.rows, folder, file_format, write_text)
    return observer.read()["rows"]
