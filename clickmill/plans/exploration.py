"""Exploratory analysis job that writes chart data for use with any plotting tool."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.labels import EVENT_WEIGHTS
from clickmill.operators.charts import CHARTS
from clickmill.plans.features import start_feature_run
from clickmill.session import run_concurrently
from clickmill.sources.csv_files import read_written_csv, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationResult:
    """The output tables of an exploration run, by name. ``str()`` returns the numeric summary."""

    tables: dict[str, DataFrame]

    def __str__(self) -> str:
        return "\n".join(
            f"{feature}: min {min_value:.4f}, max {max_value:.4f}, mean {mean:.4f}"
            for feature, min_value, max_value, mean in self.tables[
                "numeric_summary"
            ].collect()
        )


def run_exploration(
    spark: SparkSession,
    events: str,
    products: str,
    output: str,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
) -> ExplorationResult:
    """Prepare the events and write one CSV table per chart under ``output``.

    Two additional tables hold the density curve overlaid on the price histogram, and the range and
    mean of price and hour, both raw and scaled.
    """
    run = start_feature_run(spark, events, products, weights)
    log.info("Fitted prices: %s", run.encodings.price)

    def write_chart_table(name: str) -> DataFrame:
        table = CHARTS[name](run)
        write_csv(table, f"{output}/{name}")
        return read_written_csv(spark, f"{output}/{name}", table.schema)

    tables = run_concurrently(
        spark, *[partial(write_chart_table, name) for name in CHARTS]
    )
    return ExplorationResult(dict(zip(CHARTS, tables, strict=True)))
