"""Collection of DataFrame metrics during a write, avoiding a second scan."""

from collections.abc import Hashable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class MetricsObserver:
    """Computes aggregates of ``df`` during the first action that consumes all of ``rows``.

    There must be no shuffle between ``rows`` and that action. Spark counts each task in a job's
    final stage once, so the metrics stay exact when tasks are retried or executors are lost.
    """

    def __init__(self, df: DataFrame, aggregates: Mapping[Hashable, Column]):
        self._names = list(aggregates)
        self._columns = [
            expr.alias(f"_{i}") for i, expr in enumerate(aggregates.values())
        ]
        self._nothing = df.limit(0)
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._columns)

    def read(self) -> dict[Hashable, Any]:
        """Return the metrics by name. Call this only after the action has finished."""
        # If the input is empty, Spark prunes the observation along with the rest of the plan.
        metrics = (
            self._observation.get or self._nothing.agg(*self._columns).first().asDict()
        )
        return {name: metrics[f"_{i}"] for i, name in enumerate(self._names)}
