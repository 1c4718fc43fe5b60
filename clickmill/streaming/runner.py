"""Shared streaming setup: the file source, the trigger and micro-batch handling.

Events can arrive weeks late and must not be dropped, so no stream uses a watermark. Streams don't
keep events in state either, as it would grow without bound. Instead, each micro-batch is merged
idempotently into the target table, so a restart neither loses nor duplicates rows.

If no ``as_of`` cutoff is given, a stream uses the current time, re-evaluated for each batch.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from clickmill import scratch
from clickmill.operators.metering import MetricsObserver
from clickmill.sources.days import IncomingBatch
from clickmill.sources.feed import FeedReader

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger at the interval ``every`` (e.g. "5 minutes"), or once over all available files."""

    every: str | None = None
    files_per_batch: int | None = None


ONCE = Pace()


class Batch:
    """A micro-batch of whole files from ``source``. Replays keep the same ``number`` and ``name``.

    Consume it through either ``records`` or a single call to ``load``. Both parse the input and
    count malformed records in one pass.
    """

    def __init__(self, parsed_df: DataFrame, source: str, batch_id: int, name: str):
        self._parsed = parsed_df
        self._source = source
        self.number = batch_id
        self.name = name
        self._malformed: int | None = None

    @cached_property
    def records(self) -> DataFrame:
        """All records, checkpointed for reuse."""
        with self._counted() as records_df:
            return scratch.checkpoint(records_df)

    @property
    def raw(self) -> DataFrame:
        """The ``records`` that aren't malformed."""
        return self.records.filter(~col("malformed"))

    @property
    def malformed(self) -> int:
        """The number of malformed records."""
        if self._malformed is None:
            return self.records.filter("malformed").count()
        return self._malformed

    def load(self, clean: Callable[[DataFrame], DataFrame]) -> IncomingBatch:
        """Return ``IncomingBatch(clean(raw))`` without checkpointing the raw records first."""
        with self._counted() as records_df:
            return IncomingBatch(clean(records_df.filter(~col("malformed"))))

    @contextmanager
    def _counted(self) -> Iterator[DataFrame]:
        observer = MetricsObserver(self._parsed, {"malformed": count_if("malformed")})
        yield observer.rows
        self._malformed = count = observer.read()["malformed"]
        if count:
            log.warning(
                "Batch %d of %s has %d malformed records",
                self.number,
                self._source,
                count,
            )


def start_stream(
    spark: SparkSession,
    source: str,
    write_batch: Callable[[Batch], None],
    checkpoint_dir: str,
    trigger: Pace,
    multi_line: bool | None,
) -> StreamingQuery:
    """Stream files from ``source`` to ``write_batch``, tracking progress in ``checkpoint_dir``."""
    feed = FeedReader(spark, source, multi_line)
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)

    def process_batch(text_df: DataFrame, batch_id: int) -> None:
        malformed_line = when(col("malformed"), col("line"))
        records_df = (
            feed.records(text_df).withColumn("line", malformed_line).drop("line_no")
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(Batch(records_df, source, batch_id, f"{query_id}-{batch_id:010d}"))

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = feed.text(reader).writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
