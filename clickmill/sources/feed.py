"""The raw CSV event feed. Batch and streaming jobs both parse each file using its own header.

Files may be partitioned by ``load_date=YYYY-MM-DD``. Two layouts are supported:

* One record per line.
* ``multi_line``, where quoted fields may contain line breaks. Reassembling them needs a shuffle.

The default is one record per line, unless the folder has the multi-line marker file that this
library's writers add. In both layouts, files of any size are splittable across tasks, and a record
with malformed quoting doesn't affect other records.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamReader

from clickmill.operators.records import join_quoted_lines, parse_records
from clickmill.schemas import EVENT_COLUMNS
from clickmill.sources import files
from clickmill.sources.csv_files import WRITE_OPTIONS


def write_feed(raw_events: DataFrame, folder: str) -> int:
    """Append raw events to the feed in ``folder`` for replay and return the feed's file count."""
    feed_df = raw_events.select(*EVENT_COLUMNS, "load_date")
    feed_df.write.mode("append").partitionBy("load_date").options(**WRITE_OPTIONS).csv(
        folder
    )
    files.touch(raw_events.sparkSession, f"{folder}/{files.MULTI_LINE}")
    return files.count(
        raw_events.sparkSession, f"{folder}/load_date=*/{files.DATA_FILES}"
    )


def restore_feed_files(lines: DataFrame, folder: str) -> int:
    """Rebuild the original files from archived lines for replay and return the file count.

    Spark can't set output file names, so each goes in a ``delivery=x<hex-encoded name>`` partition.
    """
    encoded_name = concat(lit("x"), F.hex("file_name"))
    sorted_lines = lines.repartition("file_name").withColumn("delivery", encoded_name)
    sorted_lines = sorted_lines.sortWithinPartitions("delivery", "line_no").select(
        "delivery", "line"
    )
    sorted_lines.write.mode("append").partitionBy("delivery").text(folder)
    return files.count(lines.sparkSession, f"{folder}/delivery=*/{files.DATA_FILES}")


def read_feed(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read all records at ``path`` in the ``parse_records`` format, with a ``load_date`` column."""
    files.require_input(spark, path, "event files")
    feed = FeedReader(spark, path, multi_line)
    return feed.records(feed.text(spark.read))


class FeedReader:
    """Reads and parses feed files in separate steps, so that a stream can parse per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, multi_line: bool | None = None):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No event feed found at {path}")
        has_marker = files.exists(spark, f"{path}/{files.MULTI_LINE}")
        self._path = path
        self._multi_line = has_marker if multi_line is None else multi_line

    def text(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read raw lines. Unpartitioned files use their UTC modification date as ``load_date``."""
        # A carriage return inside a quoted field is data, not a line separator.
        line_sep = "\n" if self._multi_line else None
        partition_date = regexp_extract(
            "_metadata.file_path", r"/load_date=(\d{4}-\d\d-\d\d)/", 1
        )
        modified_epoch_day = floor(
            unix_seconds("_metadata.file_modification_time") / 86_400
        )
        return reader.text(
            self._path, lineSep=line_sep, recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file_name"),
            coalesce(
                partition_date.try_cast("date"), date_from_unix_date(modified_epoch_day)
            ).alias("load_date"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line"),
        )

    def records(self, raw_lines: DataFrame) -> DataFrame:
        """Parse the output of ``text()``, or one micro-batch of it, into records.

        ``line_no`` is a sort key within a file. Actual line numbers would require another pass.
        """
        position = struct("block", monotonically_increasing_id().alias("row"))
        lines = raw_lines.withColumn("line_no", position)
        if self._multi_line:
            lines = join_quoted_lines(lines, "load_date")
        return parse_records(lines, extra=["load_date", "line"])
