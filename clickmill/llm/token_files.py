"""Store the tokenised corpus as ORC files that a trainer can read by stripe or by document.

Files are range-partitioned by document id, ascending in file name order. Token ids are stored with
ORC's integer run-length encoding. Each stripe can be read independently, and its row index and
Bloom filters let a lookup by document id skip nearly all other data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, xxhash64

from clickmill.llm.tokenizing import token_ids
from clickmill.sources import files

TOKEN_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    stripe_bytes: int = 16 * 2**20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenise ``docs`` (doc_id, text), append ``eos_id`` to each, and write them to ``path``.

    Duplicate rows are preserved, since a data mixture upsamples documents on purpose. Rows with the
    same id are adjacent and deterministically ordered, and null ids sort last. Null or empty text
    yields only the EOS token. Other columns are ignored. Empty input produces a file with no rows.
    Existing output at ``path`` is moved aside once the new output is complete.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    # Sort before tokenising, since the text is smaller than its token ids.
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ids = token_ids(spark, col("text"), tokenizer_file, eos_id).alias("token_ids")
    token_count = size("token_ids").cast("bigint").alias("n_tokens")
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = sorted_texts.select("doc_id", ids).select(
        "doc_id", token_count, "token_ids"
    )
    with files.replacing_output(spark, path) as staging_dir:
        tokens.write.mode("append").options(**options).orc(staging_dir)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``TOKEN_SCHEMA`` rows from ``path``, optionally filtered to ``doc_ids``."""
    tokens = spark.read.schema(TOKEN_SCHEMA).orc(path)
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )
