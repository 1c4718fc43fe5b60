"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings``, each as ``<name>.parquet``.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    regexp_extract,
    sha2,
    size,
)

from clickmill.llm.arrays import unpack_lists
from clickmill.llm.boilerplate import remove_boilerplate
from clickmill.llm.chats import format_chats
from clickmill.llm.decontamination import find_contamination
from clickmill.llm.frames import salted_lookup, with_prefix_sum
from clickmill.llm.mixing import assign_cyclic_weights, plan_mixture, prose_quality
from clickmill.llm.near_duplicates import group_near_duplicates
from clickmill.llm.repeated_passages import remove_repeated_passages
from clickmill.llm.token_files import read_tokens, write_tokens
from clickmill.llm.toxicity import score_toxicity, train_toxicity
from clickmill.llm.url_filter import UrlRule, filter_urls, url_path
from clickmill.llm.vector_search import quantize, top_inner_products
from clickmill.scratch import checkpoint, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the 25% split whose labels are held out for evaluation."""
    return F.crc32(col("doc_id").cast("string")) % 4 == 2


def train_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels not held out, then score ``docs``.

    Non-toxic labels are only used to estimate the class prior.
    """
    train_labels = labels.filter(~is_held_out())
    prior = train_labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return score_toxicity(
        docs, train_toxicity(docs, train_labels.filter(col("toxic") == 1), prior)
    )


def plan_default_mixture(docs: DataFrame) -> DataFrame:
    """Add copy counts to ``docs`` for a corpus-sized mixture that favours plain prose."""
    return plan_mixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), prose_quality(col("text"))
    )


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to token files that last until the application exits, and read them back.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    output_dir = create_scratch_folder(spark, "tokens")
    write_tokens(docs, output_dir, tokenizer_path, END_ID)
    return read_tokens(spark, output_dir)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources from each document."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs, "source").select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return group_near_duplicates(load(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture."""
    plan = plan_default_mixture(load(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's start offset, length and checksum in the written token stream."""

    @arrow_udf("bigint")
    def crc32(token_lists: pa.Array) -> pa.Array:
        offsets, token_ids = unpack_lists(token_lists)
        doc_tokens = np.split(token_ids.astype("<i4", copy=False), offsets[1:-1])
        return pa.array(map(zlib.crc32, doc_tokens), pa.int64())

    tokens = round_trip_tokens(load(spark, sf_dir, "documents"))
    index = checkpoint(
        tokens.select("doc_id", "n_tokens", crc32("token_ids").alias("ids_crc32"))
    )
    with_offsets = with_prefix_sum(
        index, "start", col("n_tokens"), [col("doc_id").asc_nulls_last()]
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def decontaminate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a filter verdict for each page, joining labels on the document id in its URL path."""
    doc_id = regexp_extract(url_path(col("url")), "/([0-9]+)", 1).try_cast("bigint")
    pages = load(spark, sf_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        load(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = salted_lookup(pages, labels, ["doc_id"], "page_id", "left")
    verdicts = filter_urls(labelled, col("quality") == 0, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = train_and_score_toxicity(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every fiftieth embedding."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = load(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def chat_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(load(spark, sf_dir, "conversations"))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return removal counts and a hash of the rest."""
    return remove_repeated_passages(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
