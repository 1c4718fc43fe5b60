"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last return only ``DOCUMENT_COLUMNS``. Null and empty
texts pass all three filters, since they have no content to flag. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.llm import queries
from clickmill.llm.decontamination import find_contamination
from clickmill.llm.mixing import expand_mixture
from clickmill.llm.near_duplicates import drop_near_duplicates
from clickmill.scratch import create_scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, including those with a null id."""
    scored_df = queries.train_and_score_toxicity(
        docs, queries.load(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, and all rows with a null id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words match the benchmark. Other rows are unchanged."""
    flagged_df = find_contamination(docs, queries.load(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share. Repeated rows keep their ids."""
    return expand_mixture(queries.plan_default_mixture(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files. Return (doc_id, n_tokens, token_ids)."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table.

    Each stage's output is written to shared storage and read back, so losing an executor requires
    recomputing at most part of one stage.
    """
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
