"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

_SYLLABLES = ("ba", "ko", "mi", "ru", "te", "zo", "lé", "wa", "pi", "nu", "so", "fe")


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_text(rng, 1) + "x"
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list) -> dict[int, str | None]:
    """Key the texts by unique random ids, which may be negative."""
    return dict(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def documents(spark: SparkSession, docs: dict | list) -> DataFrame:
    pairs = docs.items() if isinstance(docs, dict) else docs
    return table(spark, "doc_id bigint, text string", *pairs).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.withColumns(
        dict.fromkeys(("_row", "_salt", "count", "a.b", *names), lit("extra"))
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}
