"""Joins that handle skewed keys.

The product and user tables grow with the data, so a side is broadcast only after a size check.
Otherwise, both sides are shuffled and a hot key is split in one of two ways:

* Adaptive query execution (AQE) splits a skewed partition, but only if there is a shuffle directly
  below each side. A side that was just aggregated on the join key has none. Null-safe keys hash
  differently from plain ones, so ``null_safe_join`` forces a shuffle on each side.
* AQE detects skew by compressed size, and the rows of one key can compress to almost nothing.
  ``Dimension``, which is joined to entire event tables, therefore salts keys based on row counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickmill.functions.aggregates import row_weight, total
from clickmill.functions.quoting import quote_identifier
from clickmill.operators.frames import estimated_size
from clickmill.scratch import checkpoint

# Config key and default for the maximum size of a broadcast table, in bytes.
BROADCAST_LIMIT_KEY = "spark.clickmill.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Spark estimates from compressed file sizes. Skip measuring only if under the limit by this factor.
_ESTIMATE_MARGIN = 32

# Bytes that one 64-bit Bloom filter word occupies in a broadcast table.
_BYTES_PER_WORD = 56


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. AQE can split hot keys in ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def lookup_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. Unmatched rows get nulls."""
    return null_safe_join(df, lookup_df, keys, "left")


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose keys have no match in ``lookup_df``."""
    return null_safe_join(df, lookup_df.select(*keys), keys, "left_anti")


def estimate_hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the size of ``df`` as a hash table, in bytes."""

    def build_size_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                build_size_sql(f"{expr}.{quote_identifier(field.name)}", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, ArrayType):
            element_size = build_size_sql("item", data_type.elementType)
            return f"nvl(aggregate({expr}, 24L, (total, item) -> total + {element_size}), 12)"
        is_variable_length = isinstance(data_type, StringType | BinaryType)
        return f"12 + nvl(octet_length({expr}), 0)" if is_variable_length else "12"

    field_sizes = [
        build_size_sql(quote_identifier(field.name), field.dataType)
        for field in df.schema
    ]
    return F.expr(f"nvl(sum(32 + {' + '.join(field_sizes)}), 0)")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Check whether broadcasting is enabled and ``size`` bytes is within the broadcast limit."""
    enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return enabled and size <= int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Keep rows that match one of the ``count`` rows in ``keys_df``, plus some false positives.

    This shrinks a large table before a shuffle. The broadcast Bloom filter stays within the
    broadcast limit for any number of keys; beyond a few million, the false positive rate rises.
    """
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(
        key_hash, lit(max(min(count, broadcast_limit // _BYTES_PER_WORD), 1))
    )
    bit_positions = [
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52, 58)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


@dataclass(frozen=True)
class Dimension:
    """A dimension ``table`` for lookup joins, with one row per ``key`` and at most ``size`` bytes."""

    table: DataFrame
    key: str
    size: int

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> "Dimension":
        """Create a dimension by checkpointing ``table`` and measuring its size."""
        table = checkpoint(table)
        return cls(table, key, table.agg(estimate_hash_table_bytes(table)).first()[0])

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "Dimension":
        """Create a dimension, measuring ``table`` unless it is clearly small enough to broadcast.

        Spark estimates an aggregate's size from its input, so it would shuffle all events before
        discovering that the table can be broadcast.
        """
        size = estimated_size(table) * _ESTIMATE_MARGIN
        can_broadcast = fits_broadcast(table.sparkSession, size)
        return cls(table, key, size) if can_broadcast else cls.measured(table, key)

    def renamed(self, **renames: str) -> "Dimension":
        """Return a copy with columns renamed, so the table can be joined on a second key."""
        key = renames.get(self.key, self.key)
        return Dimension(self.table.withColumnsRenamed(renames), key, self.size)

    def add_to(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        weight: str | None = None,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Run ``lookup_join`` as a broadcast join if the table fits, otherwise as a salted join.

        Salting counts the rows per key. Pass ``keys``, with an optional ``weight``, to count from
        a source that is cheaper to read than ``df``. Hot keys are salted by input partition ID,
        or more finely by ``spread_by``, a column that varies within a key.
        """
        if fits_broadcast(df.sparkSession, self.size):
            return lookup_join(df, broadcast(self.table), self.key)
        hot_keys = broadcast(
            _find_hot_keys(df if keys is None else keys, self.key, weight)
        )
        num_salts = coalesce("_parts", lit(1))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.withColumn("_digest", xxhash64(self.key)).join(
                hot_keys, "_digest", "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_digest", "_parts")

        # Salting by partition ID splits even identical rows and is stable across task retries.
        salt_source = xxhash64(spread_by) if spread_by else spark_partition_id()
        salted_df = add_salt(df, pmod(salt_source, num_salts))
        replicated_dim = add_salt(self.table, explode(sequence(lit(0), num_salts - 1)))
        return lookup_join(salted_df, replicated_dim, self.key, "_salt").drop("_salt")


def mark_hot_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true for rows whose ``key`` would fill over half a partition."""
    hot_keys = broadcast(_find_hot_keys(df, key, None).select("_digest"))
    joined_df = df.join(hot_keys, xxhash64(key) == col("_digest"), "left")
    return joined_df.withColumn(flag_column, col("_digest").isNotNull()).drop("_digest")


def _find_hot_keys(df: DataFrame, key: str, weight: str | None) -> DataFrame:
    """Return the hash and salt count of each key that would fill over half a partition.

    The result has at most twice as many keys as there are shuffle partitions.
    """
    grouped = df.groupBy(xxhash64(key).alias("_digest"))
    counts = checkpoint(grouped.agg(F.sum(row_weight(weight)).alias("rows")))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        counts.agg(total(col("rows"))).first()[0] / (2 * num_partitions), 1
    )
    num_salts = ceil(col("rows") / skew_threshold).cast("int")
    return counts.filter(num_salts > 1).select("_digest", num_salts.alias("_parts"))
