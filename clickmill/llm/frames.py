"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from clickmill.scratch import checkpoint


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``_row`` struct to avoid name collisions, and add ``columns``."""
    new_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("_row"), *new_cols)


def unwrap_rows(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Undo ``wrap_rows`` and add ``columns``, replacing any with the same names."""
    names = [
        name
        for name in wrapped.schema["_row"].dataType.names
        if name.lower() not in columns
    ]
    original_cols = [col("_row")[name].alias(name) for name in names]
    new_cols = [column.alias(name) for name, column in columns.items()]
    # In a single select, a restored column could shadow one that an expression references.
    return wrapped.select("_row", *new_cols).select(*original_cols, *columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), body)[0]


def dedup_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop null ids and deduplicate by ``id_col``, keeping the greatest ``content_col``.

    Duplicate ids are rare, so the ids are counted first to avoid shuffling full rows needlessly.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return valid_df
    wrapped = wrap_rows(valid_df, key=col(id_col), content=col(content_col))
    sort_key = struct("content", xxhash64(to_json("_row")))
    return unwrap_rows(
        wrapped.groupBy("key").agg(max_by("_row", sort_key).alias("_row"))
    )


def salt(df: DataFrame, *salt_by: str) -> Column:
    """Return a salt that distributes the rows of a hot key across all shuffle partitions."""
    return pmod(xxhash64(*salt_by), lit(num_shuffle_partitions(df))).cast("int")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with one row per key.

    Rows are partitioned by join key and a hash of ``salt_by``. Each lookup row is replicated only
    for the salts its key uses, so nothing is broadcast and rare keys don't fan out. Collecting the
    salts scans ``df`` a second time; pass ``keys_from`` to scan a cheaper DataFrame with the same
    keys instead.
    """
    salted = df.withColumn("_salt", salt(df, salt_by))
    salts = collect_set(salt(df, salt_by)).alias("_salt")
    salts_by_key = (
        (df if keys_from is None else keys_from).groupBy(*join_keys).agg(salts)
    )
    replicated = lookup_df.join(salts_by_key, list(join_keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` without moving all rows to a single partition.

    Sums are computed within range partitions. Only one offset per partition is broadcast.
    """
    partitioned = df.withColumn("_value", value).repartitionByRange(*order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    totals = partitioned.groupBy("_range").agg(F.sum("_value").alias("_value"))
    offsets = totals.select(
        "_range", exclusive_prefix_sum("_value", [lit(0)], ["_range"]).alias("_carry")
    )
    prefix_sum = col("_carry") + exclusive_prefix_sum("_value", ["_range"], order_by)
    result = partitioned.join(broadcast(offsets), "_range").withColumn(
        output_col, prefix_sum
    )
    return result.drop("_range", "_value", "_carry")


def exclusive_prefix_sum(
    value_col: str,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> Column:
    """Sum ``value_col`` over the preceding rows of a window partition of bounded size."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))
