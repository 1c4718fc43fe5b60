"""Test scalability properties: scan pruning, skew handling and safe task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id, when

from clickmill.functions.rules import validation_rules
from clickmill.models.embeddings import Training, train_embeddings
from clickmill.models.recommend import Recommender
from clickmill.models.related import related_products
from clickmill.operators.accounting import rejected_rows
from clickmill.operators.behaviour import user_product_interactions
from clickmill.operators.dedup import dedup_keep_last
from clickmill.operators.documents import parse_profiles
from clickmill.operators.features import prepare_features
from clickmill.operators.frames import expand_rows
from clickmill.operators.joins import lookup_join
from clickmill.operators.metering import MetricsObserver
from clickmill.operators.products import enrich_events
from clickmill.operators.profiles import (
    build_user_profiles,
    generate_synthetic_profiles,
)
from clickmill.operators.ranking import add_row_index
from clickmill.operators.records import parse_records
from clickmill.operators.timelines import product_history
from clickmill.queries.tables import build_feature_run, load
from clickmill.sources.days import write_event_partitions
from tests.builders import HEADER, NOW, data_file_mtimes, events, line, rows
from tests.catalogue import QUERIES, SQL
from tests.compare import assert_same_table, run_sql
from tests.work import measure

# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_METHOD_SIZE_LIMIT = 8000

NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


def final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def rows_per_task(df) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def assert_balanced(df) -> None:
    """Assert that each task has under a sixth of the rows, half the hot key's share."""
    sizes = rows_per_task(df)
    assert max(sizes) < sum(sizes) / 6


@pytest.fixture
def as_if_huge(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


@pytest.fixture
def hot_events(spark):
    """Return skewed events in which one product accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id AS user_id",
        "string(IF(id % 3 = 0, 0, id % 5000)) AS product_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_time",
        "'click' AS event_type",
        "sha2(string(id), 512) AS user_session",
    )


@pytest.fixture
def catalogue(spark):
    return spark.range(5000).selectExpr(
        "string(id) AS product_id",
        "'a' AS category_code",
        "'A' AS brand",
        "double(id) AS price",
    )


@pytest.mark.parametrize("join", [enrich_events, prepare_features])
def test_hot_product_is_split_when_master_is_too_large_to_broadcast(
    configure, hot_events, catalogue, join
):
    broadcast_result = join(hot_events, catalogue).toArrow()
    configure(NO_OPTIMIZATIONS_CONF)
    shuffle_result = join(hot_events, catalogue)
    assert "SortMergeJoin" in final_plan(shuffle_result)
    assert_balanced(shuffle_result)
    assert_same_table(shuffle_result, broadcast_result)


def test_lookup_join_splits_hot_key_when_joining_an_aggregate(as_if_huge, hot_events):
    counts = hot_events.groupBy("product_id").count()
    assert "skew=true" in final_plan(lookup_join(hot_events, counts, "product_id"))


def test_skewed_file_is_split_across_tasks(spark, configure):
    configure(NO_OPTIMIZATIONS_CONF)
    lines = spark.range(60_000, numPartitions=8).select(
        expr("string(IF(id % 3 = 0, 0, id % 500))").alias("file_name"),
        col("id").alias("line_no"),
        when(col("id") < 500, HEADER).otherwise(line()).alias("line"),
    )
    assert "SortMergeJoin" in final_plan(parse_records(lines))
    assert_balanced(parse_records(lines))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_events",
        "enrich_events",
        "frequency_encode",
        "prepare_features",
        "stream_event_features",
    ],
)
def test_results_are_the_same_without_broadcasts(
    spark, configure, awkward_tables, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_table(
        QUERIES[name](spark, awkward_tables), run_sql(awkward_tables, SQL[name])
    )


def test_small_product_master_avoids_shuffling_events(spark, hot_events, catalogue):
    listings = spark.range(2_000_000).selectExpr(
        "string(id % 5000)", "'a'", "'A'", "1D"
    )
    overestimated_master = listings.toDF(*catalogue.columns).distinct()
    for master in (catalogue, overestimated_master):
        assert "Exchange hashpartitioning" not in final_plan(
            enrich_events(hot_events, master)
        )


def test_feature_preparation_scans_events_once_with_column_pruning(
    spark, configure, small_tables
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = final_plan(build_feature_run(spark, small_tables).features())
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "brand" not in read_schema
        and "price" not in read_schema
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "name, shuffles, expected",
    [
        (
            "validate_events",
            1,
            r"PushedFilters: .*In\(event_type.*GreaterThan\(price,0.0\)",
        ),
        (
            "read_event_range",
            0,
            r"PushedFilters: .*GreaterThan\(year,2024\).*LessThan\(year,2025",
        ),
        (
            "build_products",
            2,
            r"HashAggregate.*partial_max\(event_time.*\n.*Project.*\n.*Filter",
        ),
        ("hourly_activity", 1, r"ReadSchema: struct<event_time:timestamp_ntz>"),
        ("distinct_user_ids", 1, r"ReadSchema: struct<user_id:string>"),
        ("clean_users", 0, r"PushedFilters: .*EqualTo\(snapshot_date"),
        (
            "parse_event_fields",
            0,
            r"ReadSchema: struct<event_time:string,price:string,user_id",
        ),
        (
            "approx_active_users",
            3,
            r"ReadSchema: struct<event_time:timestamp_ntz,user_id:bigint>",
        ),
    ],
)
def test_plan_shape(spark, configure, small_tables, name, shuffles, expected):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = final_plan(QUERIES[name](spark, small_tables))
    assert plan.count("- Exchange") == shuffles and re.search(expected, plan)


def test_dedup_keep_last_partially_deduplicates_before_shuffle(hot_events):
    assert "Partial" in final_plan(
        dedup_keep_last(hot_events, ["product_id"], ["user_id"])
    )


def test_rejected_duplicates_are_distributed_across_tasks(spark):
    duplicates_df = expand_rows(events(spark, {}), lit(300_001), "copy").drop("copy")
    sizes = rows_per_task(rejected_rows(duplicates_df, validation_rules(NOW)))
    assert sum(sizes) == 300_000 and max(sizes) <= 100_000


def test_only_large_day_partitions_are_split_into_multiple_files(spark, folder):
    events_df = spark.range(200_000, numPartitions=8).selectExpr(
        "timestampadd(DAY, IF(id < 20, id, 20), TIMESTAMP_NTZ '2025-01-01') AS event_time"
    )
    write_event_partitions(events_df, folder)
    files_per_day = Counter(name.split("/")[2] for name in data_file_mtimes(folder))
    assert files_per_day.pop("day=21") > 1 and list(files_per_day.values()) == [1] * 20


def test_profiles_are_generated_in_parallel(hot_events, folder):
    build_user_profiles(
        hot_events.selectExpr("product_id AS user_id"), 0, NOW.date()
    ).write.json(f"{folder}/users")
    assert len(data_file_mtimes(folder)) == 8


def test_wide_projections_stay_below_jit_method_size_limit(
    spark, configure, small_tables, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generate_synthetic_profiles(spark.range(1), 0, NOW.date()).explain("codegen")
    parse_profiles(load(spark, small_tables, "user_exports")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_row_index_is_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = add_row_index(spark.range(5000), [desc("id")], "n")
    assert len(rows_per_task(indexed_df)) == 8
    assert rows(indexed_df) == [(value, 4999 - value) for value in range(5000)]


def test_task_retries_do_not_double_count_metrics(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("Lost on purpose")

    observer = MetricsObserver(spark.range(1000).repartition(4), {"rows": count("*")})
    flaky_df = observer.rows.mapInArrow(fail_on_first_attempt, "id bigint")
    flaky_df.write.format("noop").mode("overwrite").save()
    assert observer.read() == {"rows": 1000}


def run(df) -> None:
    df.write.format("noop").mode("overwrite").save()


def test_header_detection_avoids_sorting(spark, small_tables):
    assert "Sort" not in final_plan(QUERIES["read_event_csv"](spark, small_tables))


MODELS = {
    "related": related_products,
    "recommend": lambda history: Recommender(history, k=1).recommend(),
    "embeddings": lambda history: train_embeddings(
        user_product_interactions(history), Training(0, dimensions=2, iterations=1)
    ),
    "history": product_history,
}


@pytest.mark.parametrize("name", MODELS)
def test_hot_product_does_not_cause_task_skew(spark, configure, name):
    configure(NO_OPTIMIZATIONS_CONF)
    history = spark.range(18_000, numPartitions=8).selectExpr(
        "id DIV 3 AS user_id",
        "string(IF(id % 3 = 0, 0, id % 1000)) AS product_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS event_time",
        *[
            f"'a' AS {name}"
            for name in ("event_type", "user_session", "category_code", "brand")
        ],
        "double(id) AS price",
    )
    assert measure(spark, lambda: run(MODELS[name](history))).skewed_rows < 6000 / 3


def test_long_session_shuffle_scales_linearly_with_catalogue_size(spark):
    def count_shuffled_rows(num_products: int) -> int:
        events_df = (
            spark.range(40 * num_products)
            .filter("hash(id) % 2 = 0")
            .selectExpr(
                "id % 40 AS user_id",
                "'s' AS user_session",
                "string(id DIV 40) AS product_id",
                "TIMESTAMP_NTZ '2025-01-01' AS event_time",
            )
        )
        return measure(
            spark, lambda: run(related_products(events_df, block=500))
        ).shuffled_rows

    assert count_shuffled_rows(2000) < 2.3 * count_shuffled_rows(1000)
