"""Row count reconciliation for cleaning. A rejected row counts against the first rule it fails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from clickmill.functions.aggregates import total
from clickmill.functions.rules import Rules, first_failed_rule, ingestion_rules
from clickmill.operators.cleaning import get_valid_events
from clickmill.operators.dedup import count_copies
from clickmill.operators.frames import expand_rows
from clickmill.operators.parsing import parse_events
from clickmill.schemas import EVENT_COLUMNS
from clickmill.scratch import checkpoint


def aggregate_row_outcomes(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct rows that pass ``rules``, plus one null row per rejection ``reason``.

    ``copies`` is the number of input rows each output row represents. This lets cleaning and
    counting share one scan and one shuffle, with negligible overhead from rejected rows.
    """
    validated = df.withColumn("reason", first_failed_rule(rules))
    is_valid = col("reason").isNull()
    masked_cols = {name: when(is_valid, col(name)) for name in df.columns}
    return count_copies(validated.withColumns(masked_cols))


def outcome_counts(rules: Rules) -> dict[str, Column]:
    """Build per-rule, duplicate and kept row count expressions over ``aggregate_row_outcomes``."""
    reason, copies = col("reason"), col("copies")
    return {
        **{name: total(copies, reason == name) for name in rules},
        "duplicate": total(copies - 1, reason.isNull()),
        "kept": count_if(reason.isNull()),
    }


def drop_reasons(df: DataFrame, rules: Rules, deduplicate: bool = True) -> DataFrame:
    """Return the number of rows attributed to each cleaning step, in order, including zeros.

    The steps are the rules, then "duplicate" if ``deduplicate``, then "kept".
    """
    if deduplicate:
        outcomes, counts = aggregate_row_outcomes(df, rules), outcome_counts(rules)
    else:
        outcomes = df.select(
            coalesce(first_failed_rule(rules), lit("kept")).alias("reason")
        )
        counts = {name: count_if(col("reason") == name) for name in (*rules, "kept")}
    steps = [
        struct(
            lit(step).alias("step"), lit(name).alias("reason"), count.alias("row_count")
        )
        for step, (name, count) in enumerate(counts.items(), start=1)
    ]
    return outcomes.agg(array(*steps).alias("steps")).select(inline("steps"))


def rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return every row that cleaning drops, unchanged, with its rejection ``reason``.

    Of n identical rows that pass all rules, n - 1 are reported as "duplicate".
    """
    validated = df.withColumn("reason", first_failed_rule(rules))
    valid_counts = count_copies(validated.filter(col("reason").isNull()).drop("reason"))
    duplicates = expand_rows(valid_counts, col("copies") - 1, index="copy")
    return validated.filter(col("reason").isNotNull()).unionByName(
        duplicates.select(*df.columns, lit("duplicate").alias("reason"))
    )


def count_outcomes_by_load(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Count the raw rows read, dropped (bad price, bad time, duplicate) and kept per ``load_date``.

    An event is kept in the earliest load that contains it; every other copy is a duplicate.
    """
    parsed = parse_events(raw, "load_date")
    validated = checkpoint(
        parsed.withColumn("reason", first_failed_rule(ingestion_rules(as_of)))
    )
    reason = col("reason")
    load_counts = validated.groupBy("load_date").agg(
        F.count("*").alias("rows_read"),
        count_if(reason == "price").alias("dropped_price"),
        count_if(reason == "event_time").alias("dropped_time"),
        count_if(reason.isNull()).alias("usable"),
    )
    deduped_counts = (
        _dedup_by_earliest_load(validated.filter(reason.isNull()))
        .groupBy("load_date")
        .count()
    )
    kept_count = coalesce("count", lit(0))
    return load_counts.join(deduped_counts, "load_date", "left").select(
        "load_date",
        "rows_read",
        "dropped_price",
        "dropped_time",
        (col("usable") - kept_count).alias("dropped_duplicate"),
        kept_count.alias("kept"),
    )


def event_lateness(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Count events by the days between event time and first load, with the cumulative share."""
    first_arrivals = _dedup_by_earliest_load(get_valid_events(raw, as_of, "load_date"))
    days_late = datediff("load_date", col("event_time").cast("date")).alias("days_late")
    counts = first_arrivals.groupBy(days_late).agg(F.count("*").alias("event_count"))
    # Unpartitioned windows are safe here: there is one row per days_late value at any volume.
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_sum = F.sum("event_count")
    return counts.withColumn(
        "cumulative_share", event_sum.over(running_window) / event_sum.over(full_window)
    )


def _dedup_by_earliest_load(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``load_date`` of each."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.min("load_date").alias("load_date"))
