"""Mix corpus sources to target word shares by upsampling some and downsampling others.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is an
exponential draw divided by its quality, and documents are selected in key order up to the target.

No source is sorted in full. Its keys are bucketed into narrow bands whose sizes are summed first,
and only the band containing the cutoff is sorted. Everything runs in native Spark SQL.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from clickmill.functions.aggregates import total
from clickmill.llm.frames import (
    exclusive_prefix_sum,
    unwrap_rows,
    with_prefix_sum,
    wrap_rows,
)
from clickmill.operators.joins import Dimension, lookup_join
from clickmill.scratch import checkpoint

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def prose_quality(text: Column) -> Column:
    """Score text from 1 for plain prose down to 0.1 when at least 10% of its bytes are symbols."""
    non_symbol_bytes = octet_length(regexp_replace(text, r"[#$%&*|<>{}~^=]+", ""))
    symbol_ratio = 1 - try_divide(non_symbol_bytes, octet_length(text))
    return greatest(1 - 9 * symbol_ratio, lit(0.1))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, in code point order, nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    ranked = with_prefix_sum(sources, "place", lit(1), [col("source").asc_nulls_last()])
    weight = get(
        lit([float(w) for w in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    band_rows: int = 100_000,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (doc_id, text, source) appears in the mixture.

    A budget of ``total_share`` of all words is allocated by ``weights`` (source, weight). Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.

    Adds these columns, replacing any with the same names: the document's ``size`` in words, its
    ``source_size`` and ``target``, the number of ``copies``, and the words ``taken``. Documents
    are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without words or a positive weight get no budget. A
    null text has size 0. A null or NaN ``quality`` defaults to 1, and documents with a quality of 0
    or less are sampled last. Draws depend only on ``seed``, id and text, so reruns are
    deterministic and duplicate rows are selected or skipped together. Each task sorts at most about
    ``band_rows`` keys.
    """
    text = col("text").cast("string")
    sampling_key = _log_sampling_key(lit(1.0) if quality is None else quality, seed)
    wrapped = wrap_rows(
        docs, source=col("source"), size=word_count(text), key=sampling_key
    )
    keys = checkpoint(wrapped.drop("_row"))

    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("n")
    sources = keys.groupBy("source").agg(*agg_exprs)
    source_weights = weights.groupBy("source").agg(
        F.max(nanvl("weight", lit(0.0))).alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = checkpoint(
        lookup_join(sources, source_weights, "source").withColumn("weight", weight)
    )
    total_words, max_rows = sources.agg(F.sum("source_size"), F.max("n")).first()
    targets = _compute_source_targets(
        sources, total_share * (total_words or 0), max_epochs
    )

    # Regardless of quality, at most 1/e of the log keys fall in any interval of length 1.
    band = floor(col("key") * (16 + math.ceil((max_rows or 0) / band_rows)))
    cutoffs = Dimension.measured(
        _compute_sampling_cutoffs(keys.withColumn("band", band), targets), "source"
    )
    is_sampled = (band < col("last_band")) | (col("key") <= col("last_key"))
    copies = col("epochs") + coalesce(is_sampled.cast("int"), lit(0))
    return unwrap_rows(
        cutoffs.add_to(wrapped, keys),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies.cast("int"),
        taken=copies * col("size"),
    )


def expand_mixture(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mixture`` into one row per copy, numbered by ``epoch``."""
    epochs = array_repeat(lit(0), col("copies"))
    exploded = wrap_rows(plan, epochs=epochs).select("_row", posexplode("epochs"))
    return unwrap_rows(exploded, epoch=col("pos"))


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return ``log(x / quality)``, where ``x`` is a deterministic exponential draw."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    filled_quality = coalesce(nanvl(quality.cast("double"), lit(1.0)), lit(1.0))
    weight = least(greatest(filled_quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
    return log(-log((hash_bits + 0.5) / 2.0**52) / weight)


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a ``remainder`` in words."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            total(cap, is_capped), total(weight, ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            break
        level = next_level
    target = least(cap, weight * level)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    target_cols = {
        "target": target,
        "epochs": epochs,
        "remainder": target - epochs * size,
    }
    return sources.withColumns(target_cols).select(
        "source", "source_size", *target_cols
    )


def _compute_sampling_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the ``last_band`` and ``last_key`` at which each remainder is filled."""
    size = col("size")
    preceding_words = col("before")
    bands = keys.groupBy("source", "band").agg(F.sum(size).alias("size"))
    bands = bands.withColumn(
        "before", exclusive_prefix_sum("size", ["source"], ["band"])
    )
    bands = lookup_join(bands, targets, "source").withColumn(
        "room", col("remainder") - preceding_words
    )
    boundary_bands = bands.filter((col("room") > 0) & (col("room") <= size))
    last_bands = boundary_bands.select("source", col("band").alias("last_band"), "room")
    last_bands = Dimension.measured(last_bands, "source")

    band_keys = last_bands.add_to(keys).filter(col("band") == col("last_band"))
    band_keys = band_keys.groupBy("source", "room", "key").agg(
        F.sum(size).alias("size")
    )
    band_keys = band_keys.withColumn(
        "before", exclusive_prefix_sum("size", ["source"], ["key"])
    )
    sampled = band_keys.filter(preceding_words + size / 2 < col("room"))
    last_keys = sampled.groupBy("source").agg(F.max("key").alias("last_key"))
    return lookup_join(
        lookup_join(targets, last_bands.table, "source"), last_keys, "source"
    )
