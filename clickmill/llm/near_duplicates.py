"""Cluster duplicate and near-duplicate documents using bottom-k MinHash.

1. Hash each document's shingles with a single hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are reduced to one representative.
2. Build a posting list for each sketch value to find overlapping sketches.
3. Estimate similarity from the k smallest values in the union of two sketches, pruning most pairs.
4. Verify the remaining pairs on their full sets and group the matches into connected components.

Posting lists too long for pairwise comparison are handled by the exact search in ``crowded_sets``.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    sort_array,
)

from clickmill.llm.components import connected_components
from clickmill.llm.crowded_sets import PrefixIndex
from clickmill.llm.frames import let, dedup_by_id, salted_lookup, unwrap_rows, wrap_rows
from clickmill.llm.shingles import bottom_k_sketch, shingle_set
from clickmill.operators.joins import Dimension, bloom_prefilter
from clickmill.scratch import checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    Documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Sketches of ``sketch_size`` values have a false negative rate of at most ``miss``
    at the threshold, and a much lower one above it. Posting lists of up to ``short_list`` documents
    are expanded into pairs directly.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    sketch_size: int = 48
    miss: float = 1e-7
    short_list: int = 8

    def least_agreement(self) -> int:
        """Return the minimum overlap to require in a union sketch, given the ``miss`` rate."""
        size = self.sketch_size
        jaccard = float(self.threshold)
        cdf = 0.0
        for overlap in range(size + 1):
            cdf += (
                math.comb(size, overlap)
                * jaccard**overlap
                * (1 - jaccard) ** (size - overlap)
            )
            if cdf > self.miss:
                break
        if not overlap:
            raise ValueError(
                f"Sketches of {size} values miss more than {self.miss} of the links"
            )
        return overlap

    def is_likely(self, left: Column, right: Column) -> Column:
        """Check whether two sorted sets are a candidate pair, based on their union's sketch."""
        size = self.sketch_size
        left, right = F.slice(left, 1, size), F.slice(right, 1, size)

        def has_min_overlap(union: Column) -> Column:
            overlap = F.size(array_intersect(union, array_intersect(left, right)))
            return overlap * size >= F.size(union) * self.least_agreement()

        return let(
            F.slice(sort_array(array_union(left, right)), 1, size), has_min_overlap
        )

    def is_met(self, left: Column, right: Column) -> Column:
        """Check whether two full sets meet the Jaccard threshold."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        overlap = F.size(array_intersect(left, right)).cast("bigint")
        return (
            overlap * (numerator + denominator)
            >= (F.size(left).cast("bigint") + F.size(right)) * numerator
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) that match directly or transitively.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster) and ``kept`` (whether the document has that id).

    A text that is null or has no words never matches. Rows that share an id are deduplicated to the
    one with the greatest text. Rows with a null id can't be matched and are kept with a null
    ``component_id``. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    deduped = dedup_by_id(texts, "doc_id", "text")
    summary = bottom_k_sketch("text", config.width, config.sketch_size).alias("summary")
    all_docs = deduped.union(texts.filter(col("doc_id").isNull()))
    sketches = checkpoint(
        all_docs.select("doc_id", summary).select("doc_id", "summary.*")
    )

    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    eligible = sketches.filter(is_eligible)
    representatives = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        first("sketch").alias("sketch"),
        F.max(F.size("sketch")).alias("size"),
    )
    roots = _find_duplicate_components(
        deduped, representatives, sketches, config
    ).withColumnRenamed("node", "doc_id")
    component_id = coalesce("root", "doc_id").alias("component_id")
    digest_components = representatives.join(roots, "doc_id", "left").select(
        "digest", component_id
    )
    clustered = salted_lookup(
        eligible.drop("sketch"), digest_components, ["digest"], "doc_id"
    ).drop("digest")
    ineligible = sketches.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id")
    return clustered.union(ineligible).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row of ``docs`` for each document that ``group_near_duplicates`` keeps."""
    duplicates = group_near_duplicates(docs, config).filter(~col("kept"))
    duplicates = Dimension.measured(duplicates.select("doc_id", "kept"), "doc_id")
    wrapped = wrap_rows(
        dedup_by_id(docs, "doc_id", "text"), doc_id=col("doc_id").cast("bigint")
    )
    deduped = unwrap_rows(duplicates.add_to(wrapped).filter(col("kept").isNull()))
    return deduped.union(docs.filter(col("doc_id").isNull()))


def _find_duplicate_components(
    texts: DataFrame,
    representatives: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the connected components (node, root) of the matches among ``representatives``."""
    overlaps = checkpoint(_count_overlaps(representatives, config.short_list))
    candidates = checkpoint(_candidate_pairs(overlaps, sketches, config))
    hot_shingle_docs = _find_hot_shingle_docs(overlaps, representatives, config)
    candidate_docs = candidates.select(explode(array("left", "right")), lit(False))
    required_docs = hot_shingle_docs.withColumn("crowded", lit(True)).union(
        candidate_docs
    )
    required_docs = checkpoint(
        required_docs.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    )
    texts = bloom_prefilter(
        texts, required_docs.select("doc_id"), required_docs.count()
    )
    shingles = shingle_set("text", config.width).alias("shingles")
    sets = checkpoint(
        texts.join(required_docs, "doc_id").select("doc_id", "crowded", shingles)
    )

    prefix_index = PrefixIndex(sets.filter("crowded"), config.threshold)
    initial_pairs = checkpoint(candidates.union(prefix_index.leader_pairs()).distinct())
    components = connected_components(_verify_pairs(initial_pairs, sets, config))
    remaining_pairs = checkpoint(
        prefix_index.open_pairs(components).join(
            initial_pairs, ["left", "right"], "left_anti"
        )
    )
    if remaining_pairs.isEmpty():
        return components
    new_edges = checkpoint(_verify_pairs(remaining_pairs, sets, config))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _count_overlaps(representatives: DataFrame, max_list_size: int) -> DataFrame:
    """Count the short posting lists shared by each pair of documents, including self-pairs."""
    postings = representatives.select("doc_id", explode("sketch").alias("value"))
    # Spark also applies this limit before the shuffle, so a hot value shuffles only a few rows.
    row_number = F.row_number().over(Window.partitionBy("value").orderBy("doc_id"))
    truncated = postings.withColumn("place", row_number).filter(
        col("place") <= max_list_size + 1
    )
    posting_lists = truncated.groupBy("value").agg(collect_list("doc_id").alias("ids"))
    exploded = posting_lists.filter(F.size("ids") <= max_list_size).select(
        explode("ids").alias("left"), "ids"
    )
    pairs = exploded.select("left", explode("ids").alias("right"))
    return pairs.filter(col("left") <= col("right")).groupBy("left", "right").count()


def _candidate_pairs(
    overlaps: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the overlapping pairs that pass the sketch filter. Pairs per document are bounded."""
    pairs = overlaps.filter(col("left") < col("right"))
    for side in ("left", "right"):
        pairs = pairs.join(
            sketches.select("doc_id", "sketch").toDF(side, f"{side}_set"), side
        )
    is_candidate = config.is_likely(col("left_set"), col("right_set"))
    return pairs.filter(is_candidate).select("left", "right")


def _find_hot_shingle_docs(
    overlaps: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find documents with enough sketch values on long posting lists to match on those alone."""
    self_overlaps = overlaps.filter(col("left") == col("right")).withColumnRenamed(
        "left", "doc_id"
    )
    sizes = representatives.select("doc_id", "size").join(
        self_overlaps, "doc_id", "left"
    )
    num_hot_values = col("size") - coalesce("count", lit(0))
    has_min_overlap = (
        num_hot_values * config.sketch_size >= col("size") * config.least_agreement()
    )
    return sizes.filter(has_min_overlap).select("doc_id")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose full sets match, using salted joins to handle skewed ids."""
    pair_ids = pairs
    for side, other_side in (("left", "right"), ("right", "left")):
        lookup_df = sets.select("doc_id", "shingles").toDF(side, f"{side}_set")
        pairs = salted_lookup(pairs, lookup_df, [side], other_side, keys_from=pair_ids)
    left = col("left_set")
    right = col("right_set")
    is_match = config.is_likely(left, right) & config.is_met(left, right)
    return pairs.filter(is_match).select("left", "right")
