"""Exact candidate generation for sets with high-frequency shingles.

Templates and common passages put thousands of documents on one posting list. Comparing all pairs
is infeasible, and dropping the list would lose matches. Four lossless steps avoid both problems:

* **Prefix filter.** With shingles in ascending frequency order, two similar sets share a shingle in
  their prefixes. A document with enough unique text is thus never indexed under a common shingle.
* **Positional filter.** The number of shingles remaining in both sets at that position bounds their
  overlap (Xiao et al., 2008).
* **Leader comparison.** Members are first compared only with their list's most typical member,
  which connects most of a near-duplicate cluster. Only cross-component pairs remain to be checked.
* **Bitmap filter.** Remaining pairs whose parity bitmaps differ in too many bits are pruned inside
  the join, before their full sets are fetched (Sandes et al., 2020).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clickmill.llm.frames import salt, num_shuffle_partitions
from clickmill.llm.shingles import parity_bits
from clickmill.scratch import checkpoint

# Target number of posting list members per join block. Each block is processed in one task.
_BLOCK_SIZE = 256
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]


class PrefixIndex:
    """Inverted index over the rarest shingles of each set in ``sets`` (doc_id, shingles)."""

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._part = threshold.numerator
        self._whole = threshold.denominator
        bitmaps = sets.select(
            "doc_id", parity_bits("shingles", len(_BITMAP_COLUMNS)).alias("bits")
        )
        self._bits = bitmaps.withColumns(
            {name: col("bits")[i] for i, name in enumerate(_BITMAP_COLUMNS)}
        )
        member = struct("doc_id", size("shingles").cast("bigint").alias("size"))
        postings = sets.select(
            explode("shingles").alias("shingle"), member.alias("member")
        )
        posting_lists = _salted_posting_lists(
            postings, col("holders") > 1, holders=count("*")
        )
        shared = posting_lists.select(
            struct("holders", "shingle").alias("entry"), inline("members")
        )
        sorted_shingles = sort_array(collect_list("entry"))["shingle"]
        shared = shared.groupBy("doc_id", "size").agg(sorted_shingles.alias("shared"))

        # Shingles unique to a set sort first, so they count toward its prefix length.
        min_overlap = F.expr(
            f"(size * {self._part} + {self._whole - 1}) div {self._whole}"
        )
        prefix_length = (size("shared") - min_overlap + 1).cast("int")
        prefix_cols = {
            "prefix": F.slice("shared", 1, prefix_length),
            "shared": size("shared"),
        }
        self._prefixes = checkpoint(
            shared.filter(prefix_length > 0).withColumns(prefix_cols)
        )

    def leader_pairs(self) -> DataFrame:
        """Return candidate pairs (left, right) of each posting list's leader and its members."""
        member = col("member")
        posting_lists = _salted_posting_lists(
            _build_postings(self._prefixes), lit(True), leader=F.min(member)
        )
        leader = col("leader")
        candidates = F.filter(
            "members", lambda candidate: self._may_link(leader, candidate)
        )
        return _distinct_pairs(
            posting_lists.select(leader["doc_id"], explode(candidates["doc_id"]))
        )

    def open_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs (left, right) not already connected in ``components``."""
        roots = components.select(col("node").alias("doc_id"), "root")
        with_roots = self._prefixes.join(roots, "doc_id", "left")
        postings = _build_postings(with_roots, coalesce("root", "doc_id").alias("root"))
        bounds = struct(
            F.max("member.rest").alias("rest"), F.min("member.size").alias("size")
        )
        posting_lists = _salted_posting_lists(
            postings,
            col("mixed"),
            mixed=F.min("member.root") < F.max("member.root"),
            main=F.min("member")["root"],
            best=bounds,
            blocks=ceil(count("*") / _BLOCK_SIZE),
        )
        candidates = F.filter(
            "members", lambda member: self._may_link(member, col("best"))
        )
        entries = posting_lists.select("shingle", "main", "blocks", inline(candidates))
        return self._across_components(
            checkpoint(entries.join(self._bits.drop("bits"), "doc_id"))
        )

    def _across_components(self, entries: DataFrame) -> DataFrame:
        """Join members outside a posting list's ``main`` component to every block of that list."""
        hash_block = pmod(xxhash64("doc_id"), col("blocks"))
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        join_keys = ["shingle", "block"]
        num_partitions = num_shuffle_partitions(entries)
        members = entries.withColumn("block", hash_block).repartition(
            num_partitions, *join_keys
        )
        replicated = entries.filter("root <> main").withColumn("block", all_blocks)
        joined = members.alias("one").join(
            replicated.alias("other").hint("merge"), join_keys
        )

        left, right = (
            struct(f"{side}.rest", f"{side}.size") for side in ("one", "other")
        )
        hamming_distance = sum(
            F.expr(f"bit_count(one.{name} ^ other.{name})") for name in _BITMAP_COLUMNS
        )
        scaled_limit = (left["size"] + right["size"]) * (self._whole - self._part)
        is_candidate = self._may_link(left, right) & (
            hamming_distance * (self._whole + self._part) <= scaled_limit
        )
        ordered_pairs = joined.filter("one.root = one.main OR one.root < other.root")
        return _distinct_pairs(
            ordered_pairs.filter(is_candidate).select("one.doc_id", "other.doc_id")
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Apply the positional filter, assuming this is the first shingle the two members share."""
        max_overlap = least(left["rest"], right["rest"])
        return (
            max_overlap * self._whole
            >= (left["size"] + right["size"] - max_overlap) * self._part
        )


def _build_postings(prefixes: DataFrame, *extra_fields: Column) -> DataFrame:
    """Explode prefixes to (shingle, member) rows. Members with fewer rarer shingles sort first."""
    entries = prefixes.select("*", posexplode("prefix").alias("index", "shingle"))
    num_remaining = (col("shared") - col("index")).cast("bigint")
    num_preceding = (col("size") - num_remaining).alias("before")
    member = struct(
        num_preceding, "doc_id", "size", num_remaining.alias("rest"), *extra_fields
    )
    return entries.select("shingle", member.alias("member"))


def _salted_posting_lists(
    postings: DataFrame, condition: Column, **aggregates: Column
) -> DataFrame:
    """Build salted ``members`` lists with per-shingle ``aggregates``, filtered by ``condition``."""
    salted = postings.withColumn("salt", salt(postings, "member.doc_id"))
    buckets = salted.groupBy("shingle", "salt").agg(
        collect_list("member").alias("members")
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    stats = salted.groupBy("shingle").agg(collect_set("salt").alias("salt"), *agg_exprs)
    replicated_stats = stats.filter(condition).withColumn("salt", explode("salt"))
    return buckets.join(replicated_stats, ["shingle", "salt"])


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate id pairs, dropping self-pairs and putting the smaller id on the left."""
    pairs = pairs.toDF("one", "other").filter(col("one") != col("other"))
    left = least("one", "other")
    right = greatest("one", "other")
    return pairs.select(left.alias("left"), right.alias("right")).distinct()
