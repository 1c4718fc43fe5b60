"""Deduplicate exact substrings across the corpus using sharded suffix arrays.

Sharding by document range would require searching every shard for the text of all the others.
Shards are partitioned by content instead, which keeps the work linear in the corpus size:

1. Batch documents into compressed packs and split them into passages with ``winnowing``.
2. Count anchors. A passage with a unique anchor can't contain a duplicate and is not shuffled.
3. Shard the remaining passages by anchor. Build a suffix array and an LCP array for each shard, so
   that equal windows are adjacent, and mark all but the earliest occurrence for removal.
4. Salt skewed anchors, such as one in a common footer, across several shards. Each of these shards
   emits its remaining windows as sorted runs, which are merged by binary search.
5. Cogroup the removal spans with their packs and apply them.

Hashes are only used for partitioning. Duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from clickmill.llm import arrays
from clickmill.llm.arrays import SPANS_TYPE
from clickmill.llm.frames import dedup_by_id, num_shuffle_partitions
from clickmill.llm.suffixes import permuted_lcp_array, suffix_array, add_terminators
from clickmill.llm.texts import (
    TextBuffer,
    hash_substrings,
    iter_text_chunks,
    substrings,
)
from clickmill.llm.winnowing import extract_passages
from clickmill.scratch import checkpoint

# Bytes of text per anchor-counting bucket, which corresponds to about half a million anchors.
_BYTES_PER_BUCKET = 16 * 2**20

# A run stores every window in full, so it is far larger than its shard and is merged in slices.
_SLICES_PER_SHARD = 32

# A pack's id is its first doc_id. All intermediate positions are relative to the start of the pack.
_PACK_SCHEMA = "pack bigint, doc_ids array<bigint>, offsets array<bigint>, data binary"
_TAG_COUNTS_SCHEMA = "bucket int, pack bigint, tags array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = "pack bigint, anchors array<bigint>, parts array<int>"
_PASSAGE_SCHEMA = (
    "anchor bigint, parts int, pack bigint, doc_id bigint, start int, data binary"
)
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)

# Each row holds either ``_REMOVAL_SPAN_DTYPE`` records or a sorted run to be merged by ``key``.
_PARTIAL_RESULT_SCHEMA = "is_run boolean, key bigint, records binary"
_REMOVAL_SPAN_DTYPE = np.dtype([("pack", "<i8"), ("start", "<i4"), ("end", "<i4")])
_LOCATION_FIELDS = [("doc_id", "<i8"), ("pack", "<i8"), ("start", "<i4")]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 100,
    pack_bytes: int = 2 * 2**20,
    shard_passages: int = 4096,
) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) covered by a window that occurred earlier.

    A window is ``window`` consecutive UTF-8 bytes of one text. An occurrence is earlier if it has a
    smaller doc_id, or a smaller offset in the same text; occurrences may overlap. Windows are
    compared on the original input, before anything is removed.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, the
    ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD for any split character.

    Null text is treated as empty. Rows with the same id are deduplicated to the maximum text. Rows
    with a null id can't be ordered, so they pass through intact and don't affect other rows. Other
    columns are ignored. ``pack_bytes`` and ``shard_passages`` bound task memory and don't affect
    the result.
    """
    if window < 2:
        raise ValueError("A window must have at least two bytes")
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    deduped = dedup_by_id(texts, "doc_id", "text")
    packs = checkpoint(
        deduped.mapInArrow(partial(_pack_texts, size=pack_bytes), _PACK_SCHEMA)
    )
    total_bytes = packs.agg(F.sum(element_at("offsets", -1))).first()[0] or 0
    num_buckets = max(
        num_shuffle_partitions(docs), math.ceil(total_bytes / _BYTES_PER_BUCKET)
    )
    stages = _DedupStages(window, num_buckets, shard_passages)

    by_pack = packs.groupBy("pack")
    tag_counts = packs.mapInArrow(stages.tally_anchors, _TAG_COUNTS_SCHEMA)
    shared_anchors = tag_counts.groupBy("bucket").applyInArrow(
        lambda rows: stages.shared(rows), _SHARED_ANCHORS_SCHEMA
    )
    passages = by_pack.cogroup(shared_anchors.groupBy("pack")).applyInArrow(
        lambda pack, anchors: stages.shared_passages(pack, anchors), _PASSAGE_SCHEMA
    )
    passages = passages.withColumn(
        "part", pmod(xxhash64("doc_id", "start"), col("parts"))
    )
    shard_results = _repartition_and_sort(passages, "anchor", "part").mapInArrow(
        stages.search_shards, _PARTIAL_RESULT_SCHEMA
    )
    spans = _repartition_and_sort(shard_results, "is_run", "key").mapInArrow(
        stages.merge_runs, _PARTIAL_RESULT_SCHEMA
    )
    result = by_pack.cogroup(spans.groupBy("key")).applyInArrow(
        _apply_removal_spans, _RESULT_SCHEMA
    )
    result = result.union(_passthrough_results(texts.filter(col("doc_id").isNull())))
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys)


def _passthrough_results(texts: DataFrame) -> DataFrame:
    data = coalesce("text", lit("")).cast("binary")
    return texts.select(
        "doc_id", octet_length(data), lit(0), array().cast(SPANS_TYPE), data
    )


def _pack_texts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for texts in iter_text_chunks(batch["text"], size):
            chunk_ids = ids[: texts.count]
            ids = ids[texts.count :]
            data = pa.compress(texts.data, "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "pack": chunk_ids[:1],
                    "doc_ids": [chunk_ids],
                    "offsets": [texts.offsets],
                    "data": [data],
                }
            )


def _unpack_texts(
    packs: pa.RecordBatch | pa.Table, row: int = 0
) -> tuple[np.ndarray, TextBuffer]:
    """Decompress one pack and return its document ids and texts."""
    offsets = packs["offsets"][row].values.to_numpy()
    data = pa.decompress(
        packs["data"][row].as_buffer(), offsets[-1], "zstd", asbytes=True
    )
    return packs["doc_ids"][row].values.to_numpy(), TextBuffer(data, offsets)


def _build_partial_results(
    is_run: bool, keys: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Group ``records`` into one ``_PARTIAL_RESULT_SCHEMA`` row per key, preserving their order."""
    order = np.argsort(keys, kind="stable")
    key_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    blobs = TextBuffer(
        records[order].tobytes(), np.append(key_starts, len(keys)) * records.itemsize
    )
    flags = np.full(len(key_starts), is_run)
    return pa.record_batch(
        {"is_run": flags, "key": keys[order[key_starts]], "records": blobs.to_arrow()}
    )


def _build_removal_spans(
    pack_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays([pack_ids, starts, ends], _REMOVAL_SPAN_DTYPE)


def _read_removal_spans(findings: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(findings["records"].to_pylist()), _REMOVAL_SPAN_DTYPE)


class _DedupStages:
    """Executor-side logic for steps 2 to 4 in the module docstring."""

    def __init__(self, window: int, num_buckets: int, shard_passages: int):
        self.window = window
        self.buckets = num_buckets
        self.shard_passages = shard_passages
        self.run_record = np.dtype([("data", f"S{window}"), *_LOCATION_FIELDS])

    def _shorten(self, anchors: np.ndarray) -> np.ndarray:
        """Reduce anchors to a bucket and a 32-bit tag. Collisions only shuffle extra passages."""
        buckets = (anchors >> np.uint64(32)) % np.uint64(self.buckets)
        return (buckets << np.uint64(32) | anchors & np.uint64(0xFFFFFFFF)).astype(
            np.int64
        )

    def tally_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count passages per anchor within each pack."""
        for packs in batches:
            for row in range(len(packs)):
                ids, texts = _unpack_texts(packs, row)
                anchors = self._shorten(extract_passages(texts, self.window).anchors)
                anchors, counts = np.unique(anchors, return_counts=True)
                bucket_starts = np.flatnonzero(arrays.run_start_mask(anchors >> 32))
                offsets = np.append(bucket_starts, len(anchors))
                columns = {
                    "bucket": (anchors[bucket_starts] >> 32).astype(np.int32),
                    "pack": np.full(len(bucket_starts), ids[0]),
                    "tags": arrays.list_array(offsets, anchors.astype(np.int32)),
                    "counts": arrays.list_array(offsets, counts.astype(np.int32)),
                }
                yield pa.record_batch(columns)

    def shared(self, tag_counts: pa.Table) -> pa.Table:
        """Return each pack's repeated anchors in one bucket, with the shard count per anchor."""
        offsets, tags = arrays.unpack_lists(tag_counts["tags"].combine_chunks())
        _, counts = arrays.unpack_lists(tag_counts["counts"].combine_chunks())
        _, inverse = np.unique(tags, return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse]
        repeated = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(repeated, offsets)
        anchors = (
            tags[repeated].astype(np.int64) & 0xFFFFFFFF
            | tag_counts["bucket"][0].as_py() << 32
        )
        num_parts = np.ceil(totals[repeated] / self.shard_passages).astype(np.int32)
        columns = {
            "pack": tag_counts["pack"],
            "anchors": arrays.list_array(offsets, anchors),
            "parts": arrays.list_array(offsets, num_parts),
        }
        return pa.table(columns).filter(np.diff(offsets) > 0)

    def shared_passages(self, pack: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract the passages of one pack whose anchors occur more than once in the corpus."""
        ids, texts = _unpack_texts(pack)
        _, repeated_anchors = arrays.unpack_lists(
            shared_anchors["anchors"].combine_chunks()
        )
        _, num_parts = arrays.unpack_lists(shared_anchors["parts"].combine_chunks())
        anchors, starts, counts = extract_passages(texts, self.window)
        anchors = self._shorten(anchors)
        mask = np.isin(anchors, repeated_anchors, kind="sort")
        anchors = anchors[mask]
        starts = starts[mask]
        lengths = counts[mask] + self.window - 1
        order = np.argsort(repeated_anchors)
        columns = {
            "anchor": anchors,
            "parts": num_parts[
                order[np.searchsorted(repeated_anchors, anchors, sorter=order)]
            ],
            "pack": np.full(len(starts), ids[0]),
            "doc_id": ids[np.searchsorted(texts.offsets, starts, "right") - 1],
            "start": starts.astype(np.int32),
            "data": substrings(texts.data, starts, lengths).to_arrow(),
        }
        return pa.table(columns)

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split sorted passages into shards at (anchor, part) boundaries and search each shard."""
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            is_group_start = arrays.run_start_mask(
                rows["anchor"].to_numpy(), rows["part"].to_numpy()
            )
            group_starts = np.flatnonzero(is_group_start)
            for first, end in arrays.chunk_by_size(
                group_starts, self.shard_passages // 2
            ):
                yield from self._search(rows[group_starts[first] : group_starts[end]])
            pending = [rows[group_starts[-1] :]]
        for rows in pending:
            yield from self._search(rows)

    def _search(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield one shard's removal spans, and sorted runs for cross-shard deduplication."""
        passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        anchor, num_parts, pack, doc_id, start = [
            column.to_numpy() for column in passages.columns[:5]
        ]
        (texts,) = iter_text_chunks(passages["data"], 2**62)
        rows, offsets, is_earliest = _sorted_windows(texts, self.window)

        dup_rows = rows[~is_earliest]
        dup_offsets = offsets[~is_earliest]
        dup_rows, span_starts, span_ends = arrays.merge_spans_by_row(
            dup_rows, dup_offsets, dup_offsets + self.window
        )
        spans = _build_removal_spans(
            pack[dup_rows], start[dup_rows] + span_starts, start[dup_rows] + span_ends
        )
        yield _build_partial_results(
            False, np.full(len(spans), doc_id[0] ^ anchor[0]), spans
        )

        needs_merge = is_earliest & (num_parts[rows] > 1)
        if needs_merge.any():
            rows = rows[needs_merge]
            offsets = offsets[needs_merge]
            substring_args = (
                texts.data,
                texts.offsets[rows] + offsets,
                np.full(len(rows), self.window),
            )
            data = np.frombuffer(
                substrings(*substring_args).data, self.run_record["data"]
            )
            columns = [data, doc_id[rows], pack[rows], start[rows] + offsets]
            slice_ids = hash_substrings(*substring_args) % (
                num_parts[rows].astype(np.uint64) * _SLICES_PER_SHARD
            )
            keys = (arrays.mix64(anchor[rows].astype(np.uint64)) + slice_ids).astype(
                np.int64
            )
            yield _build_partial_results(
                True, keys, np.rec.fromarrays(columns, self.run_record)
            )

    def merge_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Re-key removal spans by pack, then merge each key's runs to find further spans.

        The input must be sorted so that span rows precede run rows.
        """
        for batch in batches:
            is_run = batch["is_run"].to_numpy(zero_copy_only=False)
            spans = _read_removal_spans(batch.filter(~is_run))
            yield _build_partial_results(False, spans["pack"], spans)
            if is_run.any():
                runs = self._runs(batch.filter(is_run), batches)
                for _, group in groupby(runs, itemgetter(0)):
                    for duplicates in _merge_sorted_runs(run for _, run in group):
                        spans = _build_removal_spans(
                            duplicates["pack"],
                            duplicates["start"],
                            duplicates["start"] + self.window,
                        )
                        yield _build_partial_results(False, spans["pack"], spans)

    def _runs(
        self, batch: pa.RecordBatch | None, remaining_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        while batch is not None:
            for key, records in zip(batch["key"].to_pylist(), batch["records"]):
                yield key, np.frombuffer(records.as_py(), self.run_record)
            batch = next(remaining_batches, None)


def _sorted_windows(
    texts: TextBuffer, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, start offset and first-occurrence flag, in suffix order."""
    data = np.frombuffer(texts.data, np.uint8)
    byte_to_symbol = np.cumsum(np.bincount(data) > 0).astype(np.uint16)
    shard, offsets = add_terminators(byte_to_symbol[data], texts.offsets)
    counts = np.diff(texts.offsets) - window + 1
    suffixes, ranks = suffix_array(shard)
    plcp = permuted_lcp_array(shard, suffixes, ranks, offsets[:-1], counts)

    positions = suffixes[np.sort(ranks[arrays.concat_ranges(offsets[:-1], counts)])]
    is_group_start = plcp[positions] < window
    earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    rows = arrays.parent_indices(offsets)[positions]
    return (
        rows,
        positions - offsets[rows],
        positions == earliest[np.cumsum(is_group_start) - 1],
    )


def _merge_sorted_runs(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge sorted runs, similar lengths first, and yield the duplicate windows."""
    stack = []
    for run in runs:
        while stack and len(stack[-1]) <= 2 * len(run):
            run, duplicates = _merge(stack.pop(), run)
            yield duplicates
        stack.append(run)
    while len(stack) > 1:
        run, duplicates = _merge(stack.pop(-2), stack.pop())
        stack.append(run)
        yield duplicates


def _merge(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs by binary search, returning later duplicates separately."""
    indices = np.searchsorted(left["data"], right["data"])
    is_match = left["data"].take(indices, mode="clip") == right["data"]
    left_matches = left[indices[is_match]]
    right_matches = right[is_match]
    same_doc = right_matches["doc_id"] == left_matches["doc_id"]
    right_is_earlier = np.where(
        same_doc,
        right_matches["start"] < left_matches["start"],
        right_matches["doc_id"] < left_matches["doc_id"],
    )
    merged = left.copy()
    merged[indices[is_match][right_is_earlier]] = right_matches[right_is_earlier]
    duplicates = np.concatenate(
        [left_matches[right_is_earlier], right_matches[~right_is_earlier]]
    )
    return np.insert(merged, indices[~is_match], right[~is_match]), duplicates


def _apply_removal_spans(pack: pa.Table, findings: pa.Table) -> pa.Table:
    """Remove the spans in ``findings`` from one pack and return a result row per document."""
    ids, texts = _unpack_texts(pack)
    spans = _read_removal_spans(findings)
    rows = np.searchsorted(texts.offsets, spans["start"], "right") - 1
    rows, starts, ends = arrays.merge_spans_by_row(rows, spans["start"], spans["end"])
    bounds = np.column_stack([starts, ends]).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(texts.data))
    is_kept = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_bytes = np.frombuffer(texts.data, np.uint8)[is_kept].tobytes()
    sizes = np.diff(texts.offsets)
    doc_starts = texts.offsets[rows]
    num_removed = np.bincount(rows, ends - starts, texts.count).astype(np.int64)
    columns = {
        "doc_id": ids,
        "n_bytes": sizes,
        "n_removed": num_removed,
        "spans": arrays.build_span_array(
            rows, starts - doc_starts, ends - doc_starts, texts.count
        ),
        "kept": TextBuffer(
            kept_bytes, arrays.counts_to_offsets(sizes - num_removed)
        ).to_arrow(),
    }
    return pa.table(columns)
