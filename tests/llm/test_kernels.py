"""Tests for the executor-side NumPy kernels, checked against pure Python on generated inputs."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import suffixes
from clickmill.llm.arrays import merge_spans, counts_to_offsets, concat_ranges
from clickmill.llm.fm_index import FmIndex
from clickmill.llm.texts import NON_SPACE, WordBuffer, iter_text_chunks
from clickmill.llm.winnowing import extract_passages

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
TEXT = st.lists(st.sampled_from([1, 1, 2, 70_000]), max_size=60)
SYMBOLS = st.lists(TEXT, min_size=1, max_size=5)


def build_shard(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.array(sum(texts, []), np.int32)
    return suffixes.add_terminators(
        symbols, counts_to_offsets(np.array([len(text) for text in texts]))
    )


@hypothesis_settings
@given(SYMBOLS)
def test_suffix_and_lcp_arrays_match_reference(texts):
    shard, offsets = build_shard(texts)
    all_suffixes = [text[pos:] for text in texts for pos in range(len(text) + 1)]
    suffix_array, ranks = suffixes.suffix_array(shard)
    assert list(suffix_array) == sorted(
        range(len(all_suffixes)), key=all_suffixes.__getitem__
    )
    plcp = suffixes.permuted_lcp_array(
        shard, suffix_array, ranks, offsets[:-1], np.diff(offsets) - 1
    )
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert plcp[pos] == len(
            commonprefix([all_suffixes[prev_pos], all_suffixes[pos]])
        )


def test_suffix_array_handles_shard_too_large_for_packed_sort_keys():
    shard = np.append(np.random.default_rng(0).choice([1, 2**30], 2**21 + 9), 0)
    suffix_array, ranks = suffixes.suffix_array(shard)
    keys = shard[suffix_array[1:]] << 32 | ranks[suffix_array[1:] + 1]
    assert (np.diff(keys) > 0).all()


@hypothesis_settings
@given(
    SYMBOLS, st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1)
)
def test_fm_index_finds_all_occurrences_without_false_positives(texts, phrases):
    shard, _ = build_shard(texts)
    lengths = np.array([len(phrase) for phrase in phrases])
    symbols = np.array([symbol * (symbol in shard) for symbol in sum(phrases, [])])
    matches = FmIndex(shard, sampling=4).find(
        symbols, counts_to_offsets(lengths)[:-1], lengths
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, pos)
        for phrase_index, phrase in enumerate(phrases)
        for pos in range(len(shard))
        if 0 not in phrase and list(shard[pos : pos + len(phrase)]) == phrase
    ]


@hypothesis_settings
@given(
    st.lists(st.text("aab", max_size=120), min_size=1, max_size=4), st.integers(2, 40)
)
def test_passages_cover_each_window_once_and_duplicates_share_anchor(strings, window):
    (texts,) = iter_text_chunks(pa.array([*strings, strings[0] * 3]))
    anchors, starts, counts = extract_passages(texts, window)
    window_starts = concat_ranges(
        texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - window + 1, 0)
    )
    assert list(concat_ranges(starts, counts)) == list(window_starts)
    passage_counts, seen = Counter(anchors), {}
    for pos, anchor in zip(window_starts, np.repeat(anchors, counts)):
        content = texts.data[pos : pos + window]
        assert content not in seen or (
            seen[content] == anchor and passage_counts[anchor] > 1
        )
        seen[content] = anchor


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aaaaAé\0 \t", max_size=40), min_size=1, max_size=9)
)
def test_word_buffer_respects_text_boundaries_and_hashes_match_only_for_equal_words(
    strings,
):
    (texts,) = iter_text_chunks(pa.array(["skipped", *strings], pa.string())[1:])
    words = WordBuffer(texts, NON_SPACE)
    expected = [(s or "").encode().lower().split() for s in strings]
    assert list(np.diff(words.offsets)) == list(map(len, expected))
    actual = words.to_arrow().to_pylist()
    assert actual == sum(expected, [])
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([5, 0, 1, 9]), np.array([7, 5, 2, 10]))
    assert list(zip(starts, ends)) == [(0, 7), (9, 10)]
