"""Encode texts as token ids using the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from clickmill.llm import arrays
from clickmill.llm.texts import TextBuffer, iter_text_chunks

# Sizes of the per-task token id cache, the text per cache lookup, and the text per tokenizer input.
_CACHE_BYTES = 16 * 2**20
_LOOKUP_BYTES = 3 * 2**20
_CALL_BYTES = 2**12


def token_ids(
    spark: SparkSession, text: Column, tokenizer_file: str, eos_id: int
) -> Column:
    """Encode ``text`` without truncating or adding special tokens, then append ``eos_id``.

    Null text is treated as empty. ``tokenizer_file`` is read on the driver and broadcast.
    """
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast(
        (config_json, _token_sizes(json.loads(config_json)))
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core, so extra threads would only use more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast.value[0])
        token_sizes = broadcast.value[1]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # The library never frees this cache, so a reused worker would leak one per task.
            tokenizer.model._resize_cache(0)
        encoder = _CachingEncoder(tokenizer, token_sizes)
        for batch in batches:
            if token_sizes is None:
                encoded_chunks = [_encode_each(tokenizer, batch.fill_null(""))]
            else:
                encoded_chunks = map(
                    encoder.encode, iter_text_chunks(batch, _LOOKUP_BYTES)
                )
            yield pa.concat_arrays(
                [_append_eos(chunk, eos_id) for chunk in encoded_chunks]
            )

    return encode(make_valid_utf8(text.cast("string")))


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by token id.

    Returns None unless the tokenizer is plain byte-level BPE, which ``_word_boundaries`` requires.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    size_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    size_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [size_by_id.get(token_id, 0) for token_id in range(max(size_by_id) + 1)]
    )


def _word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return the offsets of guaranteed byte-level token boundaries, including text boundaries.

    A token always starts at a space or line feed that follows a visible character, and at a full
    stop or comma that follows a letter. Characters from U+00C0 to U+07FF all count as visible.
    """
    data = np.frombuffer(bytes(2) + texts.data + bytes(1), np.uint8)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_visible = (prev > ord(" ")) & (prev < 0x7F) | (prev2 >= 0xC3)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, token_sizes: np.ndarray):
        self._tokenizer = tokenizer
        self._sizes = token_sizes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        """Return the token ids of each text."""
        boundaries = _word_boundaries(texts)
        words = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        encoded = [
            _encode_words(self._tokenizer, self._sizes, chunk)
            for chunk in iter_text_chunks(misses)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        token_lists = ids.take(cache_indices[words.indices.to_numpy()])
        offsets = token_lists.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return arrays.list_array(offsets, token_lists.values)


def _encode_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: TextBuffer
) -> pa.ListArray:
    """Return the token ids of each word.

    To reduce tokenizer calls, adjacent words are concatenated where a token boundary is guaranteed.
    """
    concatenated = TextBuffer(words.data, words.offsets[[0, -1]])
    is_boundary = np.isin(
        words.offsets, _word_boundaries(concatenated)[1:-1], kind="table"
    )
    should_split = ~is_boundary | arrays.run_start_mask(words.offsets // _CALL_BYTES)
    strings = TextBuffer(words.data, words.offsets[should_split]).to_arrow()
    ids = _encode_each(tokenizer, strings).values.to_numpy()
    return arrays.list_array(
        np.searchsorted(arrays.counts_to_offsets(token_sizes[ids]), words.offsets), ids
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = []
    for chunk in iter_text_chunks(texts, 16 * _CALL_BYTES):
        strings = chunk.to_arrow().cast(pa.string()).to_pylist()
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        offsets = arrays.counts_to_offsets(np.fromiter(map(len, ids), np.int64))
        encoded.append(
            arrays.list_array(offsets, np.fromiter(chain.from_iterable(ids), np.int32))
        )
    return pa.concat_arrays(encoded)


def _append_eos(token_lists: pa.ListArray, eos_id: int) -> pa.ListArray:
    offsets, ids = arrays.unpack_lists(token_lists)
    return arrays.list_array(
        offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], eos_id)
    )
