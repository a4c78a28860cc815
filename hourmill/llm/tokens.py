"""Encode texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import copy
import itertools
import json
import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hourmill.errors import MissingArguments
from hourmill.llm.chunks import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    map_chunks,
    concat_ranges,
)
from hourmill.llm.words import byte_lookup_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 1_000_000
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 128
# Each encode call scans the whole word cache, so use larger batches to amortize the cost.
_CHUNKS_PER_BATCH = 4
# Bytes that cannot start a Unicode whitespace character or a special token.
_WORD_START_BYTES = ~byte_lookup_table(bytes(range(0x21)) + b"<\xc2\xe1\xe2\xe3")


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingArguments(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _supports_word_splitting(config: dict) -> bool:
    """Return True if tokens map directly to input bytes and never cross the space before a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsafe_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = (model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"))
    safe_token_flags = (
        token["content"].startswith("<")
        and token["content"].isascii()
        and " " not in token["content"]
        for token in config["added_tokens"]
    )
    strip_flags = (
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    return (
        is_byte_level
        and all(safe_token_flags)
        and not any((*unsafe_options, *affixes, *strip_flags))
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space is followed by the start of a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _WORD_START_BYTES[data[1:]]
    return is_boundary


class DocumentEncoder:
    """Tokenizes documents in Spark tasks. The tokenizer file is read on the driver, so executors need no copy.

    With a byte-level BPE, each worker encodes a distinct word once and caches the result, which produces
    the same ids several times faster. If ``end_id`` is a special token, special token strings in the input
    are encoded as plain text, so a text cannot inject an end-of-document token.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, np.int64)
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        # A Python worker retains the broadcast value, and its word cache, until it runs a task that does not use it.
        self._per_worker = spark.sparkContext.broadcast(copy.copy(self))

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        keep_count = len(self._words) // 2
        self._words, self._bounds = (
            self._words[:keep_count],
            self._bounds[: keep_count + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = (
            self.end_id in self._tokenizer.get_added_tokens_decoder()
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(
            itertools.chain.from_iterable(ids), np.uint32
        ), lengths_to_offsets(list(map(len, ids)))

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in batches, using token byte lengths to split the ids by word."""
        data, bounds = flatten_bytes(words)
        merge_with_previous = _word_boundary_mask(data)[bounds] & (
            np.diff(bounds, append=0) > 1
        )
        merge_with_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(to_binary_array(data, bounds[~merge_with_previous]))
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds[1:], side="right"
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget_later_half()
        data, text_bounds = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        dict_array = to_binary_array(data, word_bounds).dictionary_encode()
        cache_slots = np.full(len(dict_array.dictionary) + 1, -1)
        cache_slots[
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_slots[:-1] < 0)
        if len(cache_misses):
            cache_slots[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            self._learn(dict_array.dictionary.take(cache_misses))
        word_slots = cache_slots[dict_array.indices.to_numpy()]
        lengths = self._bounds[word_slots + 1] - self._bounds[word_slots]
        return (
            self._ids[concat_ranges(self._bounds[word_slots], lengths)],
            lengths_to_offsets(lengths)[word_bounds.searchsorted(text_bounds)],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offsets into them."""
        if self._tokenizer is None:
            self._load()
        ids, bounds = (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def map_encoded(
        self,
        df: DataFrame,
        kernel: Callable[
            [pa.RecordBatch, np.ndarray, np.ndarray], Mapping[str, object]
        ],
        schema: str,
    ) -> DataFrame:
        """Tokenize each chunk and call ``kernel(chunk, ids, bounds)``, which returns output columns as named arrays."""
        broadcast_encoder = self._per_worker
        return map_chunks(
            df,
            lambda chunk: kernel(chunk, *broadcast_encoder.value.encode(chunk["text"])),
            schema,
            _CHUNKS_PER_BATCH,
        )
