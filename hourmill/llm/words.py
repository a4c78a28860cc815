"""Flat-array representation of the words in a chunk of texts, and rolling hashes over word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hourmill.llm.chunks import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_BYTES = ~byte_lookup_table(b" \t\n\v\f\r")


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words do not merge across text boundaries."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2], transitions[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit rolling hash for each window of ``width`` consecutive ``hashes``, indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return splitmix64((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers)


class WordArray:
    """Words indexed consecutively across texts. A word is a maximal run of bytes flagged in ``is_word_byte``.

    ``data`` holds each word followed by one space, ``offsets`` holds each word's byte offset in ``data``,
    and ``bounds`` holds the index of each text's first word, followed by the total word count.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: np.ndarray = NON_WHITESPACE_BYTES
    ):
        data, text_bounds = flatten_bytes(append_newline(texts))
        keep_mask = is_word_byte[data]
        starts, ends = find_runs(keep_mask)
        keep_mask[ends] = True
        self.data = data[keep_mask]
        self.offsets = lengths_to_offsets(ends - starts + 1)
        self.data[self.offsets[1:] - 1] = ord(" ")
        self.bounds = np.searchsorted(starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spelled(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        dict_array = self.spelled().dictionary_encode()
        dict_hashes = map(
            xxhash.xxh3_64_intdigest,
            dict_array.dictionary.to_numpy(zero_copy_only=False),
        )
        return np.fromiter(dict_hashes, np.uint64, len(dict_array.dictionary))[
            dict_array.indices.to_numpy()
        ]

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the space-joined words of each ``[start, end)`` span."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        lengths = np.diff(self.offsets)
        untrimmed = to_binary_array(
            self.data[np.repeat(keep_mask, lengths)],
            lengths_to_offsets(lengths * keep_mask)[self.bounds],
        )
        return pc.ascii_rtrim(untrimmed.view(pa.large_string()), " ")
