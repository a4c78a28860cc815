"""The counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built and merged in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run starting at the home slot or the next free slot.
Two bitmaps mark occupied quotients and run ends; the n-th set bit in one corresponds to the n-th set
bit in the other. This lets a filter enumerate its fingerprints in order and makes merging lossless.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

SCHEMA = "remainder_bits long, occupied binary, run_ends binary, counted binary, remainders binary, counters binary"


def _positions_to_bitmap(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _bitmap_to_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


class QuotientFilter(NamedTuple):
    """A filter serialized for shuffling: empty slots are omitted, and only counts above one are stored."""

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counted: bytes
    remainders: bytes
    counters: bytes

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        quotients = _bitmap_to_positions(self.occupied)
        ends = _bitmap_to_positions(self.run_ends)
        run_lengths = (
            ends + 1 - np.maximum(quotients, np.concatenate([[0], ends[:-1] + 1]))
        )
        byte_width = -(-self.remainder_bits // 8)
        slots = np.zeros((run_lengths.sum(), 8), np.uint8)
        slots[:, :byte_width] = np.frombuffer(self.remainders, np.uint8).reshape(
            len(slots), byte_width
        )
        counts = np.ones(len(slots), np.int64)
        counts[_bitmap_to_positions(self.counted)] = np.frombuffer(self.counters, "<i8")
        return (
            np.repeat(quotients, run_lengths) << self.remainder_bits
            | slots.view("<i8").ravel(),
            counts,
        )


def build_filter(
    fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
) -> QuotientFilter:
    """Build a filter with a load factor of at most 0.8, summing the counts of duplicate fingerprints.

    ``fingerprints`` must be non-empty, with all values below ``2 ** fingerprint_bits``.
    """
    order = np.argsort(fingerprints, kind="stable")
    group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
    fingerprints = fingerprints[order][group_starts]
    counts = np.add.reduceat(counts[order], group_starts)
    remainder_bits = max(
        fingerprint_bits - (len(fingerprints) * 5 // 4).bit_length(), 0
    )
    quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)
    ranks = np.arange(len(quotients))
    slots = ranks + np.maximum.accumulate(quotients - ranks)
    return QuotientFilter(
        remainder_bits,
        _positions_to_bitmap(quotients),
        _positions_to_bitmap(slots[np.diff(quotients, append=-1) != 0]),
        _positions_to_bitmap(ranks[counts > 1]),
        remainders.astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : -(-remainder_bits // 8)]
        .tobytes(),
        counts[counts > 1].astype("<i8").tobytes(),
    )


def merge_filters(
    filters: Iterable[QuotientFilter], fingerprint_bits: int
) -> QuotientFilter:
    """Merge ``filters`` into one. Each filter's items are already sorted, so the stable sort only merges runs."""
    fingerprints, counts = zip(
        *(quotient_filter.items() for quotient_filter in filters)
    )
    return build_filter(
        np.concatenate(fingerprints), np.concatenate(counts), fingerprint_bits
    )
