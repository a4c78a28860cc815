"""A table-backed Bloom filter that separates keys that are definitely new from keys that may already exist.

This is a split-block filter (Putze, Sanders and Singler, 2007): all bits for a key fall in one block of
four 64-bit words. Each block is a row, so the filter is built with a bitwise OR aggregation and probed
with a join. It never has to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16
"""Gives 2.5 bytes per key and a false positive rate of about 0.15%."""

_WORDS = range(4)


def _with_bit_masks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Return each key with its ``block`` and one two-bit mask per word, derived from a second hash."""

    def build_bit_expr(index: int) -> str:
        return (
            f"shiftleft(1L, CAST(shiftrightunsigned(_bits, {6 * index}) & 63 AS INT))"
        )

    hashed = df.selectExpr(
        key,
        f"pmod(xxhash64({key}), {num_blocks}) AS block",
        f"xxhash64({key}, 1) AS _bits",
    )
    return hashed.selectExpr(
        key,
        "block",
        *(
            f"{build_bit_expr(2 * n)} | {build_bit_expr(2 * n + 1)} AS mask{n}"
            for n in _WORDS
        ),
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, with one row per non-empty block and the total block count in ``blocks``."""
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    words = (F.bit_or(f"mask{n}").alias(f"word{n}") for n in _WORDS)
    return (
        _with_bit_masks(df, key, num_blocks)
        .groupBy("block")
        .agg(F.lit(num_blocks).cast("bigint").alias("blocks"), *words)
    )


def probe_bloom_filter(bloom_filter: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Test each distinct non-null key for membership. ``maybe_stored`` is false only if it is definitely absent."""
    metadata = bloom_filter.select("blocks").first()
    keys = df.select(key).filter(f"{key} IS NOT NULL").distinct()
    all_bits_set = " AND ".join(f"(word{n} & mask{n}) <=> mask{n}" for n in _WORDS)
    return (
        _with_bit_masks(keys, key, metadata.blocks if metadata else 1)
        .join(bloom_filter, "block", "left")
        .selectExpr(key, f"{all_bits_set} AS maybe_stored")
    )
