"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.session import broadcast_limit, estimate_size_bytes
from hourmill.sources.folders import checkpoint_to_shared_folder

MAX_HOT_KEYS = 10_000
"""A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of the rows, so this also bounds the number of hot keys."""

_MIN_ROWS_PER_SALT = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    heavy_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join to a materialized ``lookup`` table that is unique on ``key`` (inner, left, semi or anti).

    A lookup within the session's broadcast threshold is broadcast. For a larger one, only the rows
    for hot keys are broadcast, and the remaining keys use a shuffle join.
    """
    if estimate_size_bytes(lookup) <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    hot_key_counts = (
        df.groupBy(key).count().filter(F.col("count") > max(df.count() / heavy_keys, 1))
    )
    hot_keys = F.broadcast(
        checkpoint_to_shared_folder(hot_key_counts.select(key), "heavy-keys")
    )
    if hot_keys.isEmpty():
        return df.join(lookup, key, how)
    hot_joined = df.join(hot_keys, key, "left_semi").join(
        F.broadcast(lookup.join(hot_keys, key, "left_semi")), key, how
    )
    return hot_joined.union(df.join(hot_keys, key, "left_anti").join(lookup, key, how))


def join_lookup_with_counts(
    df: DataFrame, lookup: DataFrame, key: str, count: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_lookup`, given a lookup column ``count`` with each key's row count in ``df``.

    ``df`` is scanned only once: hot keys are salted, and their lookup rows are replicated for every salt.
    """
    if estimate_size_bytes(lookup) <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    total_rows, max_key_rows = lookup.agg(F.sum(count), F.max(count)).first()
    rows_per_salt = max((total_rows or 0) / MAX_HOT_KEYS, _MIN_ROWS_PER_SALT)
    if (max_key_rows or 0) <= rows_per_salt:
        return df.join(lookup, key, how)
    num_salts = F.greatest(F.ceil(F.col(count) / rows_per_salt), F.lit(1))
    hot_keys = lookup.filter(num_salts > 1).select(key, num_salts.alias("_salt"))
    salt = F.when(F.col("_salt").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*df.columns), F.col("_salt"))
    )
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
