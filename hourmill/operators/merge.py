"""DataFrame transformations for merging a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeRule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
"""A function that takes the target, a batch and the key columns, and returns the merged rows."""


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by`` (nulls first), with optional extra aggregates.

    This is equivalent to upserting the rows sequentially. Partial aggregation runs before the
    shuffle, so even a heavily skewed key shuffles only one row per task.
    """
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    latest_row = F.max_by(
        F.expr(f"struct({value_columns})"), F.struct(*order_by)
    ).alias("_winner")
    aggregated = df.groupBy(*key).agg(latest_row, *aggregates)
    return aggregated.select(*key, "_winner.*", *aggregated.columns[len(key) + 1 :])


def select_matching(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in the batch."""
    return target.join(batch.select(*key), list(key), "left_semi")


def delete_matching(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key does not appear in the batch. Null keys never match."""
    return target.join(batch.select(*key), list(key), "left_anti")


def differing(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows that have no identical row in the target, using null-safe comparison.

    Only ``key`` is used as the join key, so an input already partitioned by it (as a modified table is
    on read) is not reshuffled. Only rows with a null key column are joined on all columns.
    """
    existing = target.selectExpr(*(f"`{name}` AS `_{name}`" for name in batch.columns))
    keys_match = " AND ".join(f"`{name}` = `_{name}`" for name in key)
    column_matches = [f"`{name}` <=> `_{name}`" for name in batch.columns]
    batch_key_is_null, target_key_is_null = (
        " OR ".join(f"`{prefix}{name}` IS NULL" for name in key) for prefix in ("", "_")
    )
    # Use array_min because combining the comparisons with AND would add every column to the shuffle key.
    rows_match = f"{keys_match} AND array_min(array({', '.join(column_matches)}))"
    keyed_diff = batch.filter(f"NOT ({batch_key_is_null})").join(
        existing, F.expr(rows_match), "left_anti"
    )
    null_key_diff = batch.filter(batch_key_is_null).join(
        existing.filter(target_key_is_null),
        F.expr(" AND ".join(column_matches)),
        "left_anti",
    )
    return keyed_diff.union(null_key_diff)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the batch by key, fully replacing matched target rows and inserting unmatched batch rows."""
    return delete_matching(target, batch, key).unionByName(
        batch.select(*target.columns)
    )


def drop_stale_updates(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop batch rows whose matching target row is strictly newer according to ``order_by`` (nulls first)."""
    sort_key = f"struct({', '.join(order_by)})"
    target_versions = target.select(*key, *order_by).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in order_by)
    )
    # Filter to the batch's keys first to avoid shuffling the target when there are few of them.
    matched = select_matching(target_versions, batch, key).selectExpr(
        *(f"{name} AS _{name}" for name in key), f"{sort_key} AS _rival"
    )
    keys_match = " AND ".join(f"{name} = _{name}" for name in key)
    return batch.join(
        matched, F.expr(f"{keys_match} AND _rival > {sort_key}"), "left_anti"
    )
