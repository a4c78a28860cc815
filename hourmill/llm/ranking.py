"""Global prefix sums that avoid shuffling the whole table into a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.operators.skew import join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder


def compute_partition_offsets(
    df: DataFrame, partition_col: str, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return, for each partition, the sums of ``value_exprs`` over all preceding partitions.

    ``partition_col`` must hold the partition ids of a single shuffle.
    """
    totals_df = df.groupBy(partition_col).agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    window = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name)
        for name in value_exprs
    )
    return checkpoint_to_shared_folder(
        totals_df.select(partition_col, *offsets), "part-starts"
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_exprs: Column
) -> DataFrame:
    """Add a column for each named expression with its exclusive prefix sum, ordered by ``order_by``.

    Rows are range-partitioned on the full sort key, which also splits a skewed leading key. Prefix sums
    are computed within each partition, then offset by the totals of the preceding partitions.
    """
    partitioned_df = checkpoint_to_shared_folder(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(F.sum(expr).over(window), F.lit(0))
        for name, expr in value_exprs.items()
    }
    return (
        join_lookup(
            partitioned_df,
            compute_partition_offsets(partitioned_df, "_range", value_exprs),
            "_range",
        )
        .withColumns(prefix_sums)
        .drop("_range")
    )
