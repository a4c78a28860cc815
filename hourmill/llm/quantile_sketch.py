"""Quantile sketches with logarithmic buckets (DDSketch: Masson, Rim and Lee, 2019), stored as DataFrame rows.

Each group's sketch is a set of ``(bucket, count)`` rows. Merging sums the counts, which is lossless
and order-independent, so quantile estimates do not depend on how the data was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6
"""Smaller values are clamped to this minimum, so values up to a billion need fewer than 1,800 buckets."""

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from the non-null values of ``value_col``."""
    bucket = F.ceil(
        F.log(_BUCKET_GROWTH_FACTOR, F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
    ).alias("bucket")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's ``count`` and, per named quantile, the lowest value whose estimated CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf_df = sketches_df.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_value = (
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * 2 / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(F.when(F.col("share") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
