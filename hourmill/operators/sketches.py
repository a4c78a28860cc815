"""Approximate aggregations using compact, mergeable sketches where exact results would be expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import reporting_periods

HLL_LG_BUCKETS = 14
"""Each sketch takes at most 16 KB and has a standard error of 0.8%."""

QUANTILE_ACCURACY = 2_000
"""A quantile's relative rank error is at most ``1 / QUANTILE_ACCURACY``."""

MAX_TRACKED_KEYS = 10_000
"""Bounds the error of a frequency estimate to 0.035% of the total row count."""


def build_daily_user_sketches(uuids: DataFrame) -> DataFrame:
    """Compute the response count and a HyperLogLog sketch of user UUIDs for each logical date."""
    return uuids.groupBy(F.to_date("logical_ts").alias("logical_date")).agg(
        F.count("*").alias("responses"),
        F.hll_sketch_agg("login_uuid", HLL_LG_BUCKETS).alias("sketch"),
    )


def estimate_distinct_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per month and overall by merging the daily sketches."""
    return (
        sketches.withColumn("period", F.explode(reporting_periods("logical_date")))
        .groupBy("period")
        .agg(
            F.sum("responses").alias("responses"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_users"),
        )
    )


def estimate_latency_percentiles(responses: DataFrame, limit_ms: int) -> DataFrame:
    """Estimate p50, p95 and p99 latency and count requests over ``limit_ms``, per ``source`` and fetch date."""
    latencies = (
        responses.filter("elapsed_ms IS NOT NULL")
        .select(
            "source",
            "response_id",
            F.to_date("fetched_ts").alias("fetched_date"),
            "elapsed_ms",
        )
        .distinct()
    )
    quantiles = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return latencies.groupBy("source", "fetched_date").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("elapsed_ms") > limit_ms).alias("over_limit"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
        ),
    )


def find_frequent_keys(
    df: DataFrame, key: str, min_support: float = 0.005
) -> DataFrame:
    """Return every key whose fraction of rows exceeds ``min_support``, with its estimated ``occurrences``.

    The threshold is 10% below ``min_support`` to allow for estimation error, so keys just under it may appear.
    """
    threshold = 0.9 * min_support
    num_candidates = math.ceil(2 / threshold)
    max_items_tracked = max(MAX_TRACKED_KEYS, 20 * num_candidates)
    top_k = df.selectExpr(
        f"approx_top_k({key}, {num_candidates}, {max_items_tracked}) AS top",
        "count(*) AS total",
    )
    return (
        top_k.selectExpr(f"inline(top) AS ({key}, occurrences)", "total")
        .filter(f"occurrences > total * {threshold}")
        .drop("total")
    )
