"""Tests that approximate results stay within their error bounds when compared with exact counts."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hourmill.operators.key_filter import build_bloom_filter, probe_bloom_filter
from hourmill.operators.sketches import find_frequent_keys
from hourmill.plans import estimates
from hourmill.sources.folders import materialize
from tests.support import (
    make_timestamp,
    list_parquet_files,
    make_response,
    make_user_body,
    values,
    write_inputs,
)


@pytest.fixture(scope="module")
def sent():
    """Return (response, lowercase UUID) pairs across two months. The UUID is None for rows excluded from user counts."""
    rng = random.Random(3)
    pairs = []
    for response_id in range(40_000):
        key = rng.choices(
            ["hot", "wärm", "mild", f"user{rng.randrange(30_000)}"], [330, 6, 3, 661]
        )[0]
        body = make_user_body({"login": {"uuid": rng.choice([key, key.upper()])}})
        timestamp = make_timestamp(30, response_id % 96)
        elapsed_ms = int(rng.lognormvariate(6, 1.5)) if response_id % 50 else None
        pairs.append(
            (
                make_response(
                    response_id,
                    body,
                    logical_ts=timestamp,
                    fetched_ts=timestamp,
                    elapsed_ms=elapsed_ms,
                ),
                key,
            )
        )
    invalid_responses = [
        (pairs[0][0]["body"], 500),
        (make_user_body({"login": {"uuid": 5}}), 200),
        (None, 200),
    ]
    for response_id, (body, status) in enumerate(invalid_responses, len(pairs)):
        pairs.append((make_response(response_id, body, status_code=status), None))
    return pairs


@pytest.fixture(scope="module")
def inputs(sent, tmp_path_factory):
    rows = [row for row, _ in sent]
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), user_responses=rows + [rows[1]] * 2000
    )


def test_distinct_users(spark, sent, inputs):
    keys_by_period = defaultdict(list)
    for row, key in sent:
        for period in (
            (f"{row['logical_ts']:%Y-%m-%d}", f"{row['logical_ts']:%Y-%m}", "all")
            if key
            else ()
        ):
            keys_by_period[period].append(key)
    assert values(estimates.approx_distinct_users(spark, inputs)) == [
        (period, len(keys), pytest.approx(len(set(keys)), rel=0.05))
        for period, keys in sorted(keys_by_period.items())
    ]


def test_latency_percentiles(spark, sent, inputs):
    latencies_by_date = defaultdict(list)
    for row, _ in sent:
        if row["elapsed_ms"] is not None:
            latencies_by_date[row["fetched_ts"].date()].append(row["elapsed_ms"])
    actual_rows = estimates.approx_fetch_latency(spark, inputs).collect()
    assert len(actual_rows) == len(latencies_by_date)
    for row in actual_rows:
        latencies = sorted(latencies_by_date[row.fetched_date])
        assert (row.responses, row.over_limit) == (
            len(latencies),
            sum(latency > 5000 for latency in latencies),
        )
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in latencies
            assert (
                bisect_left(latencies, estimate)
                <= (quantile + 0.005) * len(latencies) + 1
            )
            assert (
                bisect_right(latencies, estimate)
                >= (quantile - 0.005) * len(latencies) - 1
            )


def test_hot_keys(spark, sent, inputs):
    exact_counts = Counter(key for _, key in sent if key)
    assert values(estimates.approx_hot_keys(spark, inputs)) == [
        (key, pytest.approx(exact_counts[key], abs=0.001 * exact_counts.total()))
        for key in ("hot", "wärm")
    ]


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 199 = 0 THEN 'above' WHEN id % 251 = 1 THEN 'below' ELSE string(id) END AS name"
    hot_keys_df = find_frequent_keys(
        spark.range(1_000_000).selectExpr(key_expr), "name"
    )
    assert values(hot_keys_df) == [("above", pytest.approx(1_000_000 / 199, abs=1000))]


@pytest.mark.parametrize("stored", [0, 3, 400_000])
def test_bloom_filter_has_no_false_negatives_and_bounded_size(spark, tmp_path, stored):
    def make_keys(count):
        return spark.range(count).selectExpr("string(id) AS name")

    bloom_filter_df = materialize(
        build_bloom_filter(make_keys(stored), "name"), str(tmp_path / "filter")
    )
    probed_df = probe_bloom_filter(bloom_filter_df, make_keys(stored + 20_000), "name")
    true_positives, false_positives, null_count = probed_df.selectExpr(
        f"count_if(maybe_stored AND int(name) < {stored})",
        f"count_if(maybe_stored AND int(name) >= {stored})",
        "count_if(maybe_stored IS NULL)",
    ).first()
    assert (true_positives, null_count) == (stored, 0) and false_positives <= 100
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path))
        <= 4 * stored + 20_000
    )
