"""Tests for merge semantics and key validation, using dictionaries as the reference model."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourmill.errors import KeyViolationError
from hourmill.operators import merge
from hourmill.operators.keys import validate_primary_key
from hourmill.operators.skew import join_lookup_with_counts, join_lookup
from hourmill.schemas import INT, TEXT, TableSpec, columns
from hourmill.session import scoped_settings
from tests.support import make_dataframe, values

ITEMS = TableSpec("items", columns(name=TEXT, rank=INT, note=TEXT), ("name",))

tables = st.dictionaries(
    st.sampled_from(["a", "A", "a ", "", "é"]),
    st.tuples(st.none() | st.integers(0, 2), st.none() | st.sampled_from(["x", "y"])),
)


def items(spark, rows):
    return make_dataframe(
        spark, ITEMS, (dict(zip(ITEMS.schema.names, row)) for row in rows)
    )


def to_sorted_rows(table: dict) -> list[tuple]:
    return sorted((name, *rest) for name, rest in table.items())


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(stored=tables, sent=tables)
def test_upsert_replaces_whole_rows_and_is_idempotent(spark, stored, sent):
    target_df = items(spark, to_sorted_rows(stored))
    batch_df = items(spark, to_sorted_rows(sent))
    merged_df = merge.upsert(target_df, batch_df, ITEMS.key)
    assert (
        values(merged_df)
        == to_sorted_rows(stored | sent)
        == values(merge.upsert(merged_df, batch_df, ITEMS.key))
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(stored=tables, sent=tables)
def test_stale_updates_do_not_overwrite_newer_rows(spark, stored, sent):
    def get_rank(row):
        return -1 if row[0] is None else row[0]

    expected_updates = {
        name: row
        for name, row in sent.items()
        if name not in stored or get_rank(row) >= get_rank(stored[name])
    }
    target_df = items(spark, to_sorted_rows(stored))
    merged_df = merge.upsert(
        target_df,
        merge.drop_stale_updates(
            target_df, items(spark, to_sorted_rows(sent)), ITEMS.key, ["rank"]
        ),
        ITEMS.key,
    )
    assert values(merged_df) == to_sorted_rows(stored | expected_updates)


def test_change_detection_handles_null_keys_duplicate_keys_and_null_values(spark):
    existing_rows = [("a", 1, None), ("a", 2, "x"), ("b", None, ""), (None, 1, "x")]
    changed_rows = [
        ("a", 1, "x"),
        ("b", None, None),
        ("c", 1, None),
        ("c", 1, None),
        (None, 2, "x"),
    ]
    assert (
        values(
            merge.differing(
                items(spark, existing_rows),
                items(spark, existing_rows + changed_rows),
                ITEMS.key,
            )
        )
        == changed_rows
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = items(
        spark,
        [("a", None, "first"), ("a", 2, None), ("a", 1, "middle"), ("b", None, "only")],
    )
    assert values(merge.get_latest_per_key(df, ITEMS.key, ["rank"])) == [
        ("a", 2, None),
        ("b", None, "only"),
    ]


def test_null_keys_delete_nothing(spark):
    target_df = items(spark, [("a",), ("b",)])
    batch_df = items(spark, [(None,), ("b",), ("b",), ("c",)])
    assert values(merge.delete_matching(target_df, batch_df, ITEMS.key), "name") == [
        ("a",)
    ]


@pytest.mark.parametrize("names", [["hidden", "hidden"], [None, "hidden"]])
def test_key_violations_are_reported_without_values(spark, names):
    with pytest.raises(KeyViolationError, match="1 values") as exc_info:
        validate_primary_key(items(spark, [(name,) for name in names]), ITEMS)
    assert "hidden" not in str(exc_info.value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, how):
    names = ["hot"] * 50 + [None] * 20 + ["unknown"] * 10 + list("abcdef")
    df = items(spark, [(name, index) for index, name in enumerate(names)]).select(
        "rank", "name"
    )
    lookup_df = items(
        spark, [(name, 0, name.upper()) for name in ("hot", "a", "b", "z")]
    ).drop("rank")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(df, lookup_df, "name", how, heavy_keys=10)
        assert values(joined_df) == values(df.join(lookup_df, "name", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_counts_avoids_skew_and_matches_plain_join(spark, how):
    names = ["hot"] * 3000 + [None] * 20 + list("abcdef")
    df = items(spark, [(name, index) for index, name in enumerate(names)]).select(
        "rank", "name"
    )
    lookup_df = df.filter("name > 'c'").groupBy("name").count()
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, spark_conf):
        joined_df = join_lookup_with_counts(df, lookup_df, "name", "count", how)
        assert values(joined_df) == values(df.join(lookup_df, "name", how))
        assert all(
            row_count < 1500
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
