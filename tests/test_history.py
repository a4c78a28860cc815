"""Compare single-pass history operators with row-by-row merges on skewed data (one key has a third of the rows)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hourmill.operators import history
from hourmill.operators.batches import EXECUTION_ORDER
from hourmill.operators.payloads import parse_jokes, sound
from hourmill.operators.timeline import Timeline
from hourmill.schemas import (
    JOKE_RESPONSES,
    JOKES,
    REGISTRATIONS,
    USER_BATCHES,
    USERS_COUNT,
)
from tests.support import (
    make_timestamp,
    make_dataframe,
    make_joke_body,
    make_response,
    values,
)

TS = "login_registration_ts"

slice_sizes = pytest.mark.parametrize("slice_rows", [3, 10**9])


def run_of(row: dict) -> tuple:
    return row["executed_ts"], row["batch_id"]


def get_user_state(row: dict) -> tuple:
    return row[TS], row["email"]


@pytest.fixture(scope="module")
def rows():
    """Return existing users and accepted batch rows. Batch rows are in execution order, with many timestamp ties."""
    rng = random.Random(11)

    def make_random_state() -> dict:
        return {
            TS: rng.choice(
                [
                    None,
                    make_timestamp(1),
                    make_timestamp(1),
                    make_timestamp(2, 5),
                    make_timestamp(3),
                ]
            ),
            "email": rng.choice([None, "a"]),
        }

    existing_users = [
        {"login_uuid": key} | make_random_state()
        for key in ("hot", *map(str, range(20)))
    ]
    batch_rows = [
        {
            "batch_id": batch_id,
            "executed_ts": make_timestamp(20, rng.choice([0, 0, 1e-9, 1])),
            "login_uuid": key,
        }
        | make_random_state()
        for batch_id in range(120)
        for key in ("hot", *map(str, rng.sample(range(10, 60), 2)))
    ]
    earliest_row = {
        "batch_id": 500,
        "executed_ts": make_timestamp(19),
        "login_uuid": "hot",
        TS: make_timestamp(9),
        "email": None,
    }
    return existing_users, sorted([earliest_row, *batch_rows], key=run_of)


@pytest.fixture(scope="module")
def frames(spark, rows):
    existing_users, batch_rows = rows
    return make_dataframe(spark, USER_BATCHES, batch_rows[::-1]), make_dataframe(
        spark, REGISTRATIONS, existing_users
    )


def test_hot_key_is_split_across_slices_despite_timestamp_ties(frames):
    timeline = Timeline(frames[0], "login_uuid", EXECUTION_ORDER, slice_rows=3)
    hot_key_df = timeline.annotate(frames[0], previous="batch_id").filter(
        "login_uuid = 'hot'"
    )
    assert hot_key_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 25


@slice_sizes
def test_change_feed(rows, frames, slice_rows):
    latest_by_key = {row["login_uuid"]: row for row in rows[0]}
    expected = []
    for row in rows[1]:
        previous = latest_by_key.get(row["login_uuid"])
        changed_columns = previous and ",".join(
            column for column in (TS, "email") if previous[column] != row[column]
        )
        change_type = (
            "insert"
            if previous is None
            else "update" if changed_columns else "unchanged"
        )
        expected.append(
            (
                row["batch_id"],
                row["login_uuid"],
                row["executed_ts"],
                change_type,
                changed_columns,
                previous and previous[TS],
                row[TS],
            )
        )
        latest_by_key[row["login_uuid"]] = row
    assert values(history.build_change_feed(*frames, slice_rows)) == sorted(expected)


@slice_sizes
def test_user_versions(rows, frames, slice_rows):
    versions_by_key = defaultdict(list)
    for row in (*rows[0], *rows[1]):
        versions = versions_by_key[row["login_uuid"]]
        if not versions or get_user_state(versions[-1]) != get_user_state(row):
            versions.append(row)
    expected = [
        (
            key,
            version_number,
            row.get("executed_ts"),
            next_row.get("executed_ts"),
            *get_user_state(row),
        )
        for key, versions in sorted(versions_by_key.items())
        for version_number, (row, next_row) in enumerate(
            zip(versions, [*versions[1:], {}]), 1
        )
    ]
    history_df = history.build_user_history(*frames, slice_rows)
    assert (
        values(
            history_df,
            "login_uuid",
            "version_number",
            "valid_from",
            "valid_to",
            TS,
            "email",
        )
        == expected
    )


@slice_sizes
def test_serial_counts(spark, rows, frames, slice_rows):
    mart = {
        make_timestamp(1).date(): (99, None),
        make_timestamp(8).date(): (None, None),
    }
    counts_df = make_dataframe(
        spark,
        USERS_COUNT,
        ({"registration_date": day, "cnt": cnt} for day, (cnt, _) in mart.items()),
    )
    date_by_user = {row["login_uuid"]: row[TS] and row[TS].date() for row in rows[0]}
    for (_, batch_id), batch_rows in groupby(rows[1], run_of):
        updates = {row["login_uuid"]: row[TS] and row[TS].date() for row in batch_rows}
        date_by_user |= updates
        mart |= {
            day: (Counter(date_by_user.values())[day], batch_id)
            for day in updates.values()
            if day
        }
    expected = [
        (day, *mart_entry, Counter(date_by_user.values())[day])
        for day, mart_entry in sorted(mart.items())
    ]
    assert (
        values(history.replay_serial_counts(*frames, counts_df, slice_rows)) == expected
    )


@slice_sizes
def test_joke_revisions(spark, slice_rows):
    rng = random.Random(5)
    served_jokes = [
        (rng.choice([1, 1, 2, 3, 4]), rng.choice("aaaab")) for _ in range(300)
    ]
    responses = [
        make_response(n, make_joke_body(*joke), fetched_ts=make_timestamp(10, n // 100))
        for n, joke in enumerate(served_jokes)
    ]
    existing_setups = {1: "a", 2: None, 9: "only stored"}

    revisions_by_id = defaultdict(
        list,
        {joke_id: [[setup, None, 0]] for joke_id, setup in existing_setups.items()},
    )
    for (joke_id, setup), row in zip(served_jokes, responses):
        revisions = revisions_by_id[joke_id]
        if not revisions or revisions[-1][0] != setup:
            revisions.append([setup, row["fetched_ts"], 0])
        revisions[-1][2] += 1

    existing_jokes = (
        {"id": n, "type": "general", "setup": setup, "punchline": "Because."}
        for n, setup in existing_setups.items()
    )
    valid_df = sound(
        parse_jokes(make_dataframe(spark, JOKE_RESPONSES, responses + responses[:40]))
    )
    history_df = history.build_joke_history(
        valid_df, make_dataframe(spark, JOKES, existing_jokes), slice_rows
    )
    assert values(history_df, "id", "revision", "setup", "since_ts", "served") == [
        (joke_id, revision_number, *revision)
        for joke_id, revisions in sorted(revisions_by_id.items())
        for revision_number, revision in enumerate(revisions, 1)
    ]
