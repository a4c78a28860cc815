"""Test account linking, location clustering and forecasting against brute-force references and held-out days."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from hourmill.operators.forecast import forecast_registrations
from hourmill.operators.linking import group_linked_accounts
from hourmill.operators.regions import cluster_locations
from hourmill.plans import reports
from hourmill.schemas import REGISTRATIONS
from hourmill.session import scoped_settings
from hourmill.sources.inputs import read_input
from tests.support import make_dataframe, values

LATITUDE = "location_coordinates_latitude"
LONGITUDE = "location_coordinates_longitude"


def compute_reference_groups(users: list[dict]) -> list[tuple]:
    def normalize_contacts(user: dict) -> set[tuple]:
        email = (user.get("email") or "").strip(" ").encode().lower()
        phone_numbers = (
            "".join(c for c in user.get(field) or "" if c in "0123456789")
            for field in ("phone", "cell")
        )
        return {contact for contact in (email, *phone_numbers) if contact}

    users_by_contact = defaultdict(list)
    for user in users:
        for contact in normalize_contacts(user):
            users_by_contact[contact].append(user)
    group_by_uuid = {}
    for user in users:
        if user["login_uuid"] not in group_by_uuid:
            component = [user]
            for member in component:
                component += [
                    neighbour
                    for contact in normalize_contacts(member)
                    for neighbour in users_by_contact.pop(contact, [])
                ]
            member_uuids = {member["login_uuid"] for member in component}
            group_by_uuid |= dict.fromkeys(
                member_uuids, (min(member_uuids), len(member_uuids))
            )
    return sorted((login_uuid, *group) for login_uuid, group in group_by_uuid.items())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_account_linking_handles_long_chains_and_hot_keys(spark, broadcast_limit):
    chained_contacts = [
        {"phone": f"+1 {n}", "cell": f"1-{n + 1}"} for n in range(1000, 1300)
    ]
    hot_key_contacts = [
        {"phone": "000", "email": f"pair{n // 2}@mail.example"} for n in range(200)
    ]
    emails = [
        " Pair7@MAIL.example ",
        "É@x",
        "é@x",
        "000",
        " ",
        " ",
        "\ta@x",
        "a@x",
        "A@x",
        None,
        None,
    ]
    edge_cases = [{"email": email, "phone": "n/a", "cell": "٣"} for email in emails] + [
        {"phone": "55", "cell": "55"}
    ]
    records = chained_contacts + hot_key_contacts + edge_cases
    random.Random(1).shuffle(records)
    users = [record | {"login_uuid": f"user{n}"} for n, record in enumerate(records)]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert values(
            group_linked_accounts(make_dataframe(spark, REGISTRATIONS, users))
        ) == compute_reference_groups(users)


def test_linked_accounts_match_reference_on_stored_table(spark, data_dir):
    users = read_input(spark, data_dir, REGISTRATIONS).toArrow().to_pylist()
    assert values(reports.linked_accounts(spark, data_dir)) == compute_reference_groups(
        users
    )


def make_geolocated_users(spark, points):
    def to_decimal(value):
        return None if value is None else Decimal(f"{value:.3f}")

    rows = (
        {"login_uuid": str(n), LATITUDE: to_decimal(lat), LONGITUDE: to_decimal(lon)}
        for n, (lat, lon) in enumerate(points)
    )
    return make_dataframe(spark, REGISTRATIONS, rows)


def assert_converged(users_df, clusters_df):
    valid_df = users_df.where(f"abs({LATITUDE}) <= 90 AND abs({LONGITUDE}) <= 180")
    assignments = valid_df.join(clusters_df, "login_uuid").toPandas()
    assert len(assignments) == valid_df.count() == clusters_df.count()
    points = assignments[[LATITUDE, LONGITUDE]].astype(float)
    assigned_centroids = assignments[["centre_latitude", "centre_longitude"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(set(assignments.cluster_id)) == list(range(len(centroids)))
    assert len(centroids) == min(12, len(points.drop_duplicates()))
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert np.allclose(
        distances,
        np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(axis=1),
    )
    within_cluster_sse = (
        ((points - points.groupby(assignments.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse >= 0.99 * (distances**2).sum() - 0.001


@pytest.mark.parametrize(
    "points",
    [
        [(1, 1)] * 5 + [(1.001, 1), (90, -180), (90.001, 0), (None, 3)],
        np.random.default_rng(0).uniform(10, 10.5, (400, 2)).tolist(),
        [(0, 0)] * 300 + np.random.default_rng(1).uniform(-90, 90, (600, 2)).tolist(),
    ],
    ids=["few points", "one small town", "a third at one point"],
)
def test_clustering_converges_and_is_independent_of_row_order(spark, points):
    users_df = make_geolocated_users(spark, points)
    clusters_df = cluster_locations(users_df)
    assert_converged(users_df, clusters_df)
    assert values(cluster_locations(users_df.repartition(3, LONGITUDE))) == values(
        clusters_df
    )


def test_clustering_converges_on_stored_table(spark, data_dir):
    assert_converged(
        read_input(spark, data_dir, REGISTRATIONS),
        reports.user_location_clusters(spark, data_dir),
    )


def test_forecast_learns_weekly_seasonality_from_training_days_only(spark):
    monday = datetime(2026, 1, 5, 12)
    registrations = [
        ("A", 0),
        ("A", 7),
        ("A", 7),
        ("A", 2),
        ("A", -1),
        *[("A", 14)] * 9,
        ("late", 15),
        (None, 1),
    ]
    rows = (
        {
            "location_country": country,
            "login_registration_ts": monday + timedelta(days=offset),
        }
        for country, offset in registrations
    )
    forecast_df = forecast_registrations(
        make_dataframe(spark, REGISTRATIONS, rows),
        date(2026, 1, 5),
        date(2026, 1, 18),
        3,
    )
    assert values(forecast_df) == [
        ("A", date(2026, 1, 19), 9, 1.5),
        ("A", date(2026, 1, 20), 0, 0.0),
        ("A", date(2026, 1, 21), 0, 0.5),
    ]


def test_forecast_beats_14_day_lag_baseline_and_matches_weekday_mean(spark, data_dir):
    users = values(
        read_input(spark, data_dir, REGISTRATIONS),
        "location_country",
        "login_registration_ts",
    )
    actual = Counter(
        (country, registration_ts.date())
        for country, registration_ts in users
        if registration_ts
    )
    rows = values(reports.registrations_forecast(spark, data_dir))
    assert all(count == actual[country, day] for country, day, count, _ in rows)
    total_abs_error = sum(abs(count - forecast) for _, _, count, forecast in rows)
    assert total_abs_error < sum(
        abs(count - actual[country, day - timedelta(days=14)])
        for country, day, count, _ in rows
    )

    training_days = [date(2025, 12, 1) + timedelta(days=offset) for offset in range(62)]
    weekday_errors = [
        abs(
            count
            - np.mean(
                [
                    actual[country, training_day]
                    for training_day in training_days
                    if training_day.weekday() == day.weekday()
                ]
            )
        )
        for country, day, count, _ in rows
    ]
    assert total_abs_error / len(rows) <= 0.1 + 1.05 * np.mean(weekday_errors)
