"""Group accounts that are linked, directly or transitively, by a shared email address or phone number."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.components import connected_components
from hourmill.operators.skew import join_lookup_with_counts
from hourmill.sources.folders import checkpoint_to_shared_folder


def _extract_contacts(registrations: DataFrame) -> DataFrame:
    """Extract each user's normalised email and phone numbers. Emails are prefixed so they never match a number."""
    email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    phone_numbers = (
        f"nullif(regexp_replace({column}, '[^0-9]+', ''), '')"
        for column in ("phone", "cell")
    )
    contacts = f"array(concat('@', nullif({email}, '')), {', '.join(phone_numbers)})"
    return registrations.selectExpr(
        "login_uuid", f"explode({contacts}) AS contact"
    ).filter("contact IS NOT NULL")


def group_linked_accounts(registrations: DataFrame) -> DataFrame:
    """Label each user with the smallest UUID in its group and the group's size.

    Users who share a contact are linked only to the smallest UUID among them, so a placeholder
    value shared by millions of users produces just one edge per user.
    """
    contacts = _extract_contacts(registrations)
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("login_uuid").alias("other"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    matched = join_lookup_with_counts(
        contacts,
        checkpoint_to_shared_folder(shared_contacts, "shared-contacts"),
        "contact",
        "holders",
    )
    edges = matched.selectExpr("login_uuid AS one", "other")
    members = connected_components(edges).toDF("login_uuid", "component")
    groups = members.groupBy("component").agg(
        F.min("login_uuid").alias("smallest"), F.count("*").alias("size")
    )
    linked = join_lookup_with_counts(
        members, checkpoint_to_shared_folder(groups, "groups"), "component", "size"
    )
    return (
        registrations.select("login_uuid")
        .join(linked, "login_uuid", "left")
        .selectExpr(
            "login_uuid",
            "coalesce(smallest, login_uuid) AS group_uuid",
            "coalesce(size, 1) AS group_size",
        )
    )
