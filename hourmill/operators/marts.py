"""Build the detail and count marts from registrations, and reconcile them with that source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.compare import differing_columns
from hourmill.functions.times import reporting_periods
from hourmill.schemas import USERS_MART


def with_registration_date(registrations: DataFrame) -> DataFrame:
    """Add ``registration_date``, dropping rows with a null registration timestamp."""
    timestamped = registrations.filter("login_registration_ts IS NOT NULL")
    return timestamped.withColumn(
        "registration_date", F.to_date("login_registration_ts")
    )


def build_detail_rows(registrations: DataFrame) -> DataFrame:
    """Project registrations onto the detail mart schema."""
    return with_registration_date(registrations).select(*USERS_MART.schema.names)


def compute_daily_counts(registrations: DataFrame) -> DataFrame:
    """Count registrations per day. Days without registrations are omitted."""
    return (
        with_registration_date(registrations)
        .groupBy("registration_date")
        .agg(F.count("*").cast("int").alias("cnt"))
    )


def collect_distinct_days(df: DataFrame, ts_column: str) -> list[date]:
    """Collect the sorted distinct dates in ``ts_column``. The result size depends on the date range, not row count."""
    return sorted(
        day for (day,) in df.select(F.to_date(ts_column)).distinct().collect() if day
    )


def with_requested_day(requests: DataFrame) -> DataFrame:
    """Parse the manually entered ``reload_date`` into ``day``, or null if it is not a valid yyyy-MM-dd date."""
    date_str = F.trim("reload_date")
    is_well_formed = date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return requests.withColumn("day", F.when(is_well_formed, date_str.try_cast("date")))


def count_rows_by_day(
    counts: DataFrame | None = None, **tables: DataFrame
) -> DataFrame:
    """Count each named table's rows per ``registration_date``, including ``cnt`` from ``counts`` if provided."""
    tagged_dfs = [
        df.select("registration_date", F.lit(name).alias("origin"))
        for name, df in tables.items()
    ]
    aggregates = [F.expr(f"count_if(origin = '{name}')").alias(name) for name in tables]
    if counts is not None:
        tagged_dfs.append(counts)
        aggregates.append(F.max("cnt").alias("cnt"))
    combined = tagged_dfs[0]
    for df in tagged_dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return (
        combined.filter("registration_date IS NOT NULL")
        .groupBy("registration_date")
        .agg(*aggregates)
    )


def compute_count_drift(
    counts: DataFrame, registrations: DataFrame, mart: DataFrame
) -> DataFrame:
    """Compare each day's stored count with the actual registration count and classify the difference."""
    daily_counts = count_rows_by_day(
        counts, registered=with_registration_date(registrations), mart_rows=mart
    )
    verdict_expr = """
        CASE WHEN cnt IS NULL THEN 'uncounted'
             WHEN cnt = registered THEN 'ok'
             WHEN registered = 0 THEN 'emptied'
             WHEN cnt > registered THEN 'too_high'
             ELSE 'too_low' END AS verdict"""
    return daily_counts.selectExpr(
        "registration_date",
        "cnt AS stored_cnt",
        "registered",
        "mart_rows",
        "cnt - registered AS drift",
        verdict_expr,
    )


def find_mart_mismatches(registrations: DataFrame, mart: DataFrame) -> DataFrame:
    """Find users whose detail mart row is missing, is orphaned or has stale values."""
    value_columns = USERS_MART.schema.names[1:]
    expected = build_detail_rows(registrations).select(
        "login_uuid", F.struct(*value_columns).alias("expected")
    )
    actual = mart.select("login_uuid", F.struct(*value_columns).alias("found"))
    mismatch_type = "CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan' ELSE 'stale' END"
    return (
        expected.join(actual, "login_uuid", "full")
        .filter("NOT expected <=> found")
        .withColumns(
            {
                "problem": F.expr(mismatch_type),
                "differing": differing_columns("expected", "found", value_columns),
            }
        )
        .selectExpr(
            "login_uuid",
            "problem",
            "IF(problem = 'stale', differing, NULL) AS differing_columns",
            "expected.registration_date AS expected_date",
            "found.registration_date AS mart_date",
        )
    )


def compute_count_trend(registrations: DataFrame) -> DataFrame:
    """Compute zero-filled daily counts with lag and lead values, a seven-day moving average and a running total.

    The windows are unpartitioned, but they run after the aggregation and process only one row per day.
    """
    date_window = Window.orderBy("registration_date")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("registration_date").over(date_window), 1),
        "registration_date",
    )
    filled_counts = (
        compute_daily_counts(registrations)
        .withColumn("until", gap_end_date)
        .selectExpr(
            "*", "explode(sequence(0, datediff(until, registration_date))) AS later"
        )
        .selectExpr(
            "date_add(registration_date, later) AS registration_date",
            "IF(later = 0, cnt, 0) AS cnt",
        )
    )
    return filled_counts.withColumns(
        {
            "previous_cnt": F.lag("cnt").over(date_window),
            "next_cnt": F.lead("cnt").over(date_window),
            "mean_7d": F.avg("cnt").over(date_window.rowsBetween(-6, 0)),
            "running_total": F.sum("cnt").over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def compute_count_rollup(registrations: DataFrame) -> DataFrame:
    """Roll up daily registration counts to day, month and all-time totals, per country and overall."""
    daily_counts = (
        with_registration_date(registrations)
        .groupBy(
            "registration_date",
            F.coalesce("location_country", F.lit("")).alias("country"),
        )
        .agg(F.count("*").alias("cnt"))
    )
    return (
        daily_counts.withColumn(
            "period", F.explode(reporting_periods("registration_date"))
        )
        .selectExpr(
            "period",
            "stack(2, false, country, true, '') AS (all_countries, country)",
            "cnt",
        )
        .groupBy("period", "all_countries", "country")
        .agg(F.sum("cnt").alias("cnt"))
    )
