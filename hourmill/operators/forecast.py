"""Forecast daily registrations per country."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import is_on_dates
from hourmill.operators.marts import with_registration_date


def _date_range(start_date: date, count: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(count)]


def _daily_country_counts(registrations: DataFrame, days: list[date]) -> DataFrame:
    filtered = registrations.filter(is_on_dates("login_registration_ts", days)).filter(
        "location_country IS NOT NULL"
    )
    return (
        with_registration_date(filtered)
        .groupBy("location_country", "registration_date")
        .agg(F.count("*").alias("actual"))
    )


def fit_weekday_rates(
    registrations: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Return each country's mean registrations per weekday as ``rates``, starting with Monday.

    Days without registrations count as zero. The means are the maximum-likelihood rates of a Poisson
    model with weekly seasonality.
    """
    days = _date_range(train_start, (train_end - train_start).days + 1)
    if len(days) < 7:
        raise ValueError("training needs at least one whole week")
    weekday_counts = Counter(day.weekday() for day in days)
    rates = ", ".join(
        f"sum(IF(weekday(registration_date) = {n}, actual, 0)) / {weekday_counts[n]}"
        for n in range(7)
    )
    return (
        _daily_country_counts(registrations, days)
        .groupBy("location_country")
        .agg(F.expr(f"array({rates}) AS rates"))
    )


def forecast_registrations(
    registrations: DataFrame, train_start: date, train_end: date, horizon_days: int = 14
) -> DataFrame:
    """Fit on ``train_start`` through ``train_end`` and return forecast and actual counts for the following days."""
    forecast_dates = _date_range(train_end + timedelta(days=1), horizon_days)
    return (
        fit_weekday_rates(registrations, train_start, train_end)
        .withColumn(
            "registration_date",
            F.explode(
                F.lit([day.isoformat() for day in forecast_dates]).cast("array<date>")
            ),
        )
        .join(
            _daily_country_counts(registrations, forecast_dates),
            ["location_country", "registration_date"],
            "left",
        )
        .selectExpr(
            "location_country",
            "registration_date",
            "coalesce(actual, 0) AS actual",
            "rates[weekday(registration_date)] AS forecast",
        )
    )
