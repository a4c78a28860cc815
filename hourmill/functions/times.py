"""Date and time expressions for ``timestamp_ntz`` columns.

``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps that fall
in a daylight-saving gap. These helpers use only wall-clock time, so they are time zone independent.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return F.to_date(ts).cast("timestamp_ntz") + hours(F.hour(ts))


def day_label(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd``, or ``none`` if it is null."""
    return F.coalesce(F.to_date(ts).cast("string"), F.lit("none"))


def reporting_periods(date_col: str) -> Column:
    """Return the three reporting periods of a date: ``yyyy-MM-dd``, ``yyyy-MM`` and ``all``."""
    label = F.col(date_col).cast("string")
    return F.array(label, F.substring_index(label, "-", 2), F.lit("all"))


def run_key(ts: Column | str) -> Column:
    """Return the key of an hourly run: ``yyyyMMdd`` followed by the hour without a leading zero."""
    return F.concat(
        F.translate(F.to_date(ts).cast("string"), "-", ""), F.hour(ts).cast("string")
    )


def interval_label(ts: str) -> Column:
    """Format ``ts`` as 14 digits, ``yyyyMMddHHmmss``."""
    return F.translate(F.substring_index(F.col(ts).cast("string"), ".", 1), "-: ", "")


def microsecond_text(ts: str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = F.col(ts).cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )


def date_parts(ts: Column | str, prefix: str) -> list[Column]:
    """Extract the year, month, day of the month and hour as ``<prefix>_year`` and so on."""
    extractors = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return [
        extract(ts).alias(f"{prefix}_{name}") for name, extract in extractors.items()
    ]


def adjacent_days(ts: Column | str) -> list[Column]:
    """Return the dates before and after ``ts`` as ``previous_date`` and ``next_date``."""
    day = F.to_date(ts)
    return [
        F.date_sub(day, 1).alias("previous_date"),
        F.date_add(day, 1).alias("next_date"),
    ]


def is_on_dates(ts: str, days: Collection[date]) -> Column:
    """Check whether ``ts`` falls on one of ``days``. The range predicate enables data skipping where supported."""
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return F.expr(
        f"`{ts}` >= TIMESTAMP_NTZ'{min(days).isoformat()}'"
        f" AND `{ts}` < TIMESTAMP_NTZ'{max(days).isoformat()}' + INTERVAL 1 DAY"
        f" AND CAST(`{ts}` AS DATE) IN ({date_literals})"
    )
