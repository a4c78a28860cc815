"""Expressions that compare or summarise values within one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    diff_exprs = ", ".join(
        f"IF({left}.`{name}` <=> {right}.`{name}`, NULL, '{name}')" for name in columns
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    length = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(length - 1, 1))
        + F.get(sorted_values, F.shiftright(length, 1))
    ) / 2
