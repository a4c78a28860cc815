"""Skew-resistant ordered window functions that split hot keys across multiple tasks."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

SLICE_ROWS = 100
"""Target number of rows per slice of a key, until the boundary limit is reached."""

BOUNDARIES_PER_SHUFFLE_PARTITION = 16
MAX_BOUNDARIES = 32_768


def _sample_boundaries(sort_keys: DataFrame, slice_rows: int) -> list[Row]:
    """Sample about one in ``slice_rows`` rows by hash, lowering the rate if it would give too many boundaries."""
    total_rows = sort_keys.count()
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundary_limit = min(
        num_partitions * BOUNDARIES_PER_SHUFFLE_PARTITION, MAX_BOUNDARIES
    )
    is_sampled = (
        F.pmod(
            F.xxhash64(*sort_keys.columns),
            F.lit(max(slice_rows, total_rows // boundary_limit)),
        )
        == 0
    )
    return sort_keys.filter(is_sampled).distinct().collect()


class Timeline:
    """A window partitioned by ``key`` and sorted by ``order``, nulls first. ``order`` must be unique per key.

    Range boundaries come from a bounded sample of ``df``, and any key sampled more than once is split
    into slices at those boundaries. Windows run within a slice. Values that cross a boundary come from
    per-slice aggregates, so results are exact regardless of which boundaries are sampled.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        slice_rows: int = SLICE_ROWS,
    ) -> None:
        self.key = key
        self.order = list(order)
        sort_keys = df.select(key, *order).filter(f"{key} IS NOT NULL")
        sample = _sample_boundaries(sort_keys, slice_rows)
        self.hot_keys = {
            value
            for value, count in Counter(row[0] for row in sample).items()
            if count > 1
        }
        self._cuts = [row.asDict() for row in sample if row[0] in self.hot_keys]
        self._position_type = sort_keys.schema.simpleString()

    def annotate(
        self,
        df: DataFrame,
        previous: str | None = None,
        following: str | None = None,
        running: str | None = None,
    ) -> DataFrame:
        """Add the requested lag, lead and running sum columns, each named after its parameter.

        ``previous`` and ``following`` are the lag and lead of the named column, and are null for a key's
        first and last row respectively; wrap nullable values in a struct. ``running`` is the named
        column's cumulative sum, including the current row. The result keeps its ``_slice`` column, so
        chained calls avoid another shuffle.
        """
        if "_slice" not in df.columns:
            df = df.withColumn("_slice", self._slice_number())
        slice_keys = [self.key, "_slice"]
        within_slice = Window.partitionBy(*slice_keys).orderBy(*self.order)
        across_slices = Window.partitionBy(self.key).orderBy("_slice")
        sort_key = F.struct(*self.order)

        local_cols, carry_cols, merged_cols = {}, {}, {}
        if previous:
            local_cols["previous"] = F.lag(previous).over(within_slice)
            carry_cols["_previous"] = F.lag(F.max_by(previous, sort_key)).over(
                across_slices
            )
            merged_cols["previous"] = F.coalesce("previous", "_previous")
        if following:
            local_cols["following"] = F.lead(following).over(within_slice)
            carry_cols["_following"] = F.lead(F.min_by(following, sort_key)).over(
                across_slices
            )
            merged_cols["following"] = F.coalesce("following", "_following")
        if running:
            local_cols["running"] = F.sum(running).over(
                within_slice.rowsBetween(Window.unboundedPreceding, 0)
            )
            carry_cols["_running"] = F.sum(F.sum(running)).over(
                across_slices.rowsBetween(Window.unboundedPreceding, -1)
            )
            merged_cols["running"] = F.expr("running + coalesce(_running, 0)")

        slice_aggs = (
            df.filter(self._is_hot())
            .groupBy(*slice_keys)
            .agg(*(col.alias(name) for name, col in carry_cols.items()))
        )
        return (
            df.withColumns(local_cols)
            .join(slice_aggs, slice_keys, "left")
            .withColumns(merged_cols)
            .drop(*carry_cols)
        )

    def _is_hot(self) -> Column:
        return F.col(self.key).isin(sorted(self.hot_keys))

    def _slice_number(self) -> Column:
        """Count the boundaries at or before the row by binary search, or return 0 if its key is not hot."""
        boundaries_json = F.lit(
            json.dumps(self._cuts, default=lambda ts: ts.isoformat())
        )
        boundaries = F.sort_array(
            F.from_json(boundaries_json, f"array<{self._position_type}>")
        )
        sort_key = F.struct(self.key, *self.order)
        steps = F.lit(
            [2**power for power in reversed(range(len(self._cuts).bit_length() or 1))]
        )
        slice_index = F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(boundaries, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        return F.when(self._is_hot(), slice_index).otherwise(0)
