"""Helpers for feeding stored rows to a stream in batches, for example to replay historical data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.sources.folders import TEXT_COMPRESSION
from hourmill.streaming.runner import Follower


def scattered(rows: DataFrame, id_column: str, count: int = 2) -> list[DataFrame]:
    """Split rows deterministically into ``count`` batches by hashing ``id_column``, ignoring time order."""
    batch_index = F.pmod(F.xxhash64(id_column), F.lit(count))
    return [rows.filter(batch_index == i) for i in range(count)]


def in_landing_order(
    rows: DataFrame, id_column: str, count: int = 2
) -> list[DataFrame]:
    """Split rows into ``count`` batches of roughly equal size by ascending ranges of ``id_column``."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = rows.agg(F.percentile_approx(id_column, quantiles)).first()[0] or []
    batch_index = sum(
        ((F.col(id_column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [rows.filter(batch_index == i) for i in range(count)]


def deliver_batches(
    runner: Follower,
    run_stream: Callable[[Follower], None],
    table_batches: Mapping[str, Sequence[DataFrame]],
) -> None:
    """Write batches to the landing folder, one per table in each round.

    After each round, the stream resumes from its checkpoint, processes the available data and stops.
    """
    for batches in zip(*table_batches.values(), strict=True):
        for table_name, batch in zip(table_batches, batches):
            batch.write.parquet(
                f"{runner.landing_dir}/{table_name}.parquet",
                "append",
                compression=TEXT_COMPRESSION,
            )
        run_stream(runner)
