"""Shared streaming utilities: landing folder sources, checkpointing and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from hourmill.schemas import LONG, TIME, TableSpec, partition_by_day, columns
from hourmill.sources.inputs import get_input_path
from hourmill.sources.versions import CommitMarker
from hourmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Follower:
    """Streams the ``<table>.parquet`` folders under ``landing_dir`` into a warehouse.

    Without ``poll_seconds``, a stream stops after processing all available data; with it, the stream
    keeps polling. In both cases the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    landing_dir: str
    max_bytes_per_batch: int = 256 * 1024**3
    poll_seconds: int | None = None

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's landing folder as a stream, using its declared schema."""
        return (
            self.warehouse.spark.readStream.schema(spec.schema)
            .options(
                maxBytesPerTrigger=self.max_bytes_per_batch, recursiveFileLookup=True
            )
            .parquet(get_input_path(self.landing_dir, spec))
        )

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, CommitMarker], object],
    ) -> None:
        """Call ``handler`` on each micro-batch, checkpointing under ``name``.

        After a failure, the micro-batch is retried with the same commit marker. Passing the marker
        to a table write makes that write idempotent.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at zero with a new checkpoint, so markers include the checkpoint's query ID.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch, CommitMarker(f"{name}:{query_id}", batch_id))

        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .option("checkpointLocation", self.warehouse.path("checkpoints", name))
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def build_seen_responses_spec(name: str, **extra_key_columns: DataType) -> TableSpec:
    """Build the spec for a stream's deduplication table. Duplicates share a fetch time, and so a day partition."""
    schema = columns(**extra_key_columns, response_id=LONG, fetched_ts=TIME)
    return TableSpec(name, schema, tuple(schema.names), partition_by_day("fetched_ts"))


@contextmanager
def first_arrivals(
    warehouse: Warehouse, seen: TableSpec, responses: DataFrame, mark: CommitMarker
) -> Iterator[DataFrame]:
    """Yield a micro-batch deduplicated against all responses seen so far, then record it as seen on success.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict IDs from Spark's state store.
    The IDs are kept in a table partitioned by day instead, and each micro-batch reads only the days it covers.
    """
    seen_table = warehouse.table(seen)
    with warehouse.staged(
        seen.name, "stream", seen_table.draft().lacking(responses.distinct())
    ) as new_responses:
        yield new_responses
        seen_table.append(new_responses, mark)
