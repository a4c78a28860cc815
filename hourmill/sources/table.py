"""Keyed Parquet tables with atomic commits.

Parquet does not support merges or overwriting a path while it is being read. A commit therefore writes
new files with ordinary Spark jobs, then publishes a versioned manifest of the table's current files::

    <table>/data/write-<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>/version.json

Readers use the latest version and never see a partial commit. Writers use optimistic concurrency: only
one can publish a given version number, and the others retry on top of that version.

Merges are merge-on-read and write only the incoming batch. Superseded rows stay in their files, and
readers filter them out with a single anti join until compaction applies the changes.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.errors import CommitConflictError
from hourmill.operators import merge
from hourmill.schemas import LONG, TableSpec, columns
from hourmill.sources import folders
from hourmill.sources.versions import CommitMarker, Version, VersionLog, partition_of

log = logging.getLogger(__name__)

MAX_COMMIT_ATTEMPTS = 10

_GENERATION = columns(_generation=LONG)

# Serialize commits to a table within one application, so its threads avoid conflicts and retries.
_table_locks: dict[str, threading.RLock] = {}


class Table:
    """A versioned table at ``location``. Table state is always read from storage and never cached."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.location = location
        self.spec = spec
        self.data_folder = f"{location}/data"
        self.write_stem = f"{self.data_folder}/write"
        self._versions = VersionLog(spark, f"{location}/versions")
        self._turn = _table_locks.setdefault(location, threading.RLock())

    def create(self, seed_path: str | None = None) -> Table:
        """Create the table if it does not exist.

        The unpartitioned Parquet data at ``seed_path`` becomes its initial content without being copied.
        The seed data is never modified, and the first compaction rewrites it into the table's own files.
        """
        if not self._versions.has(0):
            self._publish(Version(0, self.spec.schema, adopted=seed_path))
        return self

    def version(self, number: int | None = None) -> Version:
        """Return a published version, defaulting to the latest."""
        return self._versions.read(
            self._versions.latest_number() if number is None else number
        )

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table. ``partitions`` prunes files known to be in other partitions; it is not a row filter."""
        snapshot = self.version(version)
        return self.scan(
            snapshot if partitions is None else snapshot.within(partitions)
        )

    def scan(self, snapshot: Version) -> DataFrame:
        """Read the files in ``snapshot``, excluding rows that were later replaced or deleted."""
        return self._against_changes(self._stored(snapshot), snapshot, "left_anti")

    def scan_with_files(self, snapshot: Version, hidden: bool = False) -> DataFrame:
        """Read the table's own files (no seed data), adding each row's ``data_file`` and partition value.

        If ``hidden`` is set, return the replaced or deleted rows instead of the live ones.
        """
        file_path = F.col("_metadata.file_path") if snapshot.files else F.lit("")
        file_cols = {"data_file": file_path}
        if self.spec.partitioning:
            file_cols[self.spec.partitioning.name] = F.substring_index(
                F.substring_index(file_path, "=", -1), "/", 1
            )
        stored_df = self._stored(replace(snapshot, adopted=None)).withColumns(file_cols)
        return self._against_changes(
            stored_df, snapshot, "left_semi" if hidden else "left_anti"
        )

    def _stored(self, snapshot: Version) -> DataFrame:
        paths = [
            *self.paths(snapshot.files),
            *([snapshot.adopted] if snapshot.adopted else []),
        ]
        schema = StructType([*snapshot.schema, *_GENERATION])
        return folders.read_parquet(
            self.spark, schema, *paths, recursiveFileLookup="true"
        )

    def _against_changes(
        self, stored_df: DataFrame, snapshot: Version, join_type: str
    ) -> DataFrame:
        """Join stored rows to change records with the same key and a later generation."""
        if not snapshot.changes and join_type == "left_anti":
            return stored_df.drop("_generation")
        changes_df = self._stored(
            replace(snapshot, files=snapshot.changes, adopted=None)
        )
        keys_df = changes_df.selectExpr(
            *(f"{name} AS _later_{name}" for name in (*self.spec.key, "_generation"))
        )
        key_condition = " AND ".join(
            f"{name} = _later_{name}" for name in self.spec.key
        )
        is_superseded = F.expr(
            f"{key_condition} AND coalesce(_generation, 0) < _later__generation"
        )
        return stored_df.join(keys_df, is_superseded, join_type).drop("_generation")

    def paths(self, files: Collection[str]) -> list[str]:
        """Resolve a manifest's relative file paths to full paths."""
        return [f"{self.data_folder}/{file}" for file in files]

    def draft(self) -> Transaction:
        """Start a transaction on the current version. Only :meth:`commit` publishes transactions."""
        return Transaction(self, self.version())

    def commit(
        self,
        operation: Callable[[Transaction], object],
        marker: CommitMarker | None = None,
    ) -> Version:
        """Run ``operation`` in a transaction on the current version and publish the result atomically.

        Passing a ``marker`` makes the commit idempotent.
        """
        with self._turn:
            for _ in range(MAX_COMMIT_ATTEMPTS):
                txn = self.draft()
                base = txn.state
                if marker and base.includes(marker):
                    return base
                try:
                    operation(txn)
                    markers = base.marks | (dict([marker]) if marker else {})
                    new_version = replace(
                        txn.state, number=base.number + 1, marks=markers
                    )
                    if self._publish(new_version):
                        return new_version
                except BaseException:
                    # Publishing can raise after taking effect, in which case the committed files must be kept.
                    txn.discard(
                        self.version(base.number + 1)
                        if self._versions.has(base.number + 1)
                        else base
                    )
                    raise
                txn.discard(base)
        raise CommitConflictError(
            f"{self.spec.name}: other writers published first {MAX_COMMIT_ATTEMPTS} times"
        )

    def append(self, df: DataFrame, marker: CommitMarker | None = None) -> Version:
        """Append rows without checking for existing keys."""
        return self.commit(lambda txn: txn.insert(df), marker)

    def insert_missing(
        self, df: DataFrame, marker: CommitMarker | None = None
    ) -> Version:
        """Insert the rows whose key is not already in the table."""
        return self.commit(lambda txn: txn.insert(txn.lacking(df)), marker)

    def upsert(self, batch: DataFrame, marker: CommitMarker | None = None) -> Version:
        """Upsert a batch with unique keys, without reading the table."""
        return self.commit(lambda txn: txn.upsert(batch), marker)

    def upsert_newer(
        self,
        batch: DataFrame,
        order_by: Sequence[str],
        marker: CommitMarker | None = None,
    ) -> Version:
        """Upsert, except where the stored row is newer by ``order_by``. Reads only key and ordering columns."""
        return self.commit(
            lambda txn: txn.upsert(
                merge.drop_stale_updates(txn.rows(), batch, self.spec.key, order_by)
            ),
            marker,
        )

    def merge(
        self,
        batch: DataFrame,
        rule: merge.MergeRule,
        marker: CommitMarker | None = None,
    ) -> Version:
        """Merge a batch with the matching stored rows using ``rule``. The batch is read more than once."""
        return self.commit(lambda txn: txn.merge(batch, rule), marker)

    def delete_insert(self, batch: DataFrame) -> Version:
        """Atomically delete the rows matching the batch's keys and insert the batch."""
        return self.commit(lambda txn: txn.delete(batch).insert(batch))

    def overwrite(self, df: DataFrame, marker: CommitMarker | None = None) -> Version:
        """Replace the table's entire contents with ``df``."""
        return self.commit(lambda txn: txn.clear().insert(df), marker)

    def add_columns(self, new_columns: StructType) -> Table:
        """Add any missing columns to the schema. No files are rewritten; existing rows read them as null."""
        if not set(new_columns.names) <= set(self.version().schema.names):
            self.commit(lambda txn: txn.add_columns(new_columns))
        return self

    def restore(self, number: int) -> Version:
        """Restore an earlier version with a metadata-only commit."""
        snapshot = self.version(number)
        # Fail fast if any files have been removed, rather than publishing a version that breaks every reader.
        self.scan(snapshot)
        return self.commit(lambda txn: txn.reset_to(snapshot))

    def remove_superseded(self, keep_versions: int = 1) -> None:
        """Delete files written by this run that the last ``keep_versions`` versions do not reference."""
        with self._turn:
            folders.remove_created_folders(
                self.spark, self.write_stem, self.paths(self._listed(keep_versions))
            )

    def unlisted_files(self, keep_versions: int = 1) -> list[str]:
        """Return data files from any run that the last ``keep_versions`` versions do not reference."""
        if not folders.exists(self.spark, self.data_folder):
            return []
        all_files = set(folders.list_data_files(self.spark, self.data_folder))
        return self.paths(sorted(all_files - self._listed(keep_versions)))

    def _listed(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        numbers = range(self._versions.latest_number() + 1)[-keep_versions:]
        return {
            file
            for snapshot in map(self.version, numbers)
            for file in (*snapshot.files, *snapshot.changes)
        }

    def _publish(self, snapshot: Version) -> bool:
        published = self._versions.publish(snapshot)
        if published:
            log.info(
                "%s: published version %d with %d files",
                self.spec.name,
                snapshot.number,
                len(snapshot.files),
            )
        return published


class Transaction:
    """Uncommitted changes to a table. Files are written eagerly but are invisible to readers until commit."""

    def __init__(self, table: Table, base: Version) -> None:
        self.table = table
        self.state = base
        self._folders: list[str] = []

    def rows(self) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self.table.scan(self.state)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, pruning partitions if the key determines them."""
        key = self.table.spec.key
        partitioning = self.table.spec.partitioning
        snapshot = self.state
        if not snapshot.files and not snapshot.adopted:
            return df
        if partitioning and partitioning.source in key:
            snapshot = snapshot.within(
                [
                    value
                    for (value,) in df.select(partitioning.column())
                    .distinct()
                    .collect()
                ]
            )
        # Filter the table to the incoming keys first, which avoids shuffling it when there are few of them.
        existing_keys = merge.select_matching(
            self.table.scan(snapshot).select(*key), df.select(*key).distinct(), key
        )
        return merge.delete_matching(df, existing_keys.distinct(), key)

    def insert(self, df: DataFrame, arranged: bool = False) -> Transaction:
        """Insert rows. Set ``arranged`` if ``df`` is already partitioned for the desired file layout."""
        new_files = self._write(df, arranged)
        self.state = replace(self.state, files=(*self.state.files, *new_files))
        return self

    def upsert(self, batch: DataFrame) -> Transaction:
        """Insert the batch, replacing all existing rows with matching keys."""
        if self.table.spec.single_file:
            return self.merge(batch, merge.upsert)
        previous_file_count = len(self.state.files)
        return self.insert(batch)._hide_earlier(self.state.files[previous_file_count:])

    def delete(self, batch: DataFrame) -> Transaction:
        """Delete the rows whose key occurs in the batch."""
        return self._hide_earlier(
            self._write_files(self._typed(batch, self.table.spec.key))
        )

    def merge(self, batch: DataFrame, rule: merge.MergeRule) -> Transaction:
        """Merge the batch with the matching rows using ``rule``. Single-file tables are rewritten in full."""
        stored_df, key = self.rows(), self.table.spec.key
        if self.table.spec.single_file:
            return self.clear().insert(rule(stored_df, self._widen(batch), key))
        return self.delete(batch).insert(
            rule(merge.select_matching(stored_df, batch, key), self._widen(batch), key)
        )

    def fold(self) -> Transaction:
        """Rewrite only the seed data and files with superseded rows, so reads no longer need the anti join."""
        if not self.state.changes and not self.state.adopted:
            return self
        stale_files_df = (
            self.table.scan_with_files(self.state, hidden=True)
            .select("data_file")
            .distinct()
        )
        stale_files = tuple(
            unquote(row.data_file).rsplit("/data/", 1)[1]
            for row in stale_files_df.collect()
        )
        live_df = self.table.scan(replace(self.state, files=stale_files))
        self.state = replace(self.state, adopted=None, changes=())
        return self.unlist(stale_files).insert(live_df)

    def replace_partitions(self, df: DataFrame) -> Transaction:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_files = self._write(df, arranged=False)
        self.drop_partitions({partition_of(file) for file in new_files})
        self.state = replace(self.state, files=(*self.state.files, *new_files))
        return self

    def drop_partitions(self, partition_values: Collection[str]) -> Transaction:
        """Drop the given partitions, ignoring any that do not exist."""
        to_drop = set(partition_values)
        return self.unlist(
            [file for file in self.state.files if partition_of(file) in to_drop]
        )

    def unlist(self, files: Collection[str]) -> Transaction:
        """Remove files from the manifest. They stay in storage for readers of earlier versions."""
        to_remove = set(files)
        self.state = replace(
            self.state,
            files=tuple(file for file in self.state.files if file not in to_remove),
        )
        return self

    def clear(self) -> Transaction:
        """Remove all rows."""
        self.state = replace(self.state, files=(), adopted=None, changes=())
        return self

    def add_columns(self, new_columns: StructType) -> Transaction:
        """Append any columns that are missing from the schema."""
        schema = self.state.schema
        merged_schema = StructType(
            [
                *schema,
                *(column for column in new_columns if column.name not in schema.names),
            ]
        )
        self.state = replace(self.state, schema=merged_schema)
        return self

    def reset_to(self, snapshot: Version) -> Transaction:
        """Reset the contents and schema to those of ``snapshot``."""
        self.state = snapshot
        return self

    def discard(self, published: Version) -> None:
        """Delete the files this transaction wrote, except those referenced by the ``published`` version."""
        referenced_paths = self.table.paths([*published.files, *published.changes])
        for folder in self._folders:
            folders.remove_created_folders(
                self.table.spark, folder, keep=referenced_paths
            )

    def _hide_earlier(self, change_files: Sequence[str]) -> Transaction:
        self.state = replace(self.state, changes=(*self.state.changes, *change_files))
        return self

    def _widen(self, df: DataFrame) -> DataFrame:
        """Fill in missing columns added by schema evolution with nulls, so writers can omit them."""
        known_cols = {*self.table.spec.schema.names, *df.columns}
        null_cols = {
            c.name: F.lit(None).cast(c.dataType)
            for c in self.state.schema
            if c.name not in known_cols
        }
        return df.withColumns(null_cols) if null_cols else df

    def _typed(self, df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        types = {
            name: self.state.schema[name].dataType.simpleString()
            for name in column_names
        }
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in types.items()
            )
        )

    def _write(self, df: DataFrame, arranged: bool) -> Sequence[str]:
        df = self._typed(self._widen(df), self.state.schema.names)
        partitioning = self.table.spec.partitioning
        if not partitioning:
            return self._write_files(
                df.coalesce(1) if self.table.spec.single_file else df
            )
        df = df.withColumn(partitioning.name, partitioning.column())
        return self._write_files(
            df if arranged else folders.rebalance_for_write(df, partitioning.name),
            partitioning.name,
        )

    def _write_files(
        self, df: DataFrame, partition_column: str | None = None
    ) -> Sequence[str]:
        folder = folders.reserve_folder(self.table.write_stem)
        self._folders.append(folder)
        self.state = replace(self.state, generation=self.state.generation + 1)
        output_df = df.selectExpr("*", f"{self.state.generation}L AS _generation")
        output_df.write.parquet(
            folder, partitionBy=partition_column, compression=folders.TEXT_COMPRESSION
        )
        folder_name = folder.rsplit("/", 1)[1]
        return [
            f"{folder_name}/{file}"
            for file in folders.list_data_files(self.table.spark, folder)
        ]
