"""Warehouse maintenance: table setup, deletes and small-file compaction."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.keys import validate_primary_key
from hourmill.operators.merge import select_matching
from hourmill.schemas import CORE_TABLES, TableSpec
from hourmill.sources.folders import get_file_sizes
from hourmill.sources.table import Transaction, Table
from hourmill.sources.versions import Version, partition_of
from hourmill.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def create_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec] = CORE_TABLES
) -> list[Table]:
    """Create any missing tables, leaving existing ones unchanged."""
    return [warehouse.table(spec) for spec in specs]


def import_rows(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    """Validate the primary key and insert the rows into a table. Existing rows are not overwritten."""
    validate_primary_key(df, spec)
    warehouse.table(spec).insert_missing(df)


def archive_and_delete(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> Table:
    """Move the rows whose key occurs in ``batch`` to the table ``<name>_deleted``, and return that table.

    The rows are archived before the delete is committed, so a failure in between loses no data.
    """
    keys = batch.select(*spec.key).distinct()
    archive_table = warehouse.table(replace(spec, name=f"{spec.name}_deleted"))

    def delete(txn: Transaction) -> None:
        archive_table.upsert(select_matching(txn.rows(), keys, spec.key))
        txn.delete(keys)

    warehouse.table(spec).commit(delete)
    return archive_table


def get_partition_stats(table: Table, version: Version) -> DataFrame:
    """Return the number of ``rows`` scanned and ``files`` for each partition of a table version."""
    partition_col = table.spec.partitioning.name
    rows_per_file = (
        table.scan_with_files(version).groupBy(partition_col, "data_file").count()
    )
    return rows_per_file.groupBy(partition_col).agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Merge pending changes and rewrite each partition's small files into as few as ``target_bytes`` allows.

    Commits a single new version. Unchanged files of at least half the target size are skipped. Replaced files
    stay in storage for in-flight readers until :meth:`Table.remove_superseded` is called.
    """

    def rewrite_small_files(txn: Transaction) -> None:
        small_files = defaultdict(dict)
        for path, size in get_file_sizes(
            table.spark, table.paths(txn.fold().state.files)
        ).items():
            if size < target_bytes / 2:
                file = path.rsplit("/data/", 1)[1]
                small_files[partition_of(file)][file] = size
        to_compact = {
            partition: sizes
            for partition, sizes in small_files.items()
            if len(sizes) > 1
        }
        if not to_compact:
            return
        input_files = tuple(file for sizes in to_compact.values() for file in sizes)
        size_ratios = {
            partition: sum(sizes.values()) / target_bytes
            for partition, sizes in to_compact.items()
        }
        df = table.scan(replace(txn.state, files=input_files))
        txn.unlist(input_files).insert(
            _repartition_by_size(df, table.spec, size_ratios), arranged=True
        )

    return table.commit(rewrite_small_files)


def _repartition_by_size(
    df: DataFrame, spec: TableSpec, size_ratios: dict[str, float]
) -> DataFrame:
    """Repartition so that each table partition writes at most ``ceil(size / target file size)`` files."""
    if not spec.partitioning:
        return df.repartition(math.ceil(sum(size_ratios.values())))
    partition_col = spec.partitioning.column()
    file_counts = F.map_from_arrays(
        F.lit(list(size_ratios)),
        F.lit([math.ceil(ratio) for ratio in size_ratios.values()]),
    )
    file_index = F.pmod(
        F.xxhash64(*(spec.key or df.columns)), F.element_at(file_counts, partition_col)
    )
    num_tasks = max(
        math.ceil(sum(size_ratios.values())),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_tasks, partition_col, file_index)
