"""Plans for warehouse setup and maintenance, and recovery drills that fail a job midway and restart it."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.jobs import upkeep
from hourmill.jobs.marts import refresh_detail
from hourmill.jobs.portions import MERGED_RESPONSES, load_chunks
from hourmill.operators.marts import count_rows_by_day
from hourmill.schemas import (
    CORE_TABLES,
    REGISTRATIONS,
    USER_BATCHES,
    USER_RESPONSES,
    USERS_MART,
    TableSpec,
)
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.inputs import read_input
from hourmill.sources.run_areas import RunStagingAreas
from hourmill.sources.table import Transaction, Table
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming.deliveries import scattered


class _InjectedFailure(Exception):
    """Raised to abort a job during a recovery drill."""


class _FailingDraft(Transaction):
    def insert(self, df: DataFrame, arranged: bool = False) -> Transaction:
        raise _InjectedFailure


class _FailingTable(Table):
    def draft(self) -> Transaction:
        return _FailingDraft(self, self.version())


class _FailingWarehouse(Warehouse):
    """A warehouse at ``root`` that injects a failure just before any insert into the ``stop_at`` table."""

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str, stop_at: TableSpec
    ) -> None:
        super().__init__(spark, root, seed_dir)
        self._stop_at = stop_at

    def table(self, spec: TableSpec) -> Table:
        table = super().table(spec)
        return (
            _FailingTable(self.spark, table.location, spec)
            if spec is self._stop_at
            else table
        )


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    return df.agg(
        F.lit(table.spec.name).alias("table_name"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.lit(",".join(table.spec.key)).alias("key_column"),
        F.count("*").alias("row_count"),
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the core tables, rerun table creation as every later run does, and describe each table."""
    warehouse = Warehouse.scratch(spark)
    upkeep.create_tables(warehouse)
    for spec in CORE_TABLES:
        upkeep.import_rows(warehouse, spec, read_input(spark, data_dir, spec))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    return reduce(
        DataFrame.union, map(_describe_table, upkeep.create_tables(reopened_warehouse))
    )


def stage_by_run(spark: SparkSession, data_dir: str, attempts: int = 2) -> DataFrame:
    """Stage the batches ``attempts`` times, count rows and batches per hourly run, then drop the staging areas."""
    staging_areas = RunStagingAreas(
        Warehouse.scratch(spark),
        REGISTRATIONS.name,
        USER_BATCHES.schema,
        "login_registration_ts",
    )
    for _ in range(attempts):
        staging_areas.stage(read_input(spark, data_dir, USER_BATCHES))
    by_stage = staging_areas.read().groupBy("stage_name")
    report_df = checkpoint_to_shared_folder(
        by_stage.agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("batch_id").alias("batches"),
        ),
        "rows-per-run",
    )
    staging_areas.drop(staging_areas.names())
    return report_df


def table_compaction(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Append the registrations in several loads and count rows and files per partition before and after compaction."""
    table = Warehouse.scratch(spark).table(REGISTRATIONS)
    for chunk_df in scattered(
        read_input(spark, data_dir, REGISTRATIONS), "login_uuid", loads
    ):
        table.append(chunk_df)
    stats_df = checkpoint_to_shared_folder(
        upkeep.get_partition_stats(table, table.version()), "census"
    )
    before_df = stats_df.toDF("day_label", "rows_before", "files_before")
    after_df = upkeep.get_partition_stats(table, upkeep.compact(table)).toDF(
        "day_label", "rows_after", "files_after"
    )
    table.remove_superseded()
    return before_df.join(after_df, "day_label", "full").select(
        "day_label", "rows_before", "rows_after", "files_before", "files_after"
    )


def users_load_restart(
    spark: SparkSession, data_dir: str, portions: int = 2
) -> DataFrame:
    """Fail a user load with its last chunk staged but not merged, restart it, and return one row per user.

    ``applied`` is the number of responses that the load recorded for the user.
    """
    chunks = scattered(
        read_input(spark, data_dir, USER_RESPONSES), "response_id", portions
    )
    warehouse = Warehouse.scratch(spark, data_dir)
    load_chunks(warehouse, chunks[:-1], "drill")
    with suppress(_InjectedFailure):
        load_chunks(
            _FailingWarehouse(spark, warehouse.root, data_dir, REGISTRATIONS),
            chunks,
            "drill",
        )

    restarted = Warehouse(spark, warehouse.root, data_dir)
    load_chunks(restarted, chunks, "drill")
    applied_counts_df = (
        restarted.read(MERGED_RESPONSES)
        .groupBy("login_uuid")
        .agg(F.count("*").alias("applied"))
    )
    users_df = restarted.read(REGISTRATIONS).select(
        "login_uuid", "login_registration_ts", "email", "response_id"
    )
    return users_df.join(applied_counts_df, "login_uuid", "left").fillna({"applied": 0})


def users_mart_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a mart refresh between its delete and insert, and count rows per day before and after restarting it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    mart = warehouse.table(USERS_MART)
    mart.overwrite(mart.read())
    with suppress(_InjectedFailure):
        refresh_detail(
            _FailingWarehouse(spark, warehouse.root, data_dir, USERS_MART),
            None,
            "drill",
        )

    restarted = Warehouse(spark, warehouse.root)
    before_df = checkpoint_to_shared_folder(
        count_rows_by_day(rows_at_stop=restarted.read(USERS_MART)), "rows-at-stop"
    )
    refresh_detail(restarted, None, "drill")
    return before_df.join(
        count_rows_by_day(rows_after=restarted.read(USERS_MART)),
        "registration_date",
        "full",
    ).fillna(0)
