"""Folder utilities for any Hadoop file system. This is the only module in the library that deletes files.

Every folder that may be deleted later is given a unique random name and registered by
:func:`reserve_folder`. Cleanup is limited to registered folders, so it cannot delete another run's
output or a caller-supplied path.
"""

from __future__ import annotations

import atexit
import functools
import secrets
import shutil
import tempfile
import threading
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.errors import MissingArguments
from hourmill.session import estimate_size_bytes, java_class, scoped_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_WRITE_BYTES = 32 * 1024 * 1024

TEXT_COMPRESSION = "zstd"
"""Codec for landing and warehouse data. Both are mostly text, which Spark's default codec compresses far less."""

# High enough that few partition values share a shuffle partition with a hot key and get split with it.
# Above this number Spark stops recording the exact block sizes that AQE uses to split and coalesce.
_REBALANCE_BUCKETS = 2000

# Where file status calls are cheap, listing this many paths on the driver is faster than running a listing job.
_DIRECT_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2048"}
_CHEAP_LISTING_SCHEMES = ("file", "hdfs")

_made: set[str] = set()
_created_folders_lock = threading.Lock()


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_sizes(spark: SparkSession, files: Sequence[str]) -> dict[str, int]:
    """Return file sizes in bytes, keyed by URI. Uses Spark's file listing, which runs in parallel for many files."""
    if not files:
        return {}
    with prefer_driver_listing(spark, files[0]):
        return dict(
            spark.read.load(list(files), "binaryFile")
            .select("path", "length")
            .collect()
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def try_create_folder_atomically(
    spark: SparkSession, folder: str, file_name: str, text: str
) -> bool:
    """Create ``folder`` containing one text file. Return ``False`` if another writer created it first.

    The file is written to a temporary folder that is then renamed, making creation atomic. Renaming
    onto an existing folder either fails or nests the source inside it, depending on the file system;
    both leave the first writer's file in place.
    """
    temp_dir = reserve_folder(f"{folder}.claim")
    nested_dir = f"{folder}/{temp_dir.rpartition('/')[2]}"
    file_system, file_path = _resolve_fs_and_path(spark, f"{temp_dir}/{file_name}")
    with closing(file_system.create(file_path, False)) as stream:
        stream.write(text.encode())
    created = file_system.rename(
        file_path.getParent(), _hadoop_path(spark, folder)
    ) and not exists(spark, nested_dir)
    if not created:
        _delete(spark, nested_dir)
    remove_created_folders(spark, temp_dir)
    return created


def reserve_folder(prefix: str) -> str:
    """Reserve a new folder named ``<prefix>-<random id>``; the first write into it creates it."""
    folder = f"{prefix}-{secrets.token_hex(8)}"
    with _created_folders_lock:
        _made.add(folder)
    return folder


def remove_created_folders(
    spark: SparkSession, path_or_prefix: str, keep: Collection[str] = ()
) -> None:
    """Delete the folders this run reserved with the given path or prefix, preserving the files in ``keep``."""
    with _created_folders_lock:
        folders = [
            folder
            for folder in _made
            if path_or_prefix in (folder, folder.rpartition("-")[0])
        ]
    retained_files = set(keep)
    for folder in folders:
        if any(file.startswith(f"{folder}/") for file in retained_files):
            for file in {
                f"{folder}/{rel_path}" for rel_path in list_data_files(spark, folder)
            } - retained_files:
                _delete(spark, file)
        else:
            _delete(spark, folder)
            with _created_folders_lock:
                _made.discard(folder)


def _delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


@functools.cache
def local_folder() -> str:
    """Return a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="hourmill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def reserve_work_folder(spark: SparkSession, label: str) -> str:
    """Reserve a folder on shared storage that every executor can access and that survives executor loss."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not spark.sparkContext.master.startswith("local"):
        raise MissingArguments(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return reserve_folder(f"{(shared_dir or local_folder()).rstrip('/')}/{label}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return spark.range(0).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def prefer_driver_listing(
    spark: SparkSession, path: str
) -> AbstractContextManager[None]:
    """Return a context in which readers list a moderate number of paths on the driver, where that is faster."""
    file_system, _ = _resolve_fs_and_path(spark, path)
    is_listing_cheap = file_system.getUri().getScheme() in _CHEAP_LISTING_SCHEMES
    return (
        scoped_settings(spark, _DIRECT_LISTING) if is_listing_cheap else nullcontext()
    )


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema. Return an empty DataFrame if no paths are given."""
    if not paths:
        return create_empty_df(spark, schema)
    with prefer_driver_listing(spark, paths[0]):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the data files under ``folder`` as relative paths."""
    file_uris = read_parquet(
        spark, StructType(), folder, recursiveFileLookup="true"
    ).inputFiles()
    separator = f"/{folder.rpartition('/')[2]}/"
    return sorted(unquote(uri).rpartition(separator)[2] for uri in file_uris)


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Shuffle rows before a partitioned write to limit the number of files per partition.

    An oversized partition is split across several tasks. For a small input, opening files dominates
    the cost, so the write is spread across all cores instead.
    """
    if estimate_size_bytes(df) < SMALL_WRITE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df.hint("rebalance", _REBALANCE_BUCKETS, partition_column)


def materialize(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back, truncating its lineage."""
    df.write.parquet(folder, compression=compression)
    return read_parquet(df.sparkSession, df.schema, folder)


def checkpoint_to_shared_folder(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder. Joins on the result are planned using its actual size."""
    return materialize(df, reserve_work_folder(df.sparkSession, label))
