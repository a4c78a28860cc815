"""Document table schemas and shared helpers for reading, keying and filtering documents.

Every operator first selects the columns it needs, so extra input columns never collide with its own,
whatever their names.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.session import estimate_size_bytes, scoped_settings
from hourmill.sources.folders import checkpoint_to_shared_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
DOC_KEY_SCHEMA = "doc_key struct<id: long, variant: int>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_BYTES_PER_TASK = 512 * 1024
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SIEVE_WORDS = 2**20
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from the input directory."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels.parquet`` from the input directory."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def doc_key() -> Column:
    """Build the key for joining results back to documents. It is never null and distinguishes texts sharing an id."""
    id_col = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return F.struct(id_col.alias("id"), F.hash(text_or_empty()).alias("variant")).alias(
        "doc_key"
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and a non-null ``text``."""
    return docs.select("doc_id", doc_key(), text_or_empty())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and a ``row`` struct containing all document columns."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split across the cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        else df
    )


def low_disk_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable stronger Parquet compression and shuffle file cleanup after each write."""
    return scoped_settings(spark, _LOW_DISK_CONF)


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``doc_key`` may be in ``keys`` and definite non-matches.

    Only the candidates then need to be shuffled for a join. The keys are hashed into a broadcast bitmap of at
    most ``_SIEVE_WORDS`` rows. Its false positive rate rises as it fills, approaching 100% beyond 200 million keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64("doc_key"), 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_key) & 63))")
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``keep_flags`` ``(doc_key, kept)``, deduplicated by key."""
    per_key = keep_flags.groupBy("doc_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = checkpoint_to_shared_folder(
        per_key.filter("NOT kept OR rows > 1").drop("rows"), "exceptions"
    )
    candidates, unaffected = split_by_candidate_keys(to_keyed_rows(docs), affected_keys)
    retained = candidates.dropDuplicates(["doc_key"]).join(
        affected_keys.filter("NOT kept"), "doc_key", "left_anti"
    )
    return unaffected.union(retained).select("row.*")
