"""Exact deduplication: find candidates with counting quotient filters, then verify them by comparing bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm import quotient_filter
from hourmill.llm.chunks import make_text_udf
from hourmill.llm.corpus import (
    filter_documents,
    to_keyed_texts,
    split_by_candidate_keys,
)
from hourmill.llm.quotient_filter import QuotientFilter, build_filter, merge_filters
from hourmill.operators.skew import join_lookup_with_counts
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.scratch import ScratchSpace

MAX_FINGERPRINT_BITS = 60


def _compute_digests(texts: pa.Array) -> pa.Array:
    normalised = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    return pa.array([hashlib.sha256(text).digest() for text in normalised])


def _iter_fingerprint_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in chunks of about ``chunk_size``."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(
    df: DataFrame, fingerprint_bits: int, filter_size: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its row count as ``holders``.

    The leading bits select a shard of at most about ``filter_size`` fingerprints. Each partition builds one
    filter per shard, collapsing duplicate texts into a single counter, and only the filters are shuffled.
    """
    min_shards = max(
        df.count() // filter_size, df.sparkSession.sparkContext.defaultParallelism
    )
    suffix_bits = max(fingerprint_bits - min_shards.bit_length(), 0)

    def build_shard_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_fingerprint_chunks(batches, filter_size):
            prefixes, suffixes = np.divmod(np.sort(chunk), 1 << suffix_bits)
            shard_ids, starts = np.unique(prefixes, return_index=True)
            filters = (
                build_filter(values, np.ones_like(values), suffix_bits)
                for values in np.split(suffixes, starts[1:])
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"shard": shard_id, **qf._asdict()}
                    for shard_id, qf in zip(shard_ids, filters)
                ]
            )

    def merge_shard_filters(filters: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter(**fields)
            for fields in filters.drop_columns("shard").to_pylist()
        )
        suffixes, counts = merge_filters(partial_filters, suffix_bits).items()
        fingerprints = filters["shard"][0].as_py() << suffix_bits | suffixes
        return pa.table(
            {"fingerprint": fingerprints[counts > 1], "holders": counts[counts > 1]}
        )

    partition_filters = df.select("fingerprint").mapInArrow(
        build_shard_filters, f"shard long, {quotient_filter.SCHEMA}"
    )
    return partition_filters.groupBy("shard").applyInArrow(
        merge_shard_filters, "fingerprint long, holders long"
    )


def exact_duplicate_groups(
    docs: DataFrame,
    fingerprint_bits: int = MAX_FINGERPRINT_BITS,
    filter_size: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, the SHA-256 ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Texts are duplicates if their bytes match after ASCII lower-casing, and the largest id in each group is kept.
    Fewer ``fingerprint_bits`` give smaller filters and more candidates, but never change the result.

    Null text is treated as an empty string. Null ids rank lowest, and a group with only null ids has a null
    ``keep_id``. Every occurrence of a repeated row is reported and counted. Empty input gives an empty result.
    """
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {MAX_FINGERPRINT_BITS}")
    hashed = (
        to_keyed_texts(docs)
        .withColumn("digest", make_text_udf(_compute_digests, "binary")("text"))
        .drop("text")
    )
    leading_bits = F.conv(
        F.left(F.hex("digest"), F.lit(MAX_FINGERPRINT_BITS // 4)), 16, 10
    ).cast("long")
    digests = checkpoint_to_shared_folder(hashed, "digests")
    fingerprints = digests.withColumn(
        "fingerprint",
        F.shiftright(leading_bits, MAX_FINGERPRINT_BITS - fingerprint_bits),
    )
    sort_key = F.struct("doc_id", "doc_key")
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = scratch.write(
            find_duplicate_fingerprints(fingerprints, fingerprint_bits, filter_size),
            "repeated",
        )
        candidate_keys = join_lookup_with_counts(
            fingerprints, duplicates, "fingerprint", "holders", "left_semi"
        ).select("doc_key")
        candidate_keys = scratch.write(candidate_keys, "suspects")
        prefiltered, _ = split_by_candidate_keys(to_keyed_texts(docs), candidate_keys)
        candidates = prefiltered.join(candidate_keys, "doc_key", "left_semi")
        by_text = candidates.withColumn(
            "text", make_text_udf(pc.ascii_lower, "string")("text")
        ).groupBy("text")
        verified = by_text.agg(
            F.max(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        hashed_groups = verified.filter("group_size > 1").withColumn(
            "digest", F.unhex(F.sha2("text", 256))
        )
        groups = checkpoint_to_shared_folder(hashed_groups.drop("text"), "copies")
    canonical_doc = F.coalesce("keeper", sort_key)
    return join_lookup_with_counts(
        digests, groups, "digest", "group_size", "left"
    ).select(
        *digests.columns,
        canonical_doc["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_doc["doc_key"] == F.col("doc_key")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id in each group. All columns are preserved."""
    return filter_documents(docs, exact_duplicate_groups(docs))
