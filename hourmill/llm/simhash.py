"""Near-duplicate detection using SimHash, BK-tree search by Hamming distance and connected components.

A single tree over all fingerprints would be limited to one machine, and each search would visit much of
it. Instead, fingerprints are bucketed by subsets of their bits, using enough masks that any two near
duplicates share a bucket. Each bucket is split into shards of bounded size, and each shard is indexed as
a BK-tree and probed with its own members.

Near duplicates of one text can skew a bucket, but the within-shard searches already connect most of them.
Edges within a component are redundant, so only fingerprints outside the bucket's largest component probe
its other trees (Sutton, Ben-Nun and Barak, 2018).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.bk_trees import build_forest, search_forest
from hourmill.llm.chunks import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    make_text_udf,
)
from hourmill.llm.corpus import (
    filter_documents,
    to_keyed_texts,
    repartition_small_input,
)
from hourmill.llm.ranking import with_prefix_sums
from hourmill.llm.words import WordArray
from hourmill.operators.components import connected_components
from hourmill.operators.skew import join_lookup_with_counts, join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.scratch import ScratchSpace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_TARGET_BUCKET_SIZE = 256
_MEMBERS_PER_BATCH = 200_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is treated as a single
    shingle, and a text with no words has fingerprint 0.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = WordArray(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingles = words.passages(
            starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
            "<u8",
            len(starts),
        )
        bit_counts = [
            np.bincount(
                text_indices * 256 + column, minlength=len(texts) * 256
            ).reshape(-1, 256)
            @ byte_to_bits
            for column in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within Hamming distance ``radius`` match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ (Manku, Jain and Das Sarma, 2007).
    Larger inputs use more and wider masks, which keeps buckets small without changing which pairs are found.
    """
    for num_blocks in range(radius + 1, _FINGERPRINT_BITS + 1):
        if num_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (
            _FINGERPRINT_BITS * (num_blocks - radius) / num_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, itertools.combinations(blocks, num_blocks - radius))),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _shard_buckets(
    distinct_df: DataFrame, radius: int, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``members`` of each ``bucket`` and ``shard``, excluding singleton buckets.

    ``shard`` is null for unsplit buckets. Oversized buckets are split in sorted order to keep similar
    fingerprints together. The sort key's bit rotation varies by bucket, so a pair separated in one bucket
    is likely to share a shard in another.
    """
    masks = map(F.lit, bucket_masks(distinct_df.count(), radius))
    bucket_keys = F.array(
        *(F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    oversized_df = scratch.write(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > shard_size),
        "crowded",
    )
    sharded_df = join_lookup_with_counts(
        bucketed_df, oversized_df, "bucket", "count", "left_anti"
    ).withColumn("shard", F.lit(None).cast("long"))
    if not oversized_df.isEmpty():
        rotated = F.expr(
            "shiftleft(fingerprint, int(bucket & 63)) | (fingerprint >>> int(64 - (bucket & 63)))"
        )
        oversized_members_df = join_lookup_with_counts(
            bucketed_df, oversized_df, "bucket", "count", "left_semi"
        )
        ranked_df = with_prefix_sums(
            oversized_members_df, ["bucket", rotated], place=F.lit(1)
        )
        sharded_df = sharded_df.unionByName(
            ranked_df.selectExpr(
                "bucket", "fingerprint", f"place DIV {shard_size} AS shard"
            )
        )
    return (
        sharded_df.groupBy("bucket", "shard")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("shard IS NOT NULL OR size(members) > 1")
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_weight(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            members, sizes = _flatten_lists(batch["members"][row_slice])
            parents = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), build_forest(members, sizes).astype(np.int32)
            )
            yield batch[row_slice].append_column("parents", parents)


def _union_groups(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Apply union-find to each pair, updating ``roots`` in place to map each node to its set's smallest member."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search each tree for its probes and reduce the matches to a spanning forest of fingerprint-to-root edges."""
    members, sizes = _flatten_lists(searches["members"])
    probes, probes_per_tree = _flatten_lists(searches["probes"])
    parents = searches["parents"].flatten().to_numpy()
    tree_ids = np.repeat(np.arange(len(sizes)), probes_per_tree)
    nodes, node_ids = np.unique(
        np.concatenate([probes, members]).view(np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for probe_indices, member_indices in search_forest(
        members, parents, sizes, probes, tree_ids, radius
    ):
        _union_groups(
            roots, node_ids[probe_indices], node_ids[len(probes) + member_indices]
        )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _links(searches: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(one, other)`` connecting each row's ``probes`` to its tree's ``members`` within ``radius``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                batch["members"].value_lengths(), batch["probes"].value_lengths()
            )
            for row_slice in slices_by_weight(sizes.to_numpy(), _MEMBERS_PER_BATCH):
                yield _find_spanning_edges(batch[row_slice], radius)

    return searches.select("members", "parents", "probes").mapInArrow(
        search_partition, "one long, other long"
    )


def _build_cross_shard_searches(
    trees_df: DataFrame, labels_df: DataFrame, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each tree of a split bucket with batches of ``probes`` from outside the bucket's largest component."""
    members_df = trees_df.select("tree.*", F.explode("members").alias("node")).join(
        labels_df, "node", "left"
    )
    members_df = scratch.write(
        members_df.withColumn("component", F.coalesce("component", "node")), "crowds"
    )
    components_df = members_df.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("shard").alias("first"),
        F.max("shard").alias("last"),
    )
    buckets_df = components_df.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.sum("size").alias("count"),
        F.ceil((F.sum("size") - F.max("size")) / shard_size).alias("batches"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    multi_component_df = scratch.write(buckets_df.filter("batches > 0"), "divided")
    probes_df = (
        join_lookup_with_counts(members_df, multi_component_df, "bucket", "count")
        .filter("component != largest")
        .groupBy("bucket", "first", "last", F.pmod(F.xxhash64("node"), "batches"))
        .agg(F.collect_list("node").alias("probes"))
        .withColumn("shard", F.explode(F.sequence("first", "last")))
        .select(F.struct("bucket", "shard").alias("tree"), "probes")
    )
    return join_lookup(
        probes_df.repartition(
            trees_df.sparkSession.sparkContext.defaultParallelism, "tree"
        ),
        trees_df,
        "tree",
    )


def _cluster_fingerprints(
    distinct_df: DataFrame, radius: int, shard_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected ``component`` of each fingerprint (``node``) that has a match within ``radius``."""
    schema = "bucket long, shard long, members array<long>, parents array<int>"
    trees_df = scratch.write(
        _shard_buckets(distinct_df, radius, shard_size, scratch).mapInArrow(
            _build_bk_trees, schema
        ),
        "trees",
    )
    labels_df = connected_components(
        _links(trees_df.withColumn("probes", F.col("members")), radius)
    )
    sharded_trees_df = trees_df.filter("shard IS NOT NULL").select(
        F.struct("bucket", "shard").alias("tree"), "members", "parents"
    )
    if sharded_trees_df.isEmpty():
        return labels_df
    searches = _build_cross_shard_searches(
        scratch.write(sharded_trees_df, "cut-trees"), labels_df, shard_size, scratch
    )
    cross_shard_edges_df = scratch.write(_links(searches, radius), "stray-links")
    return (
        labels_df
        if cross_shard_edges_df.isEmpty()
        else connected_components(cross_shard_edges_df.union(labels_df))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, and that document is marked ``kept``. ``shard_size`` limits tree size
    without affecting recall.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Null ids sort last,
    and a group with only null ids has a null ``component_id``. Duplicate rows are preserved and counted
    individually. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance from 0 to {_FINGERPRINT_BITS - 1}"
        )
    texts_df = to_keyed_texts(repartition_small_input(docs.select("doc_id", "text")))
    fingerprints_df = checkpoint_to_shared_folder(
        texts_df.withColumn("fingerprint", simhash("text", shingle_words)).drop("text"),
        "fingerprints",
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own"), F.count("*").alias("holders")
        )
        distinct_df = scratch.write(distinct_df, "distinct")
        labels_df = _cluster_fingerprints(
            distinct_df, max_distance, shard_size, scratch
        )
        labelled_df = distinct_df.join(
            labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        duplicates_df = labelled_df.filter("component IS NOT NULL OR holders > 1")
        duplicates_df = scratch.write(
            duplicates_df.withColumn(
                "component", F.coalesce("component", "fingerprint")
            ),
            "grouped",
        )
        groups_df = duplicates_df.groupBy("component").agg(
            F.min("own").alias("leader"),
            F.sum("holders").alias("group_size"),
            F.count("*").alias("members"),
        )
        joined_df = join_lookup_with_counts(
            duplicates_df, scratch.write(groups_df, "groups"), "component", "members"
        )
        canonical_df = checkpoint_to_shared_folder(
            joined_df.select("fingerprint", "holders", "leader", "group_size"),
            "leaders",
        )
    canonical_doc = F.coalesce("leader", sort_key)
    return join_lookup_with_counts(
        fingerprints_df, canonical_df, "fingerprint", "holders", "left"
    ).select(
        *fingerprints_df.columns,
        canonical_doc["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_doc["doc_key"] == F.col("doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each near-duplicate group."""
    return filter_documents(
        docs, near_duplicate_groups(docs, shingle_words, max_distance)
    )
