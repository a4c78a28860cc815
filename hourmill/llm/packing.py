"""Sequence packing using best-fit decreasing per partition, with lower bounds to check optimality.

A partition whose sequence count equals its lower bound is optimal, so only a sequence that is
at most half full is repacked. Other partitions keep their full sequences; the remaining sequences
are shuffled across partitions and repacked.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.chunks import lengths_to_offsets, to_binary_array, concat_ranges
from hourmill.llm.corpus import repartition_small_input, text_or_empty
from hourmill.llm.tokens import DocumentEncoder
from hourmill.sources.folders import checkpoint_to_shared_folder

SEQUENCE_CAPACITY = 2048

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def split_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    A document is split only if it exceeds ``capacity``, including its end-of-text token. Its first piece holds
    the remainder and all others are full. Null or empty text yields only the end-of-text token. Every row
    counts as a document, even with a null or duplicate ID.
    """

    def split_batch(
        batch: pa.RecordBatch, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> dict[str, object]:
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }

    texts = repartition_small_input(docs.select("doc_id", text_or_empty()))
    return encoder.map_encoded(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = num_bins = (
        0  # Bit r of ``free_space_mask`` is set while some bin has exactly r free.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << free_space - length
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths so that items that fit in one bin still fit, so the mapped
    volume also bounds the bin count. Two families are evaluated (Fekete and Schepers, 2001): threshold
    functions, which round small items to zero and large ones to ``capacity``, and staircase functions.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * sizes)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    mapped_volumes = (
        capacity * (cum_counts[-1] - cum_counts[capacity - thresholds])
        + cum_volume[capacity - thresholds]
        - cum_volume[thresholds - 1]
    )
    bounds = [-(-mapped_volumes.max() // capacity)]
    for num_steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        bounds.append(
            -(
                -(counts @ np.where(remainder, step * capacity, sizes * num_steps))
                // (num_steps * capacity)
            )
        )
    return int(max(bounds))


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition unless doing so adds sequences. Each sequence takes the ID of its first item."""
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    current_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    bin_loads = np.diff(token_offsets[bin_starts])
    is_optimal = len(bin_loads) == bin_count_lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_starts[bins]],
            "settled": (
                2 * bin_loads > capacity if is_optimal else bin_loads == capacity
            )[bins],
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    partition_size: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Partitions hold about ``partition_size`` pieces. Whole sequences are reshuffled for at most ``exchanges``
    rounds, which never increase the sequence count. ``settled`` is true if a piece's sequence is full, or over
    half full in a partition that met its lower bound. These three columns are overwritten; others are preserved.

    Duplicate rows are packed separately, and ties in length are broken by input order. A null length counts
    as 0; a negative length or one above ``capacity`` raises ``ValueError``. Empty input returns an empty DataFrame.
    """
    passthrough = F.struct(
        *(
            pieces[f"`{name}`"]
            for name in pieces.drop("sequence_id", "offset", "settled").columns
        )
    )
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        length,
        passthrough.alias("piece"),
    )
    indexed = checkpoint_to_shared_folder(indexed, "pieces")
    if not indexed.filter(~F.col("length").between(0, capacity)).isEmpty():
        raise ValueError(f"lengths must be from 0 to {capacity}")

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    singleton_exprs = (
        "item AS sequence_id",
        "0L AS offset",
        f"length = {capacity} AS settled",
    )
    layout = indexed.selectExpr("item", "length", *singleton_exprs)
    finalized_layouts = []
    for round_index in range(exchanges + 1):
        pending = layout.filter("NOT settled")
        num_partitions = -(-pending.count() // partition_size)
        if num_partitions:
            finalized_layouts.append(layout.filter("settled"))
            partitioned = pending.withColumn(
                "partition",
                F.pmod(
                    F.xxhash64("sequence_id", F.lit(round_index)), F.lit(num_partitions)
                ),
            )
            layout = checkpoint_to_shared_folder(
                partitioned.groupBy("partition").applyInArrow(repack, layout.schema),
                "layout",
            )
        if num_partitions <= 1:
            break
    assignments = functools.reduce(DataFrame.union, finalized_layouts, layout).drop(
        "length"
    )
    return indexed.join(assignments, "item").select(
        "piece.*", "sequence_id", "offset", "settled"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
