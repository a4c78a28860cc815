"""Substring deduplication by compacting the De Bruijn graph of the corpus.

Each window of k words is an edge, and each document is a walk through the graph.

1. Identical windows share a minimizer, so edges are built only for windows with a repeated minimizer.
2. Edges are counted, and a self-join of the repeated edges finds the endpoints of nonbranching paths.
3. Joining the endpoints with their source positions yields the spans that traverse each path.
4. The spans are verified against the text, so hash collisions cause no false positives or negatives.

Words leave a task only as hashes or within their document, and copies of a frequent passage are never
collected in one place. Texts without candidates are filtered out before every join and are not shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.chunks import (
    count_per_segment,
    spans_to_mask,
    map_chunks,
    to_struct_array,
)
from hourmill.llm.corpus import (
    DOC_KEY_SCHEMA,
    to_keyed_texts,
    low_disk_mode,
    split_by_candidate_keys,
    repartition_small_input,
)
from hourmill.llm.words import WordArray, rolling_hashes
from hourmill.operators.skew import join_lookup_with_counts
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.scratch import ScratchSpace

WINDOW_WORDS = 35


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _flatten_spans(
    spans: pa.ListArray, words: WordArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end as word indices within the chunk."""
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return (
        text_indices,
        words.bounds[text_indices] + starts,
        words.bounds[text_indices] + ends,
    )


def _consecutive_run_bounds(word_indices: np.ndarray, words: WordArray) -> np.ndarray:
    """Return offsets that split sorted word indices into runs of consecutive words within one text."""
    is_text_start = np.zeros(len(words) + 1, bool)
    is_text_start[words.bounds] = True
    return np.append(
        np.flatnonzero(
            (np.diff(word_indices, prepend=-2) > 1) | is_text_start[word_indices]
        ),
        len(word_indices),
    )


def _group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    return spans.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "end", *fields)).alias("spans")
    )


def _join_texts_with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Inner join ``texts`` with ``spans`` on ``doc_key``, prefiltering by candidate keys."""
    candidates, _ = split_by_candidate_keys(texts, spans)
    return candidates.join(spans, "doc_key")


def _find_candidate_spans(
    texts: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's ``spans`` of window starts whose minimizer also occurs elsewhere."""
    seed_width = width // 3 + 1

    def compute_minimizers(chunk: pa.RecordBatch) -> dict[str, object]:
        words = WordArray(chunk["text"])
        seed_hashes = rolling_hashes(words.hashes(), seed_width)
        windows = words.window_starts(width)
        minimizers = _sliding_minimum(seed_hashes, width - seed_width + 1)[windows]
        # Also end a run when its minimizer leaves the window, so a run never contains two identical windows.
        is_boundary = np.zeros(len(windows) + 1, bool)
        is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
            seed_hashes[windows[:-1]] == minimizers[:-1]
        )
        is_boundary[_consecutive_run_bounds(windows, words)] = True
        bounds = np.flatnonzero(is_boundary)
        text_indices = words.owners(windows[bounds[:-1]])
        starts = windows[bounds[:-1]] - words.bounds[text_indices]
        return {
            "doc_key": chunk["doc_key"].take(text_indices),
            "minimizer": minimizers[bounds[:-1]].view(np.int64),
            "start": starts,
            "end": starts + np.diff(bounds),
        }

    runs = map_chunks(
        repartition_small_input(texts),
        compute_minimizers,
        f"{DOC_KEY_SCHEMA}, minimizer long, start int, end int",
    )
    stored_runs = scratch.write(runs, "minimizers")
    shared_minimizers = scratch.write(
        stored_runs.groupBy("minimizer").count().filter("count > 1"),
        "shared-minimizers",
    )
    candidate_runs = join_lookup_with_counts(
        stored_runs, shared_minimizers, "minimizer", "count", "left_semi"
    )
    return scratch.write(_group_spans_by_document(candidate_runs), "candidates")


def _edge_occurrences(
    candidates: DataFrame, width: int, hash_bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_key``, ``start``, ``edge`` and the walk's ``previous`` edge for each candidate window.

    Edge hashes are odd. At the start of a walk, ``previous`` is an even sentinel that matches no edge.
    """

    def build_walks(chunk: pa.RecordBatch) -> dict[str, object]:
        words = WordArray(chunk["text"])
        _, starts, ends = _flatten_spans(chunk["spans"], words)
        windows = np.flatnonzero(spans_to_mask(starts, ends, len(words)))
        edges = rolling_hashes(words.hashes(), width)[windows] >> (64 - hash_bits) | 1
        bounds = _consecutive_run_bounds(windows, words)
        text_indices = words.owners(windows[bounds[:-1]])
        return {
            "doc_key": chunk["doc_key"].take(text_indices),
            "first": windows[bounds[:-1]] - words.bounds[text_indices],
            "edges": pa.ListArray.from_arrays(bounds, edges.view(np.int64)),
        }

    walks = scratch.write(
        map_chunks(
            candidates, build_walks, f"{DOC_KEY_SCHEMA}, first int, edges array<long>"
        ),
        "walks",
    )
    return walks.selectExpr("*", "posexplode(edges) AS (step, edge)").selectExpr(
        "doc_key",
        "first + step AS start",
        "edge",
        "coalesce(get(edges, step - 1), edge - 1) AS previous",
    )


def _find_path_endpoints(occurrences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return repeated edges that are the ``head`` or ``tail`` of a maximal nonbranching path, with their ``count``.

    An edge extends a path if it always has the same predecessor and both have the same count.
    Every walk that enters a path therefore traverses all of it.
    """
    unique_predecessor = F.when(
        F.min("previous") == F.max("previous"), F.min("previous")
    ).otherwise(F.col("edge") - 1)
    edges = occurrences.groupBy("edge").agg(
        F.count("*").alias("count"), unique_predecessor.alias("previous")
    )
    repeated_edges = scratch.write(edges.filter("count > 1"), "repeated-edges")
    predecessors = repeated_edges.selectExpr("edge AS joint", "count", "true AS tail")
    successors = repeated_edges.selectExpr(
        "previous AS joint", "count", "edge AS entered"
    )
    unmatched = predecessors.join(successors, ["joint", "count"], "full").filter(
        "tail IS NULL OR entered IS NULL"
    )
    endpoints = unmatched.groupBy(
        F.coalesce("entered", "joint").alias("edge"), "count"
    ).agg((F.count("entered") > 0).alias("head"), (F.count("tail") > 0).alias("tail"))
    return scratch.write(endpoints, "path-ends")


def _find_path_traversals(
    occurrences: DataFrame, endpoints: DataFrame, width: int
) -> DataFrame:
    """Return each document's word ``spans`` that traverse a ``path``, identified by its head edge."""

    def make_span(head: Column, tail: Column) -> Column:
        return F.struct(
            head["start"].alias("start"),
            (tail + width).alias("end"),
            head["edge"].alias("path"),
        )

    heads = F.sort_array(
        F.collect_set(F.when(F.col("head"), F.struct("start", "edge")))
    )
    tails = F.sort_array(F.collect_set(F.when(F.col("tail"), F.col("start"))))
    endpoint_occurrences = join_lookup_with_counts(
        occurrences.drop("previous"), endpoints, "edge", "count"
    )
    return endpoint_occurrences.groupBy("doc_key").agg(
        F.zip_with(heads, tails, make_span).alias("spans")
    )


def _hash_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per span, with the SHA-256 digest of its words in ``wording``."""

    def compute_digests(chunk: pa.RecordBatch) -> dict[str, object]:
        words = WordArray(chunk["text"])
        text_indices, starts, ends = _flatten_spans(chunk["spans"], words)
        fields = {
            name: chunk["spans"].flatten().field(name)
            for name in ("start", "end", "path")
        }
        digests = [
            hashlib.sha256(passage).digest() for passage in words.passages(starts, ends)
        ]
        return {
            "doc_key": chunk["doc_key"].take(text_indices),
            **fields,
            "wording": pa.array(digests, pa.binary()),
        }

    return map_chunks(
        _join_texts_with_spans(texts, spans),
        compute_digests,
        f"{DOC_KEY_SCHEMA}, start int, end int, path long, wording binary",
    )


def _verify_spans(
    texts: DataFrame, traversals: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep the spans of collision-free paths; for paths with hash collisions, keep only true duplicate windows."""
    digest_counts = _hash_spans(texts, traversals).groupBy("path", "wording").count()
    path_stats = digest_counts.groupBy("path").agg(
        F.sum("count").alias("count"), F.count("*").alias("wordings")
    )
    colliding_paths = scratch.write(path_stats.filter("wordings > 1"), "disputed")
    if colliding_paths.isEmpty():
        return traversals
    spans = traversals.select("doc_key", F.inline("spans"))
    windows = (
        join_lookup_with_counts(spans, colliding_paths, "path", "count", "left_semi")
        .withColumn("start", F.explode(F.sequence("start", F.col("end") - width)))
        .withColumn("end", F.col("start") + width)
    )
    hashed_windows = scratch.write(
        _hash_spans(texts, _group_spans_by_document(windows, "path")),
        "disputed-windows",
    )
    repeated_digests = scratch.write(
        hashed_windows.groupBy("wording").count().filter("count > 1"),
        "repeated-windows",
    )
    verified_windows = join_lookup_with_counts(
        hashed_windows, repeated_digests, "wording", "count", "left_semi"
    ).drop("wording")
    collision_free_spans = join_lookup_with_counts(
        spans, colliding_paths, "path", "count", "left_anti"
    )
    return checkpoint_to_shared_folder(
        _group_spans_by_document(
            collision_free_spans.unionByName(verified_windows), "path"
        ),
        "verified-spans",
    )


def find_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return the duplicated word ``spans`` ``(start, end, path)`` for each ``doc_key`` that has any.

    Spans have at least ``window_words`` words and may overlap. Lowering ``hash_bits`` causes more edge
    collisions and more verification work, but never changes the result.
    """
    if window_words < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("window_words must be at least 1, and hash_bits from 1 to 64")
    texts = to_keyed_texts(docs).drop("doc_id")
    with low_disk_mode(docs.sparkSession), ScratchSpace(docs.sparkSession) as scratch:
        candidates = _join_texts_with_spans(
            texts, _find_candidate_spans(texts, window_words, scratch)
        )
        occurrences = _edge_occurrences(candidates, window_words, hash_bits, scratch)
        traversals = _find_path_traversals(
            occurrences, _find_path_endpoints(occurrences, scratch), window_words
        )
        return _verify_spans(
            texts,
            checkpoint_to_shared_folder(traversals, "repeated-spans"),
            window_words,
            scratch,
        )


def _remove_spans(chunk: pa.RecordBatch) -> dict[str, object]:
    words = WordArray(chunk["text"])
    _, starts, ends = _flatten_spans(chunk["spans"], words)
    removed_mask = spans_to_mask(starts, ends, len(words))
    removed_indices = np.flatnonzero(removed_mask)
    bounds = _consecutive_run_bounds(removed_indices, words)
    run_starts = removed_indices[bounds[:-1]]
    relative_starts = run_starts - words.bounds[words.owners(run_starts)]
    removed_spans = to_struct_array(
        start=relative_starts, end=relative_starts + np.diff(bounds)
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": words.joined(~removed_mask),
        "n_words": words.counts,
        "n_removed": count_per_segment(removed_mask, words.bounds),
        "removed": pa.ListArray.from_arrays(
            run_starts.searchsorted(words.bounds), removed_spans
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed`` and the ``removed`` spans per row.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs elsewhere
    in the input, including in the same document. All occurrences are removed, even the first. The remaining
    words are joined by single spaces.

    Null or empty texts have no words, and null ids are preserved. Duplicate rows each produce an output row
    and count as repeats like any other. Empty input produces empty output.
    """
    spans = find_repeated_spans(docs, window_words, hash_bits)
    candidates, non_candidates = split_by_candidate_keys(to_keyed_texts(docs), spans)
    texts_with_spans = candidates.join(spans, "doc_key", "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return map_chunks(texts_with_spans, _remove_spans, schema)
