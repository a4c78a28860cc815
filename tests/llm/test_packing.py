from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_documents,
    bin_count_lower_bound,
    pack_pieces,
)
from hourmill.llm.tokens import DocumentEncoder, default_tokenizer_path
from tests.llm.support import (
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
)


def compute_optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        compute_optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def get_sequence_token_counts(packed_rows, capacity):
    """Return the token count per sequence, asserting that offsets are contiguous and capacity is not exceeded."""
    token_counts = Counter()
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length or 0
    assert max(token_counts.values()) <= capacity
    return token_counts


@given(st.data(), st.integers(1, 31))
@settings(deadline=None, max_examples=300)
def test_lower_bound_never_exceeds_optimal_bin_count(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= compute_optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5
    assert bin_count_lower_bound(np.array([60] * 10 + [45] * 4), 100) == 12


@given(st.lists(st.integers(1, 50), min_size=1))
def test_best_fit_decreasing_matches_linear_search(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), 50), lengths)
    ) == sorted(loads)


def test_exchanges_reduce_sequence_count(spark, large_table_plans):
    rng = random.Random(1)
    lengths = [rng.randint(1, 70) for _ in range(1500)]
    pieces_df = spark.createDataFrame(
        [(length, "extra") for length in lengths], "length long, item string"
    )
    baseline, with_exchanges = (
        pack_pieces(pieces_df, 100, partition_size=40, exchanges=n).collect()
        for n in (0, 4)
    )
    assert sorted(row[:2] for row in with_exchanges) == sorted(
        (length, "extra") for length in lengths
    )
    assert len(get_sequence_token_counts(with_exchanges, 100)) < len(
        get_sequence_token_counts(baseline, 100)
    )
    assert (
        len(get_sequence_token_counts(with_exchanges, 100)) < 1.04 * sum(lengths) / 100
    )


def test_sequences_contain_all_document_pieces(spark, plain_ids, small_chunks):
    rows = (
        enumerate_texts(
            [
                *(generate_text(n, n * 3) for n in range(50)),
                " a" * 127,
                " a" * 128,
                " a" * 255,
            ]
        )
        + make_edge_case_rows()
    )
    packed_df = pack_pieces(
        split_documents(
            documents(spark, rows),
            DocumentEncoder(spark, default_tokenizer_path(), 0),
            128,
        ),
        128,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        for piece, end in enumerate(range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)):
            expected[
                doc_id, piece, max(end - 128, 0), *ids[max(end - 128, 0) : end]
            ] += 1
    pieces = packed_df.collect()
    assert get_sequence_token_counts(pieces, 128) == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    )


def test_handles_null_lengths_and_empty_input_and_rejects_oversized_pieces(spark):
    def pack_lengths(*lengths):
        return pack_pieces(
            spark.createDataFrame([(length,) for length in lengths], "length long"), 10
        ).collect()

    assert list(get_sequence_token_counts(pack_lengths(None, 4, 6), 10).values()) == [
        10
    ]
    assert pack_lengths() == []
    with pytest.raises(ValueError):
        pack_lengths(11)
