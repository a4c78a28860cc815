from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from hourmill.llm.quotient_filter import build_filter, merge_filters
from tests.llm.support import (
    ascii_lower,
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)

ROWS = [
    *enumerate_texts(
        [
            *(generate_text(n % 70, 8) for n in range(100)),
            *["Hot", "hOT"] * 50,
            "É",
            "é",
            "hot ",
        ]
    ),
    *make_edge_case_rows(),
]


def compute_expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return {
        text: (ids, max(set(ids) - {None}, default=None))
        for text, ids in ids_by_text.items()
    }


@given(st.data(), st.sampled_from([0, 3, 9, 60]))
@settings(deadline=None)
def test_merge_filters_preserves_fingerprints_and_counts(data, bits):
    partitions = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), min_size=1), min_size=1, max_size=4
        )
    )
    filters = [
        build_filter(np.array(partition), np.ones(len(partition), np.int64), bits)
        for partition in partitions
    ]
    assert list(zip(*merge_filters(filters, bits).items())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_quotient_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**48, 100_000)
    buffers = build_filter(fingerprints, np.ones_like(fingerprints), 48)[1:]
    assert sum(map(len, buffers)) < 4.5 * len(fingerprints)


@pytest.mark.parametrize("bits", [5, 60])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, large_table_plans, bits
):
    groups_df = exact_duplicate_groups(
        documents(spark, ROWS), fingerprint_bits=bits, filter_size=50
    )
    assert collect_row_counts(
        groups_df, "doc_id", "keep_id", "group_size", "kept", "digest"
    ) == Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, (ids, keep_id) in compute_expected_groups(ROWS).items()
        for doc_id in ids
    )


def test_dedup_keeps_one_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        (keep_id, text) for text, (_, keep_id) in compute_expected_groups(ROWS).items()
    )
    assert (
        Counter((row.doc_id, ascii_lower(row.text)) for row in deduped_df.collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
