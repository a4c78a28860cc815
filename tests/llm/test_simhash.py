from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm import bk_trees, simhash
from hourmill.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    ascii_lower,
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)


def compute_reference_simhash(text, shingle_size=4):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(rows, shingle_size=4, max_distance=4):
    """Group rows by brute force and return a Counter of ``(doc_id, fingerprint, component_id, group_size)``."""
    unvisited, result = [
        (doc_id, compute_reference_simhash(text, shingle_size)) for doc_id, text in rows
    ], Counter()
    while unvisited:
        component = [unvisited.pop()]
        for _, fingerprint in component:
            component += [
                node
                for node in unvisited
                if (node[1] ^ fingerprint).bit_count() <= max_distance
            ]
            unvisited = [
                node
                for node in unvisited
                if (node[1] ^ fingerprint).bit_count() > max_distance
            ]
        component_id = min(
            (doc_id for doc_id, _ in component if doc_id is not None), default=None
        )
        result.update((*member, component_id, len(component)) for member in component)
    return result


def collect_simhash_groups(docs, **options):
    rows = near_duplicate_groups(docs, **options).collect()
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
        for row in rows
    )


def make_near_duplicate_chain(seed, count):
    """Yield ``count`` texts, each differing from the previous text by one word."""
    words = generate_text(seed, 400).split()
    rng = random.Random(seed)
    for n in range(count):
        words[rng.randrange(len(words))] = f"edit{n}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_bk_forest_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 500)
    rng = np.random.default_rng(radius)
    tree_sizes = np.array([1, 2, 300, 40])
    fingerprints = np.bitwise_and.reduce(
        rng.integers(0, 2**64, (4, tree_sizes.sum()), np.uint64)
    )
    fingerprints[2] = ~fingerprints[1]
    tree_ids = np.repeat(np.arange(4), tree_sizes)
    queries = fingerprints ^ np.uint64(3 if radius else 0)
    match_batches = bk_trees.search_forest(
        fingerprints,
        bk_trees.build_forest(fingerprints, tree_sizes),
        tree_sizes,
        queries,
        tree_ids,
        radius,
    )
    expected_mask = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for batch in match_batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(expected_mask))
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**7, 10**10, 10**12])
)
@settings(deadline=None)
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(
    flipped_bits, num_fingerprints
):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in bucket_masks(num_fingerprints, 4)
    )


def test_groups_match_brute_force_with_chains_and_skewed_buckets(
    spark, large_table_plans
):
    near_duplicates = [
        f"{generate_text(2, 300)} {generate_text(100 + n, 5)}" for n in range(120)
    ]
    texts = [
        *make_near_duplicate_chain(1, 60),
        *near_duplicates,
        *[generate_text(3, 30)] * 90,
        generate_text(3, 30).upper(),
        "a b",
        "a b c d e",
    ]
    rows = enumerate_texts(texts) + make_edge_case_rows()
    expected = compute_reference_groups(rows)
    assert len({key[1] for key in expected if key[2] == 60}) > 20
    assert collect_simhash_groups(documents(spark, rows), shard_size=4) == expected


def test_large_near_duplicate_cluster_needs_few_cross_shard_probes(spark, monkeypatch):
    probe_counts, original_links = [], simhash._links

    def spy_on_links(searches_df, radius):
        probe_counts.append(searches_df.selectExpr("sum(size(probes))").first()[0] or 0)
        return original_links(searches_df, radius)

    monkeypatch.setattr(simhash, "_links", spy_on_links)
    rows = enumerate_texts(
        f"{generate_text(2, 100)} {generate_text(100 + n, 4 if n % 50 else 25)}"
        for n in range(3000)
    )
    assert collect_simhash_groups(
        documents(spark, rows), shard_size=16
    ) == compute_reference_groups(rows)
    same_shard_probes, cross_shard_probes = probe_counts
    assert 0 < cross_shard_probes < same_shard_probes / 2


def test_custom_shingle_size_and_max_distance(spark):
    rows = enumerate_texts(make_near_duplicate_chain(5, 40))
    assert collect_simhash_groups(
        documents(spark, rows), shingle_words=9, max_distance=7
    ) == compute_reference_groups(rows, 9, 7)


def test_dedup_keeps_one_row_per_group(spark):
    text = generate_text(7, 2000)
    docs = documents(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (None, text),
            (9, "apart"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == {(3,): 1, (9,): 1}


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
