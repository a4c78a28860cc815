from __future__ import annotations

import pytest

from hourmill.llm.corpus import (
    filter_documents,
    to_keyed_texts,
    split_by_candidate_keys,
)
from tests.llm.support import documents, enumerate_texts, collect_row_counts


def test_candidate_split_matches_all_keys_with_few_false_positives(spark):
    keyed_df = to_keyed_texts(documents(spark, enumerate_texts(map(str, range(3000)))))
    candidates, non_candidates = (
        collect_row_counts(df, "doc_id")
        for df in split_by_candidate_keys(keyed_df, keyed_df.filter("doc_id < 300"))
    )
    assert candidates + non_candidates == collect_row_counts(keyed_df, "doc_id")
    assert min(non_candidates) >= (300,) and len(candidates) < 303


@pytest.mark.parametrize("sieve_words", [1, 2**20])
def test_filter_documents_is_independent_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr("hourmill.llm.corpus._SIEVE_WORDS", sieve_words)
    docs = documents(
        spark, [*enumerate_texts(map(str, range(200))), (3, "3"), (4, "4")]
    )
    filtered_df = filter_documents(
        docs, to_keyed_texts(docs).selectExpr("doc_key", "doc_id % 2 = 1 AS kept")
    )
    assert collect_row_counts(filtered_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(1, 200, 2)
    }
