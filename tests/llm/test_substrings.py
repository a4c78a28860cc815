from __future__ import annotations

from collections import Counter

import pytest

from hourmill.llm.substrings import remove_repeated_passages, find_repeated_spans
from tests.llm.support import (
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def remove_passages_reference(rows, width):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[n : n + width])
        for _, words in tokenized_docs
        for n in range(len(words) - width + 1)
    )
    cleaned = Counter()
    for doc_id, words in tokenized_docs:
        starts = [
            n
            for n in range(len(words))
            if ngram_counts[tuple(words[n : n + width])] > 1
        ]
        removed_positions = frozenset(
            position for start in starts for position in range(start, start + width)
        )
        cleaned[
            doc_id,
            " ".join(w for n, w in enumerate(words) if n not in removed_positions),
            len(words),
            len(removed_positions),
            removed_positions,
        ] += 1
    return cleaned


def remove_passages_spark(spark, rows, width, **options):
    return Counter(
        (
            *row[:4],
            frozenset(position for span in row.removed for position in range(*span)),
        )
        for row in remove_repeated_passages(
            documents(spark, rows), width, **options
        ).collect()
    )


def test_matches_reference_for_shared_periodic_and_boundary_length_passages(
    spark, large_table_plans
):
    frequent_passage = generate_text(1, 60)
    min_length_passage = generate_text(2, 35)
    short_passage = generate_text(3, 34)
    texts = [
        *(
            f"{generate_text(10 + n, n % 9)} {frequent_passage}\n{generate_text(200 + n, n % 40)}"
            for n in range(150)
        ),
        f"a {min_length_passage} b {short_passage} c",
        f"d\t{min_length_passage.replace(' ', '  ')} e {short_passage} f",
        min_length_passage.upper(),
        f"{generate_text(4, 50)} between {generate_text(4, 50)}",
        "same " * 35,
        "echo " * 36,
        "tick tock " * 40,
    ]
    rows = enumerate_texts(texts) + make_edge_case_rows()
    assert remove_passages_spark(spark, rows, 35) == remove_passages_reference(rows, 35)


@pytest.mark.parametrize(
    ("width", "vocabulary", "hash_bits"), [(11, 2, 64), (7, 3, 9), (1, 3000, 4)]
)
def test_matches_reference_with_branching_graph_and_hash_collisions(
    spark, width, vocabulary, hash_bits
):
    rows = enumerate_texts(generate_text(n, n, vocabulary) for n in range(70))
    assert remove_passages_spark(
        spark, rows, width, hash_bits=hash_bits
    ) == remove_passages_reference(rows, width)


def test_path_compaction_stops_at_branch_nodes(spark):
    common_passage = generate_text(1, 100)
    continuation = generate_text(2, 50)
    docs = documents(
        spark,
        enumerate_texts(
            [
                f"a {common_passage} {continuation}",
                f"b c {common_passage} {continuation} d",
                f"{common_passage} e",
            ]
        ),
    )
    spans_by_doc = {
        row.doc_key.id: row.spans for row in find_repeated_spans(docs).collect()
    }
    assert [[span[:2] for span in spans_by_doc[n]] for n in range(3)] == [
        [(1, 101), (67, 151)],
        [(2, 102), (68, 152)],
        [(0, 100)],
    ]
    assert len({span.path for spans in spans_by_doc.values() for span in spans}) == 2


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
