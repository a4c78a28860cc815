from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourmill.llm.mixing import mix_sources
from hourmill.sources.folders import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)

SOURCES = ["hot", "hot", "hot", "Zed", "é", "b", None]
ROWS = [
    (n, generate_text(n, 5 + n * 7 % 90), "en", SOURCES[n % 7]) for n in range(280)
] + [
    (300, "only three words", "en", "a-tiny"),
    (301, None, "en", "blank"),
]


def compute_reference_targets(rows, weights, scale, max_epochs):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(
        word_counts, key=lambda source: (source is None, source or "")
    )
    uncapped_weights = {
        source: weights[rank % len(weights)]
        for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = scale * word_counts.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > max_epochs * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = max_epochs * word_counts[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), (3, 1, 2), 1.5, 2, block_words=32)


def test_each_source_meets_its_capped_target(mix):
    targets = compute_reference_targets(ROWS, (3, 1, 2), 1.5, 2)
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in usage} == {
        row[0]: len(split_words(row[1])) for row in ROWS
    }
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert targets["a-tiny"] == 6


def test_blocks_are_contiguous_and_every_prefix_preserves_source_proportions(mix):
    spans_by_slot = defaultdict(list)
    for span in mix.spans.orderBy("slot", "offset").collect():
        assert span.offset == sum(
            previous.length for previous in spans_by_slot[span.slot]
        )
        spans_by_slot[span.slot].append(span)
    assert all(
        len({span.source for span in spans}) == 1 for spans in spans_by_slot.values()
    )
    partial_block_counts = Counter(
        spans[0].source
        for spans in spans_by_slot.values()
        if sum(span.length for span in spans) != 32
    )
    assert max(partial_block_counts.values()) == 1
    slot_sources = [spans[0].source for spans in spans_by_slot.values()]
    total_counts = Counter(slot_sources)
    prefix_counts = Counter()
    for prefix_length, source in enumerate(slot_sources, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_length * count / len(slot_sources)) < 4
            for name, count in total_counts.items()
        )


def test_mix_is_independent_of_partitioning(spark, mix, large_table_plans):
    repartitioned_mix = mix_sources(
        documents(spark, ROWS[::-1], 5), (3, 1, 2), 1.5, 2, block_words=32
    )
    columns = "slot", "offset", "doc_id", "epoch", "start", "length"
    assert collect_row_counts(repartitioned_mix.spans, *columns) == collect_row_counts(
        mix.spans, *columns
    )


def test_whole_document_counts_match_rounded_usage(spark, mix):
    docs = documents(spark, ROWS)
    mixed_df = mix.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    expected_counts = {
        (row.doc_id,): int(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
        if row.size
    }
    assert collect_row_counts(mixed_df, "doc_id") == +Counter(expected_counts)


def test_whole_documents_uses_broadcast_join_without_shuffle(spark, mix, tmp_path):
    docs = materialize(documents(spark, ROWS), str(tmp_path / "docs"))
    mixed_df = mix.whole_documents(docs)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w*(?:Exchange|Join)\b", plan) == [
        "BroadcastHashJoin",
        "BroadcastExchange",
    ]
    broadcast_df = spark.read.parquet(
        *set(mixed_df.inputFiles()) - set(docs.inputFiles())
    )
    assert broadcast_df.count() == len({source for _, text, _, source in ROWS if text})


@pytest.mark.parametrize("scale", [0.4, 2.6])
def test_edge_case_document_counts_match_rounded_usage(spark, large_table_plans, scale):
    rows = [*make_edge_case_rows(), *ROWS, *ROWS[:50]]
    docs = documents(spark, rows).withColumn(
        "position", F.create_map(F.lit("a"), F.lit(1))
    )
    mix_plan = mix_sources(docs, (3, 0, 2), scale, max_epochs=3, seed=7)
    epochs_by_doc = defaultdict(list)
    for row in mix_plan.usage().filter("size > 0").collect():
        epochs_by_doc[row.doc_id, row.doc_key].append(row.taken / row.size)
    expected = Counter()
    for (doc_id, _), epochs in epochs_by_doc.items():
        expected[doc_id,] += len(epochs) * int(sum(epochs) / len(epochs) + 0.5)
    assert collect_row_counts(mix_plan.whole_documents(docs), "doc_id") == +expected


def test_weights_by_source_name_with_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "left out", "en", "unnamed"),
        (2, "two words", "en", "small"),
    ]
    usage_df = mix_sources(
        documents(spark, rows), {None: 1, "small": 5}, scale=10, max_epochs=3
    ).usage()
    expected = Counter(
        (row[0], 0 if row[0] == 1 else 3 * len(split_words(row[1]))) for row in rows
    )
    assert collect_row_counts(usage_df, "doc_id", "taken") == expected


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, (1,)).whole_documents(docs).count() == 0


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), weights)
