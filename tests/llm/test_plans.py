"""Integration tests for the corpus plans and pipeline, run against the shared tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hourmill.llm import plans, plans_sql
from hourmill.llm.__main__ import main
from hourmill.llm.corpus import read_documents, read_labels
from hourmill.llm.pii import PII_KINDS
from hourmill.sources.folders import checkpoint_to_shared_folder
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    collect_row_counts,
)
from tests.llm.test_licenses import tokenize_license
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_packing import get_sequence_token_counts
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality import METRIC_COLUMNS, counted_plainly
from tests.llm.test_simhash import compute_reference_groups

LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="module")
def texts(rows):
    return {row[0]: row[1] for row in rows}


@pytest.fixture(scope="module")
def larger_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.exact_duplicates, plans_sql.EXACT_DUPLICATE_GROUPS),
        (plans.repeated_passages, plans_sql.TEXTS_WITHOUT_REPEATED_PASSAGES),
    ],
    ids=["exact_duplicates", "repeated_passages"],
)
def test_plans_match_reference_sql(spark, data_dir, plan, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        result_df = plan(spark, data_dir)
        assert result_df.columns == expected.columns
        assert collect_row_counts(result_df, "*") == Counter(expected.fetchall())


def test_source_mix(spark, data_dir, rows):
    sampled_words = (
        plans.source_mix(spark, data_dir).groupBy("source").sum("taken").collect()
    )
    assert dict(sampled_words) == pytest.approx(
        compute_reference_targets(rows, (3, 1, 2), 1.5, 2), abs=0.5
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, larger_dir):
    scored_df = (
        plans.toxicity_scores(spark, larger_dir)
        .filter("held_out")
        .join(read_labels(spark, larger_dir), "doc_id")
    )
    confusion_matrix = collect_row_counts(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.98
    )
    # The recall threshold is lower because about 6% of texts labelled toxic are junk with no abusive words left.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_personal_data(spark, data_dir, texts):
    results = plans.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]),
            key=lambda span: (span[0], PII_KINDS.index(span[2])),
        )
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PII_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_near_duplicates(spark, data_dir, texts):
    groups = compute_reference_groups(texts.items())
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in groups
    )
    assert (
        collect_row_counts(plans.near_duplicates(spark, data_dir).drop("kept"), "*")
        == expected
    )


def test_training_shards(spark, data_dir, texts, plain_ids):
    token_ids = [
        token_id
        for doc_id in sorted(texts)
        for token_id in (*plain_ids(texts[doc_id]), plans.END_OF_TEXT_ID)
    ]
    padded = np.array(
        token_ids + [plans.END_OF_TEXT_ID] * (-len(token_ids) % 2048), "<u2"
    ).reshape(-1, 2048)
    shards_df = plans.training_shards(spark, data_dir)
    assert collect_row_counts(shards_df, "sequence", "ids_crc32") == Counter(
        enumerate(map(zlib.crc32, padded))
    )


def test_packed_pieces(spark, data_dir, texts, plain_ids):
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = plans.packed_pieces(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    token_counts = get_sequence_token_counts(pieces, 2048)
    assert (
        token_counts.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(token_counts)
    )


def test_license_scan(spark, data_dir, texts):
    expected = Counter()
    for doc_id, text in texts.items():
        words = tokenize_license(text)
        ngrams = {
            (n, " ".join(words[n : n + length]))
            for n in range(len(words))
            for length in (2, 4)
        }
        mentions = {n: LICENSES[ngram] for n, ngram in ngrams if ngram in LICENSES}
        offset_bounds = min(mentions, default=None), max(mentions, default=None)
        expected[
            doc_id,
            len(words),
            len(mentions),
            *offset_bounds,
            ",".join(sorted(set(mentions.values()))),
        ] += 1
    assert (
        collect_row_counts(
            plans.license_scan(spark, data_dir).drop("labels", "score"), "*"
        )
        == expected
    )


def test_cli_runs_plan(spark, data_dir, texts, tmp_path):
    main(["license_scan", "--input", data_dir, "--output", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(texts)


def test_quality_metrics(spark, data_dir, texts):
    expected = Counter(map(counted_plainly, texts, texts.values()))
    assert (
        collect_row_counts(plans.quality_verdicts(spark, data_dir), *METRIC_COLUMNS)
        == expected
    )


def test_quality_filter_agrees_with_labels(spark, larger_dir):
    quality_df = plans.quality_verdicts(spark, larger_dir).join(
        read_labels(spark, larger_dir), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        quality_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    outputs = [read_documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            checkpoint_to_shared_folder(stage(spark, outputs[-1], data_dir), name)
        )
    assert {df.schema for df in outputs[:-1]} == {outputs[0].schema}
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        collect_row_counts(df, "doc_id", "text") for df in outputs[:-1]
    )

    toxic = collect_row_counts(
        plans.toxicity_scores(spark, data_dir).filter("predicted = 1"), "doc_id"
    )
    assert {row[:1] for row in raw - non_toxic} == set(toxic) != set()
    assert exact_deduped == Counter(
        {ascii_lower(row[1]): row for row in sorted(non_toxic)}.values()
    )
    assert {row[0] for row in near_deduped} == {
        group[2] for group in compute_reference_groups(exact_deduped)
    }
    assert near_deduped < exact_deduped < non_toxic
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    first_pieces = collect_row_counts(
        corpus_pipeline.run(spark, data_dir).filter("piece = 0"), "doc_id"
    )
    assert first_pieces == {row[:1]: count for row, count in mixed.items()}


@pytest.mark.parametrize("given", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, given):
    docs = documents(spark, given)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents(spark, []).columns
        docs = checkpoint_to_shared_folder(stage(spark, docs, data_dir), name)
    assert docs.isEmpty() == (not given)
