from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from hourmill.llm import quantile_sketch
from hourmill.llm.quality import evaluate_quality
from tests.llm.support import (
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_plainly(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, small_chunks):
    texts = [
        *(generate_text(n, 3 * n, 2 + n % 4) for n in range(40)),
        "a b\n\n \na b\na b \n \n<é>|\r\na b",
        f"p q r s t {generate_text(1, 40)} p q r s t",
        f"p q r s t {generate_text(1, 39)} p q r s t",
    ]
    rows = enumerate_texts(texts) + make_edge_case_rows()
    quality_df = evaluate_quality(documents(spark, rows))
    assert collect_row_counts(quality_df, *METRIC_COLUMNS) == Counter(
        counted_plainly(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR base_failed AND kept").count() == 0


def test_detects_outliers_per_language_and_source(spark, large_table_plans):
    def generate_markup(seed):
        return generate_text(seed, 200).replace(" ", "> <")

    strata = {
        ("en", "prose"): lambda n: generate_text(n, 200),
        ("en", "code"): generate_markup,
        (None, None): generate_markup,
    }
    stratum_sizes = {("en", "prose"): 400, ("en", "code"): 40, (None, None): 40}
    baseline_rows = [
        (n, make_text(n), *stratum)
        for stratum, make_text in strata.items()
        for n in range(stratum_sizes[stratum])
    ]
    outlier_candidates = [
        (-1, generate_markup(1), "en", "prose"),
        (-2, generate_markup(1), "en", "rare"),
        (-3, generate_markup(1), "rare", "code"),
        (-4, generate_text(1, 200).upper(), "en", "prose"),
        (-5, generate_markup(1), None, "rare"),
    ]
    dropped = (
        evaluate_quality(
            documents(spark, baseline_rows + outlier_candidates), min_documents=30
        )
        .filter("NOT kept")
        .collect()
    )
    reasons = {row.doc_id: row.unusual[-1] for row in dropped}
    assert reasons == {-1: "symbols", -2: "symbols", -3: "symbols", -4: "capitals"}


def test_merged_sketches_stay_within_relative_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 3000)
    df = spark.createDataFrame(
        [("all", n % 7, v) for n, v in enumerate(values.tolist())], ["g", "part", "v"]
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["g", "part"], "v"), ["g"]
    )
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["g"], low=0.01, middle=0.5, top=1.0
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 1.0], method="inverted_cdf")
    assert estimates[2:] == pytest.approx(
        tuple(exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
