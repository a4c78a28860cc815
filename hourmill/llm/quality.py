"""Document quality filters with adaptive thresholds per language and source."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm import quantile_sketch
from hourmill.llm.chunks import (
    count_per_segment,
    spans_to_mask,
    to_struct_array,
    make_text_udf,
)
from hourmill.llm.corpus import WORD_PATTERN, repartition_small_input
from hourmill.llm.words import WordArray, byte_lookup_table
from hourmill.operators.skew import join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL_BYTES = byte_lookup_table(b"#*$%&|<>")
_UPPERCASE_BYTES = byte_lookup_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_UTF8_CONTINUATION_BYTES = byte_lookup_table(bytes(range(0x80, 0xC0)))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Ratios are noisier for short texts; at this word count their variance is twice that of long texts.
_NOISY_WORDS = 50


class QualitySignal(NamedTuple):
    """A ratio of two count columns. ``least_spread`` is the floor applied to its interquartile range (IQR)."""

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.06),
)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary-encoded keys and the positions of keys that occur more than once."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(np.bincount(codes)[codes] > 1)


def _count_repeated_words(words: WordArray) -> np.ndarray:
    """Count the words in each text's repeated n-grams, found by extending repeated prefixes one word at a time."""
    word_ids = words.spelled().dictionary_encode().indices.to_numpy()
    starts = words.window_starts(REPEAT_WINDOW)
    prefix_ids = np.repeat(np.arange(len(words.counts)), words.counts)[starts]
    for step in range(REPEAT_WINDOW):
        extended_ids, duplicate_indices = _find_duplicate_keys(
            prefix_ids * len(words) + word_ids[starts + step]
        )
        starts = starts[duplicate_indices]
        prefix_ids = extended_ids[duplicate_indices]
    return count_per_segment(
        spans_to_mask(starts, starts + REPEAT_WINDOW, len(words)), words.bounds
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts, "\n")
    table = pa.table({"owner": pc.list_parent_indices(lines), "line": lines.flatten()})
    non_blank = table.filter(pc.match_substring_regex(table["line"], WORD_PATTERN))
    distinct = non_blank.group_by(["owner", "line"], use_threads=False).aggregate([])
    return tuple(
        np.bincount(subset["owner"].to_numpy(), minlength=len(texts))
        for subset in (non_blank, distinct)
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = WordArray(texts)
    bounds = words.offsets[words.bounds]
    line_counts, distinct_line_counts = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(bounds)
        - words.counts
        - count_per_segment(_UTF8_CONTINUATION_BYTES[words.data], bounds),
        n_symbols=count_per_segment(_SYMBOL_BYTES[words.data], bounds),
        n_capitals=count_per_segment(_UPPERCASE_BYTES[words.data], bounds),
        n_lines=line_counts,
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=_count_repeated_words(words),
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``stratum`` ``(lang, source)`` and the counts used by quality signals."""
    counts = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )("text")
    stats_df = repartition_small_input(
        docs.select("doc_id", "text", "lang", "source")
    ).withColumn("counts", counts)
    return stats_df.select(
        "doc_id", F.struct("lang", "source").alias("stratum"), "counts.*"
    )


def sketch_signals(
    stats_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``stratum`` and ``signal``. Union the results to combine multiple corpora."""
    signal_map = F.create_map(
        *(expr for signal in signals for expr in (F.lit(signal.name), signal.value()))
    )
    values_df = stats_df.select(
        "stratum", F.explode(signal_map).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(values_df, ["stratum", "signal"], "value")


def compute_signal_quartiles(sketches_df: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``stratum`` with a ``usual`` column mapping signals to their ``low`` and ``high`` quartiles.

    A stratum with fewer than ``min_documents`` texts falls back to the merged sketches for its language,
    then to those for the whole corpus if the language also has too few texts.
    """
    scopes = F.array(
        F.array().cast("array<string>"),
        F.array("stratum.lang"),
        F.array("stratum.lang", "stratum.source"),
    )
    scoped_df = sketches_df.withColumn("scope", F.explode(scopes))
    merged_df = quantile_sketch.merge(scoped_df, ["scope", "signal"])
    quartiles_df = quantile_sketch.estimate_quantiles(
        merged_df, ["scope", "signal"], low=0.25, high=0.75
    )
    eligible_df = quartiles_df.filter(
        (F.col("count") >= min_documents) | (F.size("scope") == 0)
    )
    quartile_map = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    ).alias("usual")
    per_scope_df = checkpoint_to_shared_folder(
        eligible_df.groupBy("scope").agg(quartile_map), "quartiles"
    )
    candidates_df = join_lookup(
        scoped_df.select("stratum", "scope").distinct(), per_scope_df, "scope"
    )
    return candidates_df.groupBy("stratum").agg(
        F.max_by("usual", F.size("scope")).alias("usual")
    )


def _is_outlier(signal: QualitySignal, iqr_multiplier: float) -> Column:
    quartiles = F.try_element_at("usual", F.lit(signal.name))
    noise_scale = F.sqrt(1 + F.try_divide(F.lit(_NOISY_WORDS), "n_words"))
    margin = (
        iqr_multiplier
        * noise_scale
        * F.greatest(quartiles["high"] - quartiles["low"], F.lit(signal.least_spread))
    )
    too_low = F.lit(signal.low_is_bad) & (signal.value() < quartiles["low"] - margin)
    return too_low | (signal.value() > quartiles["high"] + margin)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return each document's ``doc_id``, counts, ``base_failed``, outlier signals (``unusual``) and ``kept``.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT``
    percent of its words are in repeated n-grams. Otherwise it is kept unless a signal is more than
    ``iqr_multiplier`` IQRs outside the quartiles for its language and source. Values at the threshold pass.

    Null and empty texts have zero counts, fail, and do not contribute to the sketches. A null language or
    source is treated as its own category. Null ids and duplicate rows are counted and preserved. Empty input
    returns an empty result.
    """
    stats_df = checkpoint_to_shared_folder(compute_text_stats(docs), "text-counts")
    sketches_df = checkpoint_to_shared_folder(
        sketch_signals(stats_df, signals), "sketches"
    )
    quartiles_df = checkpoint_to_shared_folder(
        compute_signal_quartiles(sketches_df, min_documents), "usual-ranges"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    outliers = F.array_compact(
        F.array(
            *(
                F.when(_is_outlier(signal, iqr_multiplier), signal.name)
                for signal in signals
            )
        )
    )
    return (
        join_lookup(stats_df, quartiles_df, "stratum", "left")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
                "unusual": outliers,
            }
        )
        .selectExpr(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "unusual",
            "NOT base_failed AND size(unusual) = 0 AS kept",
        )
    )
