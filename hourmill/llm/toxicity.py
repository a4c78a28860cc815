"""Toxicity scoring with a learned lexicon that fuzzy-matches misspellings and downweights quotations."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.llm.chunks import (
    lengths_to_offsets,
    flatten_bytes,
    to_struct_array,
    make_text_udf,
)
from hourmill.llm.corpus import repartition_small_input, text_or_empty
from hourmill.llm.lexicon import STEM_MARK, FuzzyLexicon
from hourmill.llm.words import find_runs, append_newline
from hourmill.sources.scratch import ScratchSpace

THRESHOLD = 0.5
CONTEXT_WORDS = 6
"""Number of words on each side of a match to check for quotes, reported speech and second-person cues."""

# Cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called calls wrote quoted word term slur insult sagte nannte schrieb wort beleidigung "
    "dit écrit traité mot insulte dijo llamó escribió palabra insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

# Multipliers applied to a match's weight for quotation, for reported speech, and for each edit.
_QUOTED, _REPORTED, _PER_EDIT = 0.2, 0.6, 0.8
# Smoothing prior: expected misspellings per toxic use of a term, in addition to those seen in training.
_MISSPELLINGS_PER_USE = 0.1
_KINDS = _MASKED, _FAMILIAR, _NOVEL = "masked", "familiar", "novel"

_MASK_CHARS = "*@$"
_WORD_PATTERN = re.compile(rf"[^\W_]+(?:[{_MASK_CHARS}][^\W_]+)*")
_OPEN_QUOTE_PATTERN = re.compile(r"""(?:(?<![^\s(\[:])["'“‘„](?!\s)|«)[^"”»]*$""")
_CLOSE_QUOTE_PATTERN = re.compile(r"""[^"„«]*?(?:(?<!\s)["'”’“](?!\w)|»)""")

# Log-likelihood ratio thresholds. A few rare words reach the first by chance, but none reach the second.
_SOME_EVIDENCE, _FIRM_EVIDENCE = 8.0, 16.0
_MIN_PRECISION = 0.8
_STEM_LENGTHS = (4, 8)
_TERMS_PER_TEXT = 3
_LENGTH_PENALTIES = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1)

_Numbers = TypeVar("_Numbers", np.ndarray, Column)
_MATCH_SCHEMA = (
    "struct<word: string, term: string, edits: int, start: long, weight: double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase ``terms``, each mapped to the probability that a text containing it is toxic.

    ``ordinary`` is an allowlist that maps benign words to the term they resemble; these words never match.
    ``misspelled`` holds the probability that any other fuzzy match is toxic, keyed by ``(term, kind)``. A word
    is "masked" if it contains non-letters, "familiar" if it shares a prefix with one of the term's allowlisted
    words, and "novel" otherwise. Missing entries default to ``1 / (1 + n)`` for a term with n allowlisted words.

    Longer texts contain more benign uses of ambiguous terms. To compensate, the baseline rate ``chance`` is
    subtracted from the cumulative evidence for each word between two matches, and the odds of a text's
    highest-scoring passage are divided by the length penalty ``1 + dilution * n_words``.
    """

    terms: Mapping[str, float]
    ordinary: Mapping[str, str] = field(default_factory=dict)
    dilution: float = 0.0
    chance: float = 0.0
    misspelled: Mapping[tuple[str, str], float] = field(default_factory=dict)


def context_weight(before: str, after: str) -> float:
    """Return a weight from 0 to 1 that discounts quoted or reported terms, given their lowercase context."""
    context_words = set(_WORD_PATTERN.findall(f"{before} {after}"))
    is_quoted = _OPEN_QUOTE_PATTERN.search(before) and _CLOSE_QUOTE_PATTERN.match(after)
    is_reported = (
        context_words & _REPORTED_SPEECH_WORDS
        and not context_words & _SECOND_PERSON_WORDS
    )
    return (_QUOTED if is_quoted else 1.0) * (_REPORTED if is_reported else 1.0)


def _word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of ``_WORD_PATTERN`` matches in an array of code points."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    is_alnum = np.zeros(distinct_code_points[-1] + 1, bool)
    is_alnum[distinct_code_points] = [
        chr(code_point).isalnum() for code_point in distinct_code_points
    ]
    in_word = is_alnum[code_points]
    in_word[1:-1] |= (
        in_word[:-2]
        & in_word[2:]
        & np.isin(code_points[1:-1], list(_MASK_CHARS.encode()), kind="sort")
    )
    return find_runs(in_word)


def _word_prefix(word: str, term: str) -> str:
    return word[: len(term.removesuffix(STEM_MARK))]


def _max_passage_score(matches: list[tuple[int, float]], baseline_rate: float) -> float:
    """Return the toxicity probability of the passage, of any length, with the most evidence above the baseline.

    ``matches`` holds ``(word index, weight)`` pairs. Every match multiplies the odds, including repeats,
    so enough matches outweigh the length penalty for a text of any length.
    """
    max_evidence = evidence = previous_end = 0.0
    for word_idx, weight in matches:
        evidence = max(evidence - baseline_rate * (word_idx - previous_end), 0.0) + (
            -math.log1p(-weight) if weight < 1 else math.inf
        )
        max_evidence = max(max_evidence, evidence)
        previous_end = word_idx + 1
    return 1.0 - math.exp(-max_evidence)


def _apply_length_penalty(
    score: _Numbers, n_words: _Numbers, penalty: float
) -> _Numbers:
    return score / (1 + (1 - score) * penalty * n_words)


def score_text(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of ``score``, ``n_words`` and ``matches``. Each match's ``start`` is a code point offset."""
    terms = list(model.terms)
    lexicon = FuzzyLexicon(terms)
    allowlist_counts = Counter(model.ordinary.values())
    allowlist_prefixes = {
        (term, _word_prefix(word, term)) for word, term in model.ordinary.items()
    }

    def get_misspelling_weight(word: str, term: str) -> float:
        kind = (
            _MASKED
            if not word.isalpha()
            else (
                _FAMILIAR
                if (term, _word_prefix(word, term)) in allowlist_prefixes
                else _NOVEL
            )
        )
        return model.misspelled.get((term, kind), 1 / (1 + allowlist_counts[term]))

    def score_batch(texts: pa.Array) -> pa.Array:
        lowercased = append_newline(pc.utf8_lower(texts))
        chunk = flatten_bytes(lowercased)[0].tobytes().decode()
        bounds = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        starts, ends = _word_spans(code_points)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        weights: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for word_idx, edits, term_idx in lexicon.find(code_points, starts, ends):
            word = chunk[starts[word_idx] : ends[word_idx]]
            term = terms[term_idx]
            if word in model.ordinary:
                continue
            text_idx = bounds.searchsorted(starts[word_idx], "right") - 1
            left = max(
                ends[word_idx - CONTEXT_WORDS - 1] if word_idx > CONTEXT_WORDS else 0,
                bounds[text_idx],
            )
            right = (
                starts[word_idx + CONTEXT_WORDS + 1]
                if word_idx + CONTEXT_WORDS + 1 < len(starts)
                else len(chunk)
            )
            context_factor = context_weight(
                chunk[left : starts[word_idx]],
                chunk[ends[word_idx] : min(right, bounds[text_idx + 1])],
            )
            spelling_factor = (
                _PER_EDIT**edits * get_misspelling_weight(word, term) if edits else 1.0
            )
            weight = model.terms[term] * spelling_factor * context_factor
            start = int(starts[word_idx] - bounds[text_idx])
            matches[text_idx].append(
                {
                    "word": word,
                    "term": term,
                    "edits": edits,
                    "start": start,
                    "weight": weight,
                }
            )
            weights[text_idx].append((word_idx, weight))
        n_words = np.diff(starts.searchsorted(bounds))
        scores = _apply_length_penalty(
            np.array(
                [
                    _max_passage_score(text_weights, model.chance)
                    for text_weights in weights
                ]
            ),
            n_words,
            model.dilution,
        )
        return to_struct_array(score=scores, n_words=n_words, matches=matches)

    return make_text_udf(
        score_batch, f"score double, n_words long, matches array<{_MATCH_SCHEMA}>"
    )(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_words`` and ``matches`` for each row of ``docs``.

    The score uses the full text and no other column. Null or empty texts score 0. Rows are scored
    independently, so null ids and duplicate rows are preserved. Empty input produces empty output.
    """
    scored = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "found", score_text("text", model)
    )
    return scored.select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(score_text("text", model)["score"] < threshold)


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            list(set(_WORD_PATTERN.findall(text)))
            for text in pc.utf8_lower(texts).to_pylist()
        ]
    )


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per ``term``: the word itself and its prefixes, marked as stems."""
    lengths = F.filter(
        F.sequence(*map(F.lit, _STEM_LENGTHS)), lambda length: length < F.length("word")
    )
    stems = F.transform(
        lengths, lambda length: F.concat(F.left("word", length), F.lit(STEM_MARK))
    )
    return words.withColumn("term", F.explode(F.array_append(stems, F.col("word"))))


def _find_candidate_terms(
    words: DataFrame, toxic_occurrences: DataFrame, toxic_share: float
) -> DataFrame:
    """Return terms that are overrepresented in toxic texts, relative to those texts' share of all words.

    A stem's precision excludes its most frequent toxic word, so that a single insult does not flag
    every word with the same prefix.
    """
    word_counts = words.groupBy("word").agg(
        F.count_if("toxic").alias("abusive"), F.count("*").alias("uses")
    )
    excluded_count = F.when(
        F.col("term").endswith(STEM_MARK), F.max("abusive")
    ).otherwise(0)
    term_counts = (
        _explode_terms(word_counts)
        .groupBy("term")
        .agg(
            (F.sum("abusive") - excluded_count).alias("abusive"),
            (F.sum("uses") - F.sum("abusive")).alias("clean"),
        )
    )
    abusive = F.col("abusive")
    clean = F.col("clean")
    n_toxic_texts = F.col("count")
    share = n_toxic_texts / (n_toxic_texts + clean)
    evidence = n_toxic_texts * F.log(share / toxic_share) + F.zeroifnull(
        clean * F.log((1 - share) / (1 - toxic_share))
    )
    return (
        term_counts.filter(F.try_divide(abusive, abusive + clean) >= _MIN_PRECISION)
        .join(toxic_occurrences.groupBy("term").count(), "term")
        .filter((share > toxic_share) & (evidence >= _SOME_EVIDENCE))
        .select(
            "term",
            evidence.alias("evidence"),
            (abusive / (abusive + clean + 1)).alias("reliability"),
        )
    )


def _select_predictive_terms(occurrences: DataFrame) -> DataFrame:
    """Select the candidate terms that best predict toxicity, dropping those that only co-occur with it.

    A term qualifies if it ranks first in at least two texts, or if it is a whole word with strong evidence
    among the top terms of one. This excludes incidental words from toxic texts with many near-duplicates.
    """
    is_stem = F.col("term").endswith(STEM_MARK)
    order_by = F.desc("evidence"), F.length("term").desc(), "term"
    is_strongest = (
        F.row_number().over(Window.partitionBy("example").orderBy(*order_by)) == 1
    )
    is_top_ranked = (
        F.row_number().over(Window.partitionBy("example").orderBy(is_stem, *order_by))
        <= _TERMS_PER_TEXT
    )
    is_high_confidence = (
        is_top_ranked & ~is_stem & (F.col("evidence") >= _FIRM_EVIDENCE)
    )
    return (
        occurrences.withColumns({"strongest": is_strongest, "firm": is_high_confidence})
        .groupBy("term", "reliability", "evidence")
        .agg(((F.count_if("strongest") >= 2) | F.bool_or("firm")).alias("chosen"))
        .filter("chosen")
    )


def _learn_terms(
    examples: DataFrame, max_terms: int, scratch: ScratchSpace
) -> dict[str, float]:
    distinct_words = make_text_udf(_distinct_words, "array<string>")("text").alias(
        "words"
    )
    tokenized = scratch.write(
        examples.select(F.xxhash64("text").alias("example"), "toxic", distinct_words),
        "words",
    )
    word_totals = dict(tokenized.groupBy("toxic").agg(F.sum(F.size("words"))).collect())
    if not word_totals.get(True) or not word_totals.get(False):
        return {}
    words = tokenized.select("example", "toxic", F.explode("words").alias("word"))
    toxic_occurrences = scratch.write(
        _explode_terms(words.filter("toxic")).select("example", "term").distinct(),
        "terms",
    )
    candidates = _find_candidate_terms(
        words, toxic_occurrences, word_totals[True] / sum(word_totals.values())
    )
    selected_terms = _select_predictive_terms(
        toxic_occurrences.join(scratch.write(candidates, "candidates"), "term")
    )
    return dict(
        selected_terms.orderBy(F.desc("evidence"), "term")
        .select("term", "reliability")
        .take(max_terms)
    )


def _count_word_matches(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Count the ``abusive`` and ``clean`` examples containing each matched ``word``, with its ``term`` and ``edits``."""
    matches = score_text("text", model)["matches"]
    distinct_matches = F.array_distinct(
        F.transform("matches", lambda match: match.dropFields("start", "weight"))
    )
    occurrences = examples.select("toxic", matches.alias("matches")).select(
        "toxic", F.inline(distinct_matches)
    )
    counts = F.count_if("toxic").alias("abusive"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    return occurrences.groupBy("word", "term", "edits").agg(*counts)


def _learn_allowlist(
    match_counts: DataFrame, max_allowlist_size: int
) -> dict[str, str]:
    false_positives = match_counts.filter("edits > 0 AND clean > 0").orderBy(
        F.desc("clean"), "word"
    )
    return dict(false_positives.select("word", "term").take(max_allowlist_size))


def _learn_misspelling_weights(match_counts: DataFrame) -> dict[tuple[str, str], float]:
    """Estimate the probability that an unseen fuzzy match is toxic, for each term and kind.

    The rate of unseen benign matches is estimated from those in exactly one clean example (Good-Turing).
    """
    word = F.col("word")
    term = F.col("term")
    clean = F.col("clean")
    is_fuzzy = F.col("edits") > 0
    prefix = F.left(word, F.length(term) - term.endswith(STEM_MARK).cast("int"))
    prefix_clean_count = F.sum(F.when(is_fuzzy, clean)).over(
        Window.partitionBy(term, prefix)
    )
    kind = (
        F.when(word.rlike(r"\P{L}"), _MASKED)
        .when(prefix_clean_count > clean, _FAMILIAR)
        .otherwise(_NOVEL)
    )

    def estimate_weight(kind_name: str) -> Column:
        matches_kind = is_fuzzy & (F.col("kind") == kind_name)
        occurrence_weight = (
            F.when(~is_fuzzy, _MISSPELLINGS_PER_USE / len(_KINDS))
            .when(matches_kind & (clean == 0), 1)
            .otherwise(0)
        )
        smoothed_count = 1 + F.round(F.sum(occurrence_weight * F.col("abusive")), 6)
        return (
            smoothed_count / (smoothed_count + F.count_if(matches_kind & (clean == 1)))
        ).alias(kind_name)

    weights = (
        match_counts.withColumn("kind", kind)
        .groupBy("term")
        .agg(*map(estimate_weight, _KINDS))
    )
    return {
        (row.term, kind_name): row[kind_name]
        for row in weights.collect()
        for kind_name in _KINDS
    }


def _learn_baseline_rate(examples: DataFrame, model: ToxicityModel) -> float:
    """Return the evidence per word at which clean and toxic are equally likely (the logarithmic mean of their rates)."""
    scored = examples.select("toxic", score_text("text", model).alias("found"))
    evidence = F.aggregate(
        "found.matches.weight", F.lit(0.0), lambda acc, weight: acc - F.log1p(-weight)
    )
    # Sum as decimals so the result does not depend on row order.
    rate = F.try_divide(
        F.sum(evidence.cast("decimal(20, 6)")).cast("double"), F.sum("found.n_words")
    )
    rates = dict(scored.groupBy("toxic").agg(F.zeroifnull(rate)).collect())
    clean_rate = rates.get(False, 0.0)
    toxic_rate = rates.get(True, 0.0)
    return (
        (toxic_rate - clean_rate) / math.log(toxic_rate / clean_rate)
        if 0 < clean_rate < toxic_rate
        else clean_rate
    )


def _learn_length_penalty(examples: DataFrame, model: ToxicityModel) -> float:
    """Return the length penalty with the fewest misclassifications, preferring the smallest on ties."""
    scored = examples.select("toxic", score_text("text", model).alias("found"))
    predictions = (
        _apply_length_penalty(F.col("found.score"), F.col("found.n_words"), penalty)
        >= THRESHOLD
        for penalty in _LENGTH_PENALTIES
    )
    errors = scored.agg(
        *(F.count_if(prediction != F.col("toxic")) for prediction in predictions)
    ).first()
    return min(zip(errors, _LENGTH_PENALTIES))[1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    max_allowlist_size: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model to ``docs`` using ``labels`` ``(doc_id, toxic)``, where ``toxic`` is 1 or 0.

    At most ``max_examples`` labelled ids are used, sampled by a hash of the id. The model holds at most
    ``max_terms`` terms and ``max_allowlist_size`` allowlisted words, keeping those with the most evidence.

    Label rows with a null id or label are ignored. An id or text with conflicting labels counts as toxic,
    and texts are deduplicated. The lexicon is empty unless both classes have examples.
    """
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.write(
            valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
            "sample",
        )
        labelled = docs.select("doc_id", text_or_empty()).join(
            F.broadcast(sample), "doc_id"
        )
        examples = repartition_small_input(
            scratch.write(
                labelled.groupBy("text").agg(F.bool_or("toxic").alias("toxic")),
                "examples",
            )
        )
        model = ToxicityModel(_learn_terms(examples, max_terms, scratch))
        match_counts = scratch.write(_count_word_matches(examples, model), "matched")
        model = replace(
            model,
            ordinary=_learn_allowlist(match_counts, max_allowlist_size),
            misspelled=_learn_misspelling_weights(match_counts),
        )
        model = replace(model, chance=_learn_baseline_rate(examples, model))
        return replace(model, dilution=_learn_length_penalty(examples, model))
