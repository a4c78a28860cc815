"""PII detection by bootstrapping context patterns from format-validated seeds.

An *instance* is an identifier-like string, and a *pattern* is a short window of tokens around it.
Each pattern is scored by the share of its instances known to be PII, and trusted patterns then
label their unlabeled instances. Spark iterates these two steps over the corpus-wide instance-pattern graph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.chunks import make_text_udf
from hourmill.llm.corpus import repartition_small_input
from hourmill.operators.skew import join_lookup_with_counts, join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.scratch import ScratchSpace

PII_KINDS = ("email", "ip", "card", "phone")

# Seed formats, written to match in linear time on any input.
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IDENTIFIER_PATTERN = re.compile(
    r"(?<![\w.@+/-])[A-Za-z_.+/-]*+[0-9@][\w.@+/-]*+(?:(?<=[0-9]) [0-9][\w.@+/-]*+)*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]+")
_CONTEXT_CHARACTERS = 80
# Context window sizes, as (left, right) token counts around a mention.
_PATTERN_WIDTHS = ((1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (1, 1))

_MENTIONS_SCHEMA = "array<struct<start: long, end: long, kind: string, value: string, patterns: array<string>>>"


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_seed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for each format's leftmost non-overlapping matches that pass validation."""
    last_end = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, match.start()) + 1)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            last_end = match.end()
            yield start, last_end, "email"
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield *match.span(), "ip"
    for match in _CARD_PATTERN.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield *match.span(), "card"
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield *match.span(), "phone"


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns that contain a word, with the span replaced by ``_`` and numbers by ``0``."""
    contexts = (
        text[max(start - _CONTEXT_CHARACTERS, 0) : start],
        text[end : end + _CONTEXT_CHARACTERS],
    )
    before, after = (
        [
            "0" if token.isdigit() else token
            for token in _CONTEXT_TOKEN_PATTERN.findall(context.lower())
        ]
        for context in contexts
    )
    valid_widths = (
        (left, right)
        for left, right in _PATTERN_WIDTHS
        if left <= len(before) and right <= len(after)
    )
    windows = (
        [*before[len(before) - left :], "_", *after[:right]]
        for left, right in valid_widths
    )
    return [" ".join(tokens) for tokens in windows if any(map(str.isalpha, tokens))]


def _extract_mentions(text: str) -> list[dict]:
    """Extract seed mentions, plus identifier-like candidates (with a null kind) that overlap no seed."""
    spans: list[tuple[int, int, str | None]] = list(find_seed_spans(text))
    seed_mask = np.zeros(len(text), bool)
    for start, end, _ in spans:
        seed_mask[start:end] = True
    for match in _IDENTIFIER_PATTERN.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".@+/-"))
        if end - start >= _MIN_IDENTIFIER_LENGTH and not seed_mask[start:end].any():
            spans.append((start, end, None))
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "value": text[start:end],
            "patterns": _extract_context_patterns(text, start, end),
        }
        for start, end, kind in spans
    ]


def _extract_mentions_batch(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return pa.array(
        [
            _extract_mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
    )


def _hash_value(value: Column) -> Column:
    """Hash a value to a 128-bit key so that intermediate tables do not store it in plaintext."""
    return F.unhex(F.left(F.sha2(value, 256), F.lit(32))).alias("instance")


def _pseudonymize_mention(mention: Column) -> Column:
    shape = F.regexp_replace(
        F.regexp_replace(mention["value"], r"\p{L}+", "a"), "[0-9]+", "0"
    )
    return (
        mention.withField("instance", _hash_value(mention["value"]))
        .withField("shape", shape)
        .dropFields("value")
    )


def _select_trusted_patterns(
    edges: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return patterns that meet both thresholds and still have unlabeled instances, with their most common kind."""
    by_kind = edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("mass"), F.count("*").alias("instances")
    )
    # One non-PII pseudocount avoids overconfidence in rare patterns; rounding removes noise from summation order.
    confidence = F.round(F.sum("mass") / (F.sum("instances") + 1), 6)
    scored = by_kind.groupBy("pattern").agg(
        confidence.alias("trust"),
        F.max(F.struct(F.round("mass", 6), "kind"))["kind"].alias("pattern_kind"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("instances"))).alias("support"),
        F.sum(F.when(F.col("kind").isNull(), F.col("instances"))).alias("unknown"),
    )
    return scored.filter(
        (F.col("trust") >= min_confidence)
        & (F.col("support") >= min_support)
        & (F.col("unknown") > 0)
    )


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Propagate labels from the seeds and return the ``kind`` and ``confidence`` of every labeled instance."""
    with ScratchSpace(mentions.sparkSession) as scratch:
        graph = mentions.select(
            "instance", "shape", F.explode("patterns").alias("pattern")
        )
        graph = scratch.write(graph.distinct(), "graph")
        validated = mentions.filter("kind IS NOT NULL")
        most_common_kind = F.mode("kind", deterministic=True).alias("shape_kind")
        shape_kinds = scratch.write(
            validated.groupBy("shape").agg(most_common_kind), "shapes"
        )
        seed_labels = validated.select("instance", "kind")
        if seeds is not None:
            seed_labels = seed_labels.union(
                seeds.select(_hash_value(F.col("value")), "kind").dropna()
            )
        labeled = seed_labels.groupBy("instance").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
        labeled = scratch.write(labeled, "seeds")
        # The loop terminates because every trusted pattern labels at least one unlabeled instance.
        while True:
            edges = join_lookup(graph, labeled, "instance", "left")
            trusted_patterns = scratch.write(
                _select_trusted_patterns(edges, min_confidence, min_support), "patterns"
            )
            if trusted_patterns.isEmpty():
                break
            candidates = join_lookup_with_counts(
                edges.filter("kind IS NULL"), trusted_patterns, "pattern", "unknown"
            )
            best_matches = candidates.groupBy("instance", "shape").agg(
                F.max(F.struct("trust", "pattern_kind")).alias("best")
            )
            with_shape_kind = join_lookup(best_matches, shape_kinds, "shape", "left")
            newly_labeled = with_shape_kind.select(
                "instance",
                F.coalesce("shape_kind", "best.pattern_kind").alias("kind"),
                "best.trust",
            )
            labeled = labeled.union(scratch.write(newly_labeled, "discovered"))
        return checkpoint_to_shared_folder(labeled, "personal-instances")


def _span_struct(mention: Column, kind: Column, confidence: Column) -> Column:
    """Build a span struct. The field order determines how spans are sorted."""
    rank = F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(PII_KINDS)), kind)),
        F.lit(len(PII_KINDS) + 1),
    )
    return F.struct(
        mention["start"].alias("start"),
        rank.alias("rank"),
        mention["end"].alias("end"),
        kind.alias("kind"),
        mention["kind"].isNotNull().alias("validated"),
        confidence.alias("confidence"),
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    min_support: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` ``(start, end, kind, validated, confidence)`` sorted by start.

    Offsets are in code points with exclusive ends. ``validated`` spans match one of the formats in
    ``PII_KINDS``. The others come from a pattern with at least ``min_support`` labeled instances and
    ``min_confidence``; they take the kind of seeds with the same shape, falling back to the pattern's kind.
    ``seeds`` ``(value, kind)`` adds known identifiers and may introduce new kinds. Bootstrapping runs until no
    trusted pattern has an unlabeled instance, with no iteration limit.

    Texts are scanned in full; null or empty text has no spans. Null IDs and duplicate rows are preserved,
    and duplicate texts do not affect pattern scores. Empty input returns an empty DataFrame.
    """
    scanned = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "found", make_text_udf(_extract_mentions_batch, _MENTIONS_SCHEMA)("text")
    )
    pseudonymized = scanned.select(
        "doc_id", F.transform("found", _pseudonymize_mention).alias("mentions")
    )
    doc_mentions = checkpoint_to_shared_folder(
        pseudonymized.withColumn("row_id", F.monotonically_increasing_id()), "mentions"
    )
    labeled = _bootstrap(
        doc_mentions.select(F.inline("mentions")), seeds, min_confidence, min_support
    )

    candidates = doc_mentions.select(
        "row_id", F.explode("mentions").alias("mention")
    ).filter("mention.kind IS NULL")
    confirmed = join_lookup(
        candidates.withColumn("instance", F.col("mention.instance")),
        labeled,
        "instance",
    )
    discovered_span = _span_struct(F.col("mention"), F.col("kind"), F.col("confidence"))
    discovered = confirmed.groupBy("row_id").agg(
        F.collect_list(discovered_span).alias("discovered")
    )
    validated = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    spans = F.concat(
        F.transform(
            validated,
            lambda mention: _span_struct(mention, mention["kind"], F.lit(1.0)),
        ),
        F.coalesce("discovered", F.array()),
    )
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("rank")
    )
    return doc_mentions.join(discovered, "row_id", "left").select(
        "doc_id", sorted_spans.alias("spans")
    )
