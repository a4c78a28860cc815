"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated until the source's target is met, and split
into fixed-size blocks. Output slots are assigned to sources using the van der Corput sequence, so every
contiguous range of the mix reflects the target proportions. A source's n-th slot receives its
n-th block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.llm.corpus import (
    WORD_PATTERN,
    doc_key,
    repartition_small_input,
    text_or_empty,
)
from hourmill.llm.ranking import with_prefix_sums
from hourmill.operators.skew import join_lookup_with_counts, join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder

Weights = Sequence[float] | Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    ``documents`` has one row per input row: ``row_id``, ``doc_id``, ``doc_key``, ``source``,
    ``size``, ``source_size`` and ``target``. ``spans`` defines the mix when ordered by ``slot``
    and ``offset``: each row selects ``length`` words of a document from word ``start`` in a given ``epoch``.
    ``seed`` is the random seed used to shuffle each source.
    """

    documents: DataFrame
    spans: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words sampled, including repeats) and ``first_slot`` (null if unused)."""
        usage_by_row = self.spans.groupBy("row_id").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(usage_by_row, "row_id", "left")
            .fillna({"taken": 0})
            .drop("row_id")
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each of the mix's input rows as many times as it was sampled, dropping rows with no words.

        A source's target can truncate one copy of a document, which is rounded to a full copy or none. In a
        source's shuffled order the copy count decreases at most once, by one. Each row therefore only needs
        to be compared with its source's cutoff, which avoids shuffling the text.
        """
        sample_count = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("uses")
        counts_by_doc = (
            self.usage()
            .filter("size > 0")
            .groupBy(_source_key(), "doc_key")
            .agg(sample_count)
        )
        cutoff = F.max(
            F.struct("uses", _random_sort_key(F.col("doc_key"), self.seed))
        ).alias("turn")
        cutoffs = checkpoint_to_shared_folder(
            counts_by_doc.groupBy("origin").agg(cutoff), "turning-points"
        )
        docs_with_words = docs.filter(F.col("text").rlike(WORD_PATTERN))
        keyed_docs = docs_with_words.select(
            _source_key(),
            _random_sort_key(doc_key(), self.seed),
            F.struct("*").alias("row"),
        )
        num_copies = F.col("turn.uses") - (
            F.col("position") > F.col("turn.position")
        ).cast("int")
        repeated = join_lookup(keyed_docs, cutoffs, "origin").select(
            "row", F.explode(F.array_repeat(F.lit(0), num_copies))
        )
        return repeated.select("row.*")


def _source_key() -> Column:
    """Build a non-null join key for ``source`` that sorts null sources last."""
    return F.struct(F.col("source").isNull().alias("unnamed"), "source").alias("origin")


def _random_sort_key(key: Column, seed: int) -> Column:
    """Build a deterministic pseudorandom sort key for the documents within a source."""
    return F.struct(F.xxhash64(key, F.lit(seed)).alias("draw"), key.alias("key")).alias(
        "position"
    )


def van_der_corput(index: Column, num_bits: int) -> Column:
    """Return the ``index``-th van der Corput point in units of ``2 ** -num_bits``, i.e. the bit-reversed index."""
    reversed_bits = (
        F.shiftleft(F.shiftright(index, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(reversed_bits, F.lit(0).cast("long"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in weights])
    ranked = with_prefix_sums(sources, ["origin"], weight=F.lit(1))
    return ranked.withColumn(
        "weight", F.get(weight_cycle, (F.col("weight") % len(weights)).cast("int"))
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add word targets by water-filling: cap saturated sources and split the remaining budget by weight."""
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * float(max_epochs)
    cumulative_caps = with_prefix_sums(
        sources.filter("weight > 0"),
        [cap / F.col("weight"), "origin"],
        capped=cap,
        capped_weight=F.col("weight"),
    )
    # Capping the next source raises the budget per unit of weight if and only if its share exceeds its cap.
    budget_per_weight = F.try_divide(
        scale * (total_size or 0) - F.col("capped"),
        (total_weight or 0) - F.col("capped_weight"),
    )
    water_level = cumulative_caps.agg(F.max(budget_per_weight)).first()[0] or 0.0
    return sources.withColumn("target", F.least(cap, F.col("weight") * water_level))


def _build_source_table(
    doc_sizes: DataFrame,
    weights: Weights,
    scale: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target and its global word and block offsets."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weighted = checkpoint_to_shared_folder(
        _with_weights(checkpoint_to_shared_folder(sources, "sources"), weights),
        "weights",
    )
    with_quotas = _with_targets(weighted, scale, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    num_blocks = F.ceil(F.col("quota") / block_words)
    with_offsets = with_prefix_sums(
        with_quotas, ["origin"], first_word=F.col("source_size"), first_block=num_blocks
    )
    return checkpoint_to_shared_folder(with_offsets, "targets")


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return the document spans in each ``block``. Blocks are numbered globally across sources."""
    doc_epochs = documents.filter("size > 0 AND place < quota").selectExpr(
        "*", "explode(sequence(0, (quota - 1 - place) DIV source_size)) AS epoch"
    )
    doc_start = F.col("place") + F.col("epoch") * F.col("source_size")
    doc_ranges = doc_epochs.withColumns(
        {"begin": doc_start, "stop": F.least(doc_start + F.col("size"), "quota")}
    )
    spans = doc_ranges.selectExpr(
        "*",
        f"explode(sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})) AS n",
    )
    span_start = F.greatest("begin", F.col("n") * block_words)
    return spans.select(
        (F.col("first_block") + F.col("n")).alias("block"),
        "first_block",
        (span_start % block_words).alias("offset"),
        "row_id",
        "doc_id",
        "origin.source",
        "epoch",
        (span_start - F.col("begin")).alias("start"),
        (F.least("stop", (F.col("n") + 1) * block_words) - span_start).alias("length"),
    )


def _schedule_blocks(spans: DataFrame) -> DataFrame:
    """Assign each ``block`` to an output ``slot``.

    The unit interval is divided into cells, which are assigned to sources by cumulative block count.
    The first ``2 ** num_bits`` points hit each cell once, so a source gets exactly as many slots as it has
    blocks. Slots whose point falls beyond the last source stay unused.
    """
    cells = spans.filter("offset = 0").select(
        F.col("block").alias("point"), "first_block"
    )
    num_bits = max(cells.count() - 1, 0).bit_length()
    points = (
        spans.sparkSession.range(2**num_bits)
        .select("id", van_der_corput(F.col("id"), num_bits))
        .toDF("slot", "point")
    )
    ranked = with_prefix_sums(
        points.join(cells, "point"), ["first_block", "slot"], block=F.lit(1)
    )
    return ranked.select("block", "slot")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``scale`` times the word count of ``docs``, sampling each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over
    the sources in code point order. A source's shortfall is redistributed to the others by weight, and
    each target is met to the nearest word. The plan is deterministic for the same rows and ``seed``.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0 and is never
    sampled; long text spans multiple blocks. Every row counts as a document, even with a null or
    duplicate ``doc_id``. Empty input returns an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or scale < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "weights and scale must not be negative, and max_epochs and block_words at least 1"
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    word_counts = repartition_small_input(
        docs.select("doc_id", "text", "source")
    ).select("doc_id", doc_key(), _source_key(), word_count)
    doc_sizes = checkpoint_to_shared_folder(
        word_counts.withColumn("row_id", F.monotonically_increasing_id()), "sizes"
    )
    sources = _build_source_table(doc_sizes, weights, scale, max_epochs, block_words)

    sort_keys = ["origin", _random_sort_key(F.col("doc_key"), seed), "row_id"]
    with_offsets = join_lookup_with_counts(
        with_prefix_sums(doc_sizes, sort_keys, place=F.col("size")),
        sources,
        "origin",
        "documents",
    )
    documents = checkpoint_to_shared_folder(
        with_offsets.withColumn("place", F.col("place") - F.col("first_word")),
        "lined-up",
    )
    spans = _split_into_blocks(documents, block_words)
    return Mix(
        documents.select(
            "row_id",
            "doc_id",
            "doc_key",
            "origin.source",
            "size",
            "source_size",
            "target",
        ),
        _schedule_blocks(spans).join(spans, "block").drop("block", "first_block"),
        seed,
    )
