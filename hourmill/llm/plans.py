"""Plans that run each corpus operator with production settings on an input folder's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.corpus import read_documents, read_labels
from hourmill.llm.exact_dedup import exact_duplicate_groups
from hourmill.llm.license_templates import MENTION
from hourmill.llm.licenses import find_licenses
from hourmill.llm.mixing import Mix, mix_sources
from hourmill.llm.packing import split_documents, pack_pieces
from hourmill.llm.pii import PII_KINDS, find_personal_data
from hourmill.llm.quality import evaluate_quality
from hourmill.llm.shards import read_shards, write_shards
from hourmill.llm.simhash import near_duplicate_groups
from hourmill.llm.substrings import remove_repeated_passages
from hourmill.llm.tokens import DocumentEncoder, default_tokenizer_path
from hourmill.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from hourmill.sources.folders import reserve_work_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
NUM_FOLDS = 5
PACKING_END_ID = 0
END_OF_TEXT_ID = 50256
ORDER_KEY = "epoch-0"


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def build_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the word count of ``docs``, cycling source weights 3, 1, 2, with at most two epochs."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SCALE, MAX_EPOCHS)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity lexicon on the labels in ``data_dir``, holding out one fold for evaluation."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~_is_held_out()),
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = split_documents(
        docs,
        DocumentEncoder(docs.sparkSession, default_tokenizer_path(), PACKING_END_ID),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    usage = build_standard_mix(read_documents(spark, data_dir)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, prediction and matched terms."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _listed(F.col("matches.term")).alias("terms"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of validated PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated = F.filter("spans", lambda span: span["validated"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_validated, PII_KINDS),
        F.sha2(format_spans(validated), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards to the shared folder, read them back and return a checksum per slot."""
    output_dir = reserve_work_folder(spark, "training-shards")
    encoder = DocumentEncoder(spark, default_tokenizer_path(), END_OF_TEXT_ID)
    write_shards(read_documents(spark, data_dir), output_dir, encoder, ORDER_KEY)
    return (
        read_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout for all documents."""
    return build_packing_layout(read_documents(spark, data_dir))


def _listed(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first and last license mention offsets, matched template labels and top confidence."""
    mentions = F.filter("matches", lambda match: match["confidence"] == MENTION)
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _listed(mentions["label"]).alias("base_labels"),
        _listed(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of its deduplicated text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, ``kept`` flag and outlier signals for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        _listed(F.col("unusual")).alias("unusual"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the retained copy."""
    digest = F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    groups = exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


PLANS = (
    source_mix,
    toxicity_scores,
    personal_data,
    near_duplicates,
    training_shards,
    packed_pieces,
    license_scan,
    repeated_passages,
    quality_verdicts,
    exact_duplicates,
)
