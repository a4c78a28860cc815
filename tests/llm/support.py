"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.corpus import DOCUMENTS_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row row_id size score kept count found spans fingerprint digest origin length ids stratum uses col"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é ß İ 😀",
    "Tab\tand\r\nbreak\x00nul \x1c",
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from random pseudo-words of two to four syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join(syllables[(n * 7919 // 70**k) % 70] for k in range(2 + n % 3))
        for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def enumerate_texts(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, very long texts, a duplicate row and a non-unique ID."""
    duplicate_row = (-3, generate_text(901, 60))
    null_id_rows = [
        (None, generate_text(902, 50)),
        (None, generate_text(903, 50)),
        (None, None),
    ]
    same_id_rows = [(-4, generate_text(904, 45)), (-4, generate_text(905, 45))]
    return [
        *enumerate_texts([*EDGE_CASE_TEXTS, generate_text(900, 30_000)], 2**40),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        *same_id_rows,
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add all conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", "lang", "source"), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(
        table.append_column("n_chars", pa.nulls(len(rows), pa.int64())),
        DOCUMENTS_SCHEMA,
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).repartition(num_partitions)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
