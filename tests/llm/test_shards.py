from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hourmill.llm.feistel import permute
from hourmill.llm.shards import (
    DOCUMENT_INDEX,
    read_layout,
    read_shards,
    read_slots,
    write_shards,
)
from hourmill.llm.tokens import DocumentEncoder, default_tokenizer_path
from tests.llm.support import (
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
)

EOT_TOKEN_ID = 50256
ROWS = (
    enumerate_texts(generate_text(n, n * 13 % 200) for n in range(60))
    + make_edge_case_rows()
)


def write(spark, output_dir, rows=ROWS, partitions=3, end_id=EOT_TOKEN_ID, waves=2):
    docs = documents(spark, rows, partitions)
    encoder = DocumentEncoder(spark, default_tokenizer_path(), end_id)
    return write_shards(
        docs,
        str(output_dir),
        encoder,
        "key",
        sequence_length=100,
        shard_sequences=250,
        waves=waves,
    )


def read_shard_bytes(shard_dir):
    return {path.name: path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "with space"
    write(spark, path)
    return path


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    correlations = np.corrcoef(
        [indices, permute(indices, 20_000, "a"), permute(indices, 20_000, "b")]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.03
    assert (
        permute(permute(indices, 10**13, "a"), 10**13, "a", inverse=True) == indices
    ).all()


def test_shards_preserve_all_document_tokens(spark, folder, plain_ids):
    layout = read_layout(str(folder))
    shuffled_sequences = np.frombuffer(
        b"".join(read_shard_bytes(folder).values()), "<u2"
    ).reshape(layout.sequences, 100)
    token_ids = (
        shuffled_sequences[
            permute(np.arange(layout.sequences), layout.sequences, "key")
        ]
        .ravel()
        .tolist()
    )
    index = spark.read.parquet(str(folder / DOCUMENT_INDEX)).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *token_ids[row.start : row.start + row.length]) for row in index
    )
    assert actual == Counter(
        (doc_id, *plain_ids(text), EOT_TOKEN_ID) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in index[3:]] == sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    assert layout.tokens == sum(row.length for row in index)
    assert set(token_ids[layout.tokens :]) == {EOT_TOKEN_ID}
    assert {
        len(content) for content in list(read_shard_bytes(folder).values())[:-1]
    } == {250 * 200}


@pytest.mark.parametrize("slot", [0, 249, 250, 777, 10**6])
def test_reading_resumes_at_any_slot(folder, slot):
    remaining_bytes = b"".join(
        block.tobytes() for block in read_slots(str(folder), slot)
    )
    assert remaining_bytes == b"".join(read_shard_bytes(folder).values())[slot * 200 :]


def test_shards_round_trip_through_spark(spark, folder):
    rows = read_shards(spark, str(folder)).orderBy("slot").collect()
    assert b"".join(row.ids for row in rows) == b"".join(
        read_shard_bytes(folder).values()
    )
    assert sorted(row.sequence for row in rows) == [row.slot for row in rows]
    assert sum(row.length for row in rows) == read_layout(str(folder)).tokens


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    spark, folder, tmp_path, large_table_plans
):
    write(spark, tmp_path / "again", ROWS[::-1], partitions=5, waves=1)
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(folder)


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write(spark, tmp_path / "wide", [(1, None)] * 100, end_id=70_000)
    assert [block.tolist() for block in read_slots(str(tmp_path / "wide"))] == [
        [[70_000] * 100]
    ]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert write(spark, tmp_path / "none", []).shards == 0
    assert read_shards(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(FileExistsError):
        write(spark, tmp_path / "none")
