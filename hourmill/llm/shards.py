"""Write a corpus as binary token shards in training order, and resume reading from any slot.

Documents are concatenated in id order and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot (its position in training order), and each range of slots is written as
one file of raw little-endian token ids. The slot number determines the file and byte offset, so it is
all a trainer needs to resume.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import re
import secrets
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.llm.chunks import to_binary_array, flatten_bytes
from hourmill.llm.corpus import to_keyed_texts, low_disk_mode
from hourmill.llm.feistel import permute
from hourmill.llm.ranking import compute_partition_offsets
from hourmill.llm.tokens import DocumentEncoder
from hourmill.operators.skew import join_lookup
from hourmill.sources.folders import to_absolute_path, exists
from hourmill.sources.scratch import ScratchSpace

MANIFEST = "manifest.json"
DOCUMENT_INDEX = "documents.parquet"

_SEQUENCES_PER_READ = 1024
_MAX_SHARDS_PER_WAVE = 50_000


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """Metadata for a folder of shards. The last sequence of the corpus is padded with ``end_id``."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one stored sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        folder
        if folder.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", folder), "/:@")
    )


def read_layout(folder: str) -> ShardLayout:
    """Read the layout from the manifest. The manifest is written last, so it also marks the folder as complete."""
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_slots(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield consecutive blocks of sequences from slot ``start`` up to ``stop`` or the end. Does not require Spark."""
    layout = read_layout(folder)
    fs, path = _resolve_filesystem(folder)
    stop = layout.sequences if stop is None else min(stop, layout.sequences)
    while start < stop:
        shard, slot_offset = divmod(start, layout.shard_sequences)
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride)
            while count := min(
                _SEQUENCES_PER_READ, min(stop, layout.slots(shard).stop) - start
            ):
                ids = np.frombuffer(file.read(count * layout.stride), layout.dtype)
                yield ids.reshape(count, layout.sequence_length)
                start += count


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``slot`` with its ``shard``, corpus-order ``sequence``, unpadded ``length`` and stored ``ids``."""
    folder = to_absolute_path(spark, folder)
    layout = read_layout(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            next_slot = layout.slots(shard).start
            for block in read_slots(folder, next_slot, layout.slots(shard).stop):
                slots = np.arange(next_slot, next_slot := next_slot + len(block))
                sequences = permute(slots, layout.sequences, layout.key, inverse=True)
                lengths = np.minimum(
                    layout.tokens - sequences * layout.sequence_length,
                    layout.sequence_length,
                )
                ids = to_binary_array(
                    block.ravel(), np.arange(len(block) + 1) * layout.sequence_length
                ).cast(pa.binary())
                columns = [slots, np.full_like(slots, shard), sequences, lengths, ids]
                yield pa.record_batch(
                    columns, ["slot", "shard", "sequence", "length", "ids"]
                )

    shards_df = spark.range(
        layout.shards, numPartitions=min(max(layout.shards, 1), _MAX_SHARDS_PER_WAVE)
    )
    return shards_df.mapInArrow(
        read_partition, "slot long, shard long, sequence long, length long, ids binary"
    )


def _build_token_stream(
    docs: DataFrame, encoder: DocumentEncoder, dtype: str, scratch: ScratchSpace
) -> DataFrame:
    """Tokenize each document and return its token ``ids``, ``length`` and global ``start`` offset."""
    token_count = 0

    def assign_offsets(
        chunk: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray
    ) -> dict[str, object]:
        nonlocal token_count
        local_offsets, token_count = token_count + bounds[:-1], token_count + len(ids)
        return {
            "doc_id": chunk["doc_id"],
            "part": np.full(len(chunk), TaskContext.get().partitionId()),
            "place": local_offsets,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids.astype(dtype), bounds),
        }

    sorted_df = (
        to_keyed_texts(docs)
        .repartitionByRange("doc_id", "doc_key")
        .sortWithinPartitions("doc_id", "doc_key")
    )
    encoded_df = encoder.map_encoded(
        sorted_df,
        assign_offsets,
        "doc_id long, part int, place long, length long, ids binary",
    )
    tokens_df = scratch.write(encoded_df, "tokens")
    with_offsets_df = join_lookup(
        tokens_df,
        compute_partition_offsets(tokens_df, "part", {"start": F.col("length")}),
        "part",
    )
    return with_offsets_df.select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "length", "ids"
    )


def _split_into_fragments(tokens_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries, returning each fragment's ``slot``, in-slot ``offset`` and ``ids``."""

    @F.arrow_udf("long")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.sequences, layout.key))

    seq_len = layout.sequence_length
    byte_width = np.dtype(layout.dtype).itemsize
    exploded_df = tokens_df.selectExpr(
        "*",
        f"explode(sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len})) AS n",
    )
    fragment_start = F.greatest("start", F.col("n") * seq_len)
    doc_offset = (fragment_start - F.col("start")).cast("int")
    max_tokens = (seq_len - fragment_start % seq_len).cast("int")
    ids = F.substring("ids", doc_offset * byte_width + 1, max_tokens * byte_width)
    fragments_df = exploded_df.select(
        "n", (fragment_start % seq_len).alias("offset"), ids.alias("ids")
    )
    return fragments_df.select(
        assign_slots.asNondeterministic()("n").alias("slot"), "offset", "ids"
    )


def _write_wave(
    fragments_df: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Write ``shards``, one per task. Temporary files are renamed only once complete, so task retries are safe."""
    last_slot = permute(
        np.array([layout.sequences - 1]), layout.sequences, layout.key
    ).item()
    padding = np.full(
        -layout.tokens % layout.sequence_length, layout.end_id, layout.dtype
    ).tobytes()
    padding_df = fragments_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(last_slot), F.lit(layout.sequence_length), F.lit(padding)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for shard, shard_batches in itertools.groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            temp_path = f"{path}/.{shard_name(shard)}.{secrets.token_hex(8)}"
            with fs.open_output_stream(temp_path) as file:
                bytes_written = sum(
                    file.write(flatten_bytes(shard_batch["ids"])[0])
                    for shard_batch in shard_batches
                )
            if bytes_written != len(layout.slots(shard)) * layout.stride:
                raise OSError(f"shard {shard} came out with {bytes_written} bytes")
            fs.move(temp_path, f"{path}/{shard_name(shard)}")
            yield pa.record_batch({"shard": [shard]})

    (
        fragments_df.union(padding_df)
        .withColumn("shard", F.expr(f"slot DIV {layout.shard_sequences}"))
        .filter(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), (F.col("shard") - shards[0]).cast("int"))
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write_partition, "shard long")
        .collect()
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    permutation_key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 4,
) -> ShardLayout:
    """Write ``docs`` as token shards to a new ``folder``, in the training order set by ``permutation_key``.

    The output bytes depend only on the input rows and arguments. The folder also contains the manifest and
    an index of each document's ``start`` and ``length`` in corpus order. Shards are written in ``waves``
    batches to limit how much data is shuffled at once. Executors must be able to access ``folder`` via Arrow.

    A null or empty text is encoded as just the end token, and long texts span multiple sequences. Null ids
    sort first, and duplicate rows are preserved. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "sequence_length, shard_sequences and waves must be at least 1"
        )
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    folder = to_absolute_path(spark, folder)
    dtype = "<u2" if encoder.largest_id < 2**16 else "<u4"
    with low_disk_mode(spark), ScratchSpace(spark) as scratch:
        tokens_df = _build_token_stream(docs, encoder, dtype, scratch)
        tokens_df.drop("ids").write.parquet(f"{folder}/{DOCUMENT_INDEX}")
        total_tokens = tokens_df.agg(F.sum("length")).first()[0] or 0
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            shard_sequences,
            dtype,
            encoder.end_id,
            permutation_key,
        )
        shards_per_wave = min(max(-(-layout.shards // waves), 1), _MAX_SHARDS_PER_WAVE)
        for first_shard in range(0, layout.shards, shards_per_wave):
            _write_wave(
                _split_into_fragments(tokens_df, layout),
                folder,
                layout,
                range(layout.shards)[first_shard : first_shard + shards_per_wave],
            )
    fs, path = _resolve_filesystem(folder)
    with fs.open_output_stream(f"{path}/{MANIFEST}") as manifest:
        manifest.write(json.dumps(dataclasses.asdict(layout), indent=2).encode())
    return layout
