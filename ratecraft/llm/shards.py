"""Write token ids as binary shards, pre-shuffled into training order.

Documents, each followed by an end-of-text id, are concatenated and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a *slot* in the training order without
a lookup table or a global sort. Each shard holds a range of slots at a fixed stride, so a trainer
reads files sequentially and can resume at any slot with one seek.

An export is a folder of ``shard-N.bin`` files, ``manifest.json`` with the ``ShardLayout``, and a
Parquet ``index`` that maps each slot to its documents. It is published atomically.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from ratecraft.llm.arrays import mix64
from ratecraft.llm.bpe import pack_ids
from ratecraft.llm.frames import freeing_shuffles, store
from ratecraft.sources.files import Folder
from ratecraft.sources.scratch import materialize_and_measure, release
from ratecraft.sources.stores import VersionedOutput

FEISTEL_ROUNDS = 8
# Documents are hash-bucketed into runs, whose start offsets are computed in one task and broadcast.
RUN_DOCS = 64
MAX_RUNS = 2**20
# If a wave has more shards than this, each task writes multiple shards.
MAX_WAVE_TASKS = 2**15
INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read an export. Token ids are unsigned and little-endian."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_of_text: int
    seed: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map ``numbers`` through the permutation of ``range(size)`` determined by ``seed``.

    A Feistel network permutes all integers of an even bit width. Out-of-range results are permuted
    again until they are in range (cycle walking), which takes under four steps on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(str(seed).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    slots = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    if (slots >= size).any():
        raise ValueError(f"numbers must lie in range({size})")
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_shards(
    docs: DataFrame,
    path: str,
    end_of_text: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    token_bytes: int = 2,
    seed: int = 0,
    waves: int = 3,
) -> str:
    """Publish the ``token_ids`` of all rows as a new version at ``path``, and return its URI.

    ``token_ids`` is either an array (null elements are skipped) or packed binary. A null or empty
    value produces only the end-of-text id, which also pads the last sequence. Duplicate rows are
    preserved. The files depend on ``doc_id``, the token ids and the seed, not on partitioning.

    Shards are written in ``waves`` batches, so shuffle files hold only one batch's tokens at a
    time. Tasks write through Arrow filesystems, which must be able to access ``path``.
    """
    eot_bytes = lit(end_of_text.to_bytes(token_bytes, "little"))
    data = concat(
        coalesce(_pack_token_ids(docs, token_bytes), lit(b"")), eot_bytes
    ).alias("data")
    runs_df = _assign_runs(
        docs.select(col("doc_id").cast("long"), data), docs.count(), token_bytes
    )
    run_lengths_df = runs_df.groupBy("run").agg(F.sum("length").alias("run_length"))
    run_offsets_df, metrics = materialize_and_measure(
        run_lengths_df.withColumn(
            "run_start", _exclusive_prefix_sum("run_length", Window.orderBy("run"))
        ),
        tokens=F.sum("run_length"),
    )
    layout = ShardLayout(
        metrics["tokens"] or 0,
        sequence_length,
        sequences_per_shard,
        token_bytes,
        end_of_text,
        seed,
    )
    joined_df = runs_df.join(broadcast(run_offsets_df), "run")
    chunks_df = _split_at_sequence_boundaries(
        joined_df.withColumn("start", col("start") + col("run_start")), layout
    )

    spark = docs.sparkSession
    output = VersionedOutput(docs.sparkSession, path)
    with output.publishing() as staging, freeing_shuffles(spark):
        folder = Folder(spark, staging).create()
        shards = range(max(layout.shards, 1))
        shards_per_wave = -(-len(shards) // waves)
        for first_shard in shards[::shards_per_wave]:
            index_df = _write_wave(
                chunks_df,
                shards[first_shard : first_shard + shards_per_wave],
                folder.uri,
                layout,
            )
            index_df.write.mode("append").parquet(folder / "index")
        folder.write_text("manifest.json", json.dumps(asdict(layout), indent=2))
    release(runs_df, run_offsets_df)
    return Folder(spark, output.latest()).uri


def read_layout(export_uri: str) -> ShardLayout:
    """Read the shard layout from an export's manifest."""
    fs, folder = FileSystem.from_uri(export_uri)
    with fs.open_input_stream(f"{folder}/manifest.json") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(export_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``."""
    fs, folder = FileSystem.from_uri(export_uri)
    layout = read_layout(export_uri)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{folder}/{_shard_name(shard)}") as stream:
            stream.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while data := stream.read(layout.stride):
                yield np.frombuffer(data, f"<u{layout.token_bytes}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _pack_token_ids(docs: DataFrame, token_bytes: int) -> Column:
    if isinstance(docs.schema["token_ids"].dataType, BinaryType):
        return col("token_ids")

    def pack_batch(ids: pa.Array) -> pa.Array:
        return pack_ids(ids, token_bytes)

    return arrow_udf(pack_batch, "binary")(array_compact("token_ids"))


def _exclusive_prefix_sum(column: str, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _assign_runs(docs: DataFrame, num_docs: int, token_bytes: int) -> DataFrame:
    """Store each document's ``data`` with its token ``length`` and ``start`` offset within a ``run``."""
    num_runs = min(num_docs // RUN_DOCS + 1, MAX_RUNS)
    bucketed_df = docs.withColumns(
        {
            "run": pmod(xxhash64("doc_id", "data"), lit(num_runs)),
            "length": (octet_length("data") / token_bytes).cast("long"),
        }
    )
    start = _exclusive_prefix_sum(
        "length", Window.partitionBy("run").orderBy("doc_id", "data")
    )
    return store(bucketed_df.withColumn("start", start), compression="zstd")


def _split_at_sequence_boundaries(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each chunk its sequence's slot."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes
    spanned_sequences = expr(
        f"sequence(start div {seq_len}, (start + length - 1) div {seq_len})"
    )
    seq_offset = col("sequence") * seq_len - col("start")
    chunk_start = greatest(seq_offset, lit(0))
    data = col("data").substr(
        chunk_start * token_bytes + 1,
        (seq_offset + seq_len - chunk_start) * token_bytes,
    )

    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, layout.seed))

    chunks_df = docs.withColumn("sequence", explode(spanned_sequences))
    chunks_df = chunks_df.select("sequence", "start", "doc_id", data.alias("data"))
    return chunks_df.withColumn(
        "slot", arrow_udf(assign_slots, "long").asNondeterministic()("sequence")
    )


def _write_wave(
    chunks_df: DataFrame, shards: range, uri: str, layout: ShardLayout
) -> DataFrame:
    """Return the index for ``shards``. Evaluating it writes the files, one slot range per partition."""
    shard = expr(f"slot div {layout.sequences_per_shard}")
    shards_per_task = -(-len(shards) // MAX_WAVE_TASKS)
    partition_id = floor((shard - shards[0]) / shards_per_task).cast("int")
    return (
        chunks_df.where(shard.between(shards[0], shards[-1]))
        .repartitionById(len(shards[::shards_per_task]), partition_id)
        .sortWithinPartitions("slot", "start")
        .select(shard.alias("shard"), "slot", "sequence", "doc_id", "data")
        .mapInArrow(
            lambda batches: _write_files(batches, uri, layout),
            from_arrow_schema(INDEX_SCHEMA),
        )
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temp file, rename it, and yield its index. Task retries are idempotent."""
    fs, folder = FileSystem.from_uri(uri)
    padding = layout.end_of_text.to_bytes(layout.token_bytes, "little")
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        index_rows = []
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for (slot, sequence), sequence_rows in groupby(
                shard_rows, itemgetter(1, 2)
            ):
                *_, doc_ids, chunks = zip(*sequence_rows)
                data = b"".join(chunks)
                num_tokens = len(data) // layout.token_bytes
                data += padding * (layout.sequence_length - num_tokens)
                entry = (
                    slot,
                    sequence,
                    shard,
                    stream.tell(),
                    num_tokens,
                    doc_ids,
                    zlib.crc32(data),
                )
                index_rows.append(dict(zip(INDEX_SCHEMA.names, entry)))
                stream.write(data)
        fs.move(temp_path, f"{folder}/{_shard_name(shard)}")
        yield pa.RecordBatch.from_pylist(index_rows, INDEX_SCHEMA)
