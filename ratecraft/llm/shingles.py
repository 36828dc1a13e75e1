"""Build word shingle sets for documents, ordered by ascending document frequency.

Documents are hash-partitioned into batches of bounded size. Each batch pre-aggregates its shingle
counts, the counts are summed per bucket, and only shingles found in multiple documents are joined
back. A shingle in a third of all documents therefore costs one entry per batch, and the many that
occur once cost four bytes each and are dropped after aggregation.

Shingles are 64-bit hashes, counted by a shorter fingerprint. A fingerprint collision inflates both
frequencies, but changes the order consistently across documents, so no similar pair is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ratecraft.llm.arrays import (
    distinct,
    run_start_mask,
    slice_texts,
    text_bytes,
    hash_windows,
    hash_words,
)
from ratecraft.llm.frames import store
from ratecraft.session import shuffle_partitions

BATCH_BYTES = 2**23
ROW_OVERHEAD_BYTES = 256
COUNT_SCHEMA = "batch bigint, bucket bigint, fingerprints binary, counts binary"
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "group_key": pa.int64(),
        "indexed": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
    }
)


def build_shingle_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Materialize one profile per ``doc_id`` for a similarity join at threshold ``percent``.

    ``n_shingles`` is the size of the shingle set. ``set_key`` is equal for identical sets, and null
    if a set is empty or known to be unique. The other columns are null if the set has too many
    unique shingles to match any other; among identical sets, they are populated for at least the
    one with the smallest id.

    - ``shared``: the ``n_shared`` shingles that also occur in other documents.
    - ``prefix``: the rarest shared shingles. Two similar sets have one in common, and it is among
      the first ``indexed`` of the smaller set.
    - ``group_key``: equal for sets with the same size and prefix.
    """
    text = coalesce("text", lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text).where(
        col("doc_id").isNotNull()
    )
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_batches = max(
        math.ceil(total_bytes / BATCH_BYTES), shuffle_partitions(docs.sparkSession)
    )
    shingler = Shingler(width, percent, bucket_bits=(num_batches - 1).bit_length())

    batched = texts.withColumn("batch", pmod(xxhash64("doc_id"), lit(num_batches)))
    counts = batched.groupBy("batch").applyInArrow(
        lambda docs: shingler.count(docs), COUNT_SCHEMA
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _sum_shared_fingerprints, COUNT_SCHEMA
    )
    grouped = batched.groupBy("batch").cogroup(totals.groupBy("batch"))
    schema = from_arrow_schema(PROFILE_SCHEMA)
    return store(
        grouped.applyInArrow(
            lambda docs, totals: shingler.profile(docs, totals), schema
        )
    )


@dataclass(frozen=True)
class Shingler:
    """Runs the counting and profiling passes over a batch of documents."""

    width: int
    percent: int
    bucket_bits: int

    def count(self, docs: pa.Table) -> pa.Table:
        """Count the fingerprints in the batch's shingle sets, returning one row per bucket."""
        keys = np.sort(
            np.concatenate([self._keys(shingles) for _, shingles in self._sets(docs)])
        )
        starts = np.flatnonzero(run_start_mask(keys))
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        offsets = np.flatnonzero(run_start_mask(keys >> 32))
        batch = np.full(len(offsets), docs["batch"][0].as_py())
        return _pack_counts(
            batch, keys[offsets] >> 32, np.append(offsets, len(keys)), keys, counts
        )

    def profile(self, docs: pa.Table, totals: pa.Table) -> pa.Table:
        """Build each document's profile from the corpus-wide counts of shared fingerprints."""
        totals = totals.sort_by("bucket")
        fingerprints, frequencies, offsets = _unpack_counts(totals)
        buckets = np.repeat(totals["bucket"].to_numpy(), np.diff(offsets))
        shared_keys = np.append(buckets << 32 | fingerprints, np.iinfo(np.int64).max)

        rows, seen_set_keys = [], set()
        for doc_id, shingles in self._sets(docs):
            row = {"doc_id": doc_id, "n_shingles": len(shingles)}
            rows.append(row)
            keys = self._keys(shingles)
            indices = shared_keys.searchsorted(keys)
            is_shared = shared_keys[indices] == keys
            shared = shingles[is_shared]
            if not len(shared) or 100 * len(shared) < self.percent * len(shingles):
                continue
            if len(shared) == len(shingles):
                row["set_key"] = hashlib.blake2b(shingles, digest_size=16).digest()
                if row["set_key"] in seen_set_keys:
                    continue
                seen_set_keys.add(row["set_key"])
            rarest_first = shared[
                np.argsort(frequencies[indices[is_shared]], kind="stable")
            ]
            row |= self._signature(len(shingles), rarest_first)
            row |= {"n_shared": len(shared), "shared": shared.tobytes()}
        return pa.Table.from_pylist(rows, PROFILE_SCHEMA)

    def _signature(self, size: int, rarest_first: np.ndarray) -> dict:
        """Compute the prefix filter signature of a shingle set.

        At threshold t, a similar set must contain a fraction t of this set, or 2t / (1 + t) if it
        is at least as large.
        """
        min_overlap = -(-size * self.percent // 100)
        min_overlap_with_larger = -(-size * 2 * self.percent // (100 + self.percent))
        prefix = rarest_first[: len(rarest_first) - min_overlap + 1]
        key = hashlib.blake2b(np.append(prefix, size), digest_size=8).digest()
        return {
            "group_key": int.from_bytes(key, "little", signed=True),
            "indexed": len(rarest_first) - min_overlap_with_larger + 1,
            "prefix": prefix,
        }

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's leading bits: its bucket followed by its 32-bit fingerprint."""
        return shingles >> (32 - self.bucket_bits)

    def _sets(self, docs: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's id and sorted distinct shingles, ordered by id."""
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "descending")])
        docs = docs.filter(run_start_mask(docs["doc_id"].to_numpy()))
        ids = iter(docs["doc_id"].to_pylist())
        for texts in slice_texts(docs["text"].combine_chunks()):
            words, offsets = hash_words(texts)
            windows = hash_windows(words, self.width)
            for start, end in pairwise(offsets.tolist()):
                if end - start >= self.width:
                    shingles = windows[start : end - self.width + 1]
                else:
                    shingles = hash_windows(words[start:end], end - start)
                yield next(ids), distinct(shingles.view(np.int64))


def _sum_shared_fingerprints(reports: pa.Table) -> pa.Table:
    """Return, per batch, the corpus-wide counts of its fingerprints that occur more than once."""
    fingerprints, counts, offsets = _unpack_counts(reports)
    # Sorting fingerprints packed with their indices is several times faster than an argsort.
    ordered = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    indices = ordered & (2**31 - 1)
    starts = np.flatnonzero(run_start_mask(ordered >> 31))
    sums = np.add.reduceat(counts[indices], starts, dtype=np.int64)
    totals = np.empty(len(indices), np.int64)
    totals[indices] = np.repeat(sums, np.diff(starts, append=len(indices)))
    shared = np.flatnonzero(totals > 1)
    bounds = shared.searchsorted(offsets)
    freqs = np.minimum(totals[shared], np.iinfo(np.uint32).max)
    packed = _pack_counts(
        reports["batch"], reports["bucket"], bounds, fingerprints[shared], freqs
    )
    return packed.filter(np.diff(bounds) > 0)


def _pack_counts(
    batch: np.ndarray, bucket: np.ndarray, offsets: np.ndarray, *arrays: np.ndarray
) -> pa.Table:
    """Build ``COUNT_SCHEMA`` rows, packing the low 32 bits of values between offsets as bytes."""
    offset_buf = pa.py_buffer((4 * offsets).astype(np.int32))
    packed = (
        pa.Array.from_buffers(
            pa.binary(), len(batch), [None, offset_buf, pa.py_buffer(x.astype("<u4"))]
        )
        for x in arrays
    )
    return pa.table(
        [batch, bucket, *packed], ["batch", "bucket", "fingerprints", "counts"]
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(table):
        return np.empty(0, "<u4"), np.empty(0, "<u4"), np.zeros(1, int)
    (fingerprints, offsets), (counts, _) = (
        text_bytes(table[name].combine_chunks().cast(pa.binary()))
        for name in ("fingerprints", "counts")
    )
    return fingerprints.view("<u4"), counts.view("<u4"), offsets // 4
