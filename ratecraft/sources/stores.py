"""Crash-safe Parquet tables that support overwrite, append and upsert.

Every write is staged in a hidden folder and committed by a rename, so readers never see partial
output. This requires atomic folder renames and a single writer per table. Nothing is ever
deleted: superseded folders are retained for readers that still use them.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, shiftright, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ratecraft.operators.joins import apply_bloom_filter
from ratecraft.sources.files import Folder

# A key lookup reads up to one page per file, so pages are kept small.
PAGE_ROWS = 512
# Above this many keys, predicate pushdown costs more than it saves, so the table is scanned.
MAX_LOOKUP_KEYS = 256
# Rows are partitioned into files by index hash, in ranges of 2**HASH_RANGE_BITS.
HASH_RANGE_BITS = 18
INDEX_SALTS = 16
# Maximum number of times compaction rewrites a row in a batch log.
MERGE_LEVELS = 3


class VersionedOutput:
    """An output that each run replaces with a new ``version-N`` folder. The latest is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def paths(self) -> list[str]:
        """Return the paths of the published versions, oldest first."""
        return [self._folder / name for name in self._folder.names("version-")]

    def latest(self) -> str:
        """Return the path of the current version."""
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(
                f"nothing has been published at {self._folder.path}"
            )
        return paths[-1]

    def publishing(self) -> AbstractContextManager[str]:
        """Provide a staging path that becomes the current version if the block succeeds."""
        next_version = max(map(_parse_numeric_suffix, self.paths()), default=0) + 1
        return self._folder.staging(f"version-{next_version:010d}")


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored copy."""
    output = VersionedOutput(df.sparkSession, path)
    with output.publishing() as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(output.latest())


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at ``path``."""
    return spark.read.parquet(VersionedOutput(spark, path).latest())


class AppendTable:
    """An append-only table whose writes are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def __contains__(self, batch_id: int | str) -> bool:
        return f"batch={batch_id}" in self._folder

    def write(self, batch_id: int | str, df: DataFrame) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return the stored batch."""
        if batch_id not in self:
            with self._folder.staging(f"batch={batch_id}") as staging_path:
                df.to(self._schema).write.parquet(staging_path)
        return read_folders(
            self._spark, [self._folder / f"batch={batch_id}"], self._schema
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self._folder / name for name in self._folder.names("batch=")]
        return read_folders(self._spark, paths, self._schema)


class BatchLog(AppendTable):
    """An ``AppendTable`` with consecutive batch IDs starting at 0 and tiered compaction.

    Every ``fan_in`` batches are compacted into one folder, every ``fan_in`` of those into a larger
    one, and so on. Folder names are derived from batch IDs, so a read needs no directory listing
    and opens few folders however long a stream has run. Compacted folders are hidden from plain
    Parquet readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fan_in: int = 32
    ) -> None:
        super().__init__(spark, path, schema)
        self._run_sizes = [fan_in**level for level in range(MERGE_LEVELS, -1, -1)]

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append ``df`` unless the batch is already committed, and return the stored batch."""
        if batch_id != 0 and batch_id - 1 not in self:
            raise ValueError(f"{self._folder.path} lacks the batch before {batch_id}")
        stored_df = super().write(batch_id, df)
        end = batch_id + 1
        size = next(size for size in self._run_sizes if end % size == 0)
        if (name := _batch_folder_name(end - size, size)) not in self._folder:
            with self._folder.staging(name) as staging_path:
                self._read_between(end - size, end).write.parquet(
                    f"{staging_path}/rows"
                )
        return stored_df

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read_between(0, math.inf)

    def _read_between(self, start: int, end: float) -> DataFrame:
        paths = []
        while size := self._longest_run(start, end):
            path = self._folder / _batch_folder_name(start, size)
            paths.append(path if size == 1 else f"{path}/rows")
            start += size
        return read_folders(self._spark, paths, self._schema)

    def _longest_run(self, start: int, end: float) -> int:
        candidates = (
            size
            for size in self._run_sizes
            if start % size == 0 and start + size <= end
        )
        return next(
            (
                size
                for size in candidates
                if _batch_folder_name(start, size) in self._folder
            ),
            0,
        )


class KeyedTable:
    """A merge-on-read table with one row per key, upserted by batches with increasing IDs.

    A batch stores only its changed rows, so its cost does not grow with the table. Reads return
    the latest row for each key. After ``compact_after`` batches a full snapshot is written, and
    later reads start from it. Writes are idempotent per batch ID.

    Files are clustered and sorted by a hash of ``index``, a subset of the key columns (all of them
    by default). Looking up a few index values therefore skips nearly all Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        index: Sequence[str] | None = None,
    ) -> None:
        self.keys = list(keys)
        self._index = list(index or keys)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        metadata_fields = [
            StructField("_batch", LongType()),
            StructField("_hash", IntegerType()),
        ]
        self._stored_schema = StructType([*self._schema, *metadata_fields])
        self._compact_after = compact_after

    def __contains__(self, batch_id: int) -> bool:
        return f"changes-{batch_id:010d}" in self._folder

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for an empty table."""
        return (
            max(map(_parse_numeric_suffix, self._current_folders(None)), default=-1) + 1
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the stored batch."""
        name = f"changes-{batch_id:010d}"
        if batch_id not in self:
            self._commit(name, batch_id, df)
            if len(self._current_folders(None)) > self._compact_after:
                self._commit(f"full-{batch_id:010d}", batch_id, self.read())
        return read_folders(self._spark, [self._folder / name], self._schema)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before``.

        ``matching`` holds the values to look up for some or all key columns. Non-matching rows
        are filtered out before the shuffle.
        """
        paths = self._current_folders(before)
        if matching is None and len(paths) > 1:
            # The oldest folder is usually by far the largest; an anti join can avoid shuffling it.
            base_df = self._read(paths[:1])
            delta_df = self._read(paths[1:])
            df = base_df.join(delta_df, self.keys, "left_anti").unionByName(
                self._newest(delta_df)
            )
        else:
            df = self._read(paths)
            if matching is not None:
                df = self._seek(df, matching) if paths else df
            if len(paths) > 1:
                df = self._newest(df)
        return df.select(*self._schema.names)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_folders(self._spark, paths, self._stored_schema)

    def _hash(self) -> Column:
        return F.hash(
            *(col(key).cast(self._schema[key].dataType) for key in self._index)
        )

    def _seek(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        candidates_df = apply_bloom_filter(df, matching)
        if set(self._index) <= set(matching.columns):
            hashes = matching.select(self._hash()).distinct().take(MAX_LOOKUP_KEYS + 1)
            if len(hashes) <= MAX_LOOKUP_KEYS:
                candidates_df = df.filter(
                    _build_hash_predicate(sorted(value for (value,) in hashes))
                )
        return candidates_df.join(matching.distinct(), matching.columns, "left_semi")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in self.keys)
        return df.groupBy(self.keys).agg(
            *(max_by(c, "_batch").alias(c) for c in value_cols)
        )

    def _commit(self, name: str, batch_id: int, df: DataFrame) -> None:
        df = df.withColumns({"_batch": lit(batch_id), "_hash": self._hash()})
        partition_exprs = [shiftright("_hash", HASH_RANGE_BITS)]
        if self._index != self.keys:
            # Salt to limit skew, since one index value may have any number of rows.
            partition_exprs.append(pmod(xxhash64(*self.keys), lit(INDEX_SALTS)))
        clustered_df = (
            df.to(self._stored_schema)
            .repartition(*partition_exprs)
            .sortWithinPartitions("_hash")
        )
        with self._folder.staging(name) as staging_path:
            clustered_df.write.option(
                "parquet.page.row.count.limit", PAGE_ROWS
            ).parquet(staging_path)

    def _current_folders(self, before: int | None) -> list[str]:
        names = self._folder.names(("changes-", "full-"))
        names = [
            name
            for name in names
            if before is None or _parse_numeric_suffix(name) < before
        ]
        snapshot = [name for name in names if name.startswith("full-")][-1:]
        deltas = [
            name
            for name in names
            if not snapshot
            or _parse_numeric_suffix(name) > _parse_numeric_suffix(snapshot[0])
        ]
        return [self._folder / name for name in snapshot + deltas]


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not paths:
        # limit(0) tells the optimizer the relation is empty, so it can prune downstream work.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a binary search predicate over the sorted ``hashes``.

    With a single long IN list, Parquet would filter only on its minimum and maximum.
    """
    if len(hashes) <= 8:
        return f"_hash IN ({','.join(map(str, hashes)) or 'NULL'})"
    low = hashes[: len(hashes) // 2]
    high = hashes[len(hashes) // 2 :]
    below_pivot = f"_hash < {high[0]}"
    return f"({below_pivot} AND {_build_hash_predicate(low)} OR NOT {below_pivot} AND {_build_hash_predicate(high)})"


def _batch_folder_name(start: int, size: int) -> str:
    return f"batch={start}" if size == 1 else f"_merged-{start}-{start + size - 1}"


def _parse_numeric_suffix(name: str) -> int:
    return int(name.rpartition("-")[2])
