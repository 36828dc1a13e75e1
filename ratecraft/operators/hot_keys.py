"""Hot key detection and salting to mitigate partition skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ratecraft.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
# Keys with fewer rows are never treated as hot because sampling cannot detect them reliably.
MIN_HOT_ROWS = 1000
# A key is hot above half the average partition's row count. It is split across many salts to
# limit the impact of two salts hashing to the same partition.
HOT_PARTITIONS = 0.5
SALTS_PER_PARTITION = 8


class HotKeys:
    """The hot values of a set of key columns, with the number of salts for each.

    The choice of hot keys affects only how work is distributed, never the results.
    """

    def __init__(self, keys: Sequence[str], salts_by_hash: Mapping[int, int]) -> None:
        self._keys = list(keys)
        self._salts = dict(salts_by_hash)

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of ``df``, which should be cheap to scan."""
        return cls.find_each(df, keys)[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, *key_sets: Sequence[str], partitions: int | None = None
    ) -> list["HotKeys"]:
        """Detect hot keys for several sets of key columns in a single scan.

        ``partitions`` is the target partition count, by default the configured shuffle partitions.
        """
        partitions = partitions or shuffle_partitions(df.sparkSession)
        # The trailing literal counts every sampled row, so the total sorts first in the result.
        hashes = array(*(_key_hash(df, keys) for keys in key_sets), lit(0))
        sample = df.sample(SAMPLE_FRACTION, seed=0).select(posexplode(hashes))
        counts = sample.groupBy("pos", "col").agg(
            (count("*") / SAMPLE_FRACTION).alias("rows")
        )
        max_hot_keys = len(key_sets) * math.ceil(partitions / HOT_PARTITIONS)
        top_counts = counts.orderBy(desc("rows")).take(max_hot_keys + 1)
        rows_per_partition = top_counts[0].rows / partitions if top_counts else 0
        return [
            cls(
                keys,
                _salts(
                    {key: n for pos, key, n in top_counts if pos == i},
                    rows_per_partition,
                ),
            )
            for i, keys in enumerate(key_sets)
        ]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, total_rows: int, max_count: int
    ) -> "HotKeys":
        """Detect hot keys from a materialized table of keys and row counts.

        The table is read only if ``max_count`` exceeds the hot key threshold.
        """
        key, count_col = counts.columns
        rows_per_partition = total_rows / shuffle_partitions(counts.sparkSession)
        if max_count <= _hot_key_threshold(rows_per_partition):
            return cls([key], {})
        hot = counts.filter(
            col(count_col) > _hot_key_threshold(rows_per_partition)
        ).select(_key_hash(counts, [key]), count_col)
        return cls([key], _salts(dict(hot.collect()), rows_per_partition))

    def __bool__(self) -> bool:
        return bool(self._salts)

    def holds(self, df: DataFrame) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return (
            _key_hash(df, self._keys).isin(*self._salts) if self._salts else lit(False)
        )

    @property
    def salted_keys(self) -> list[str]:
        """The columns to partition or join on."""
        return [*self._keys, "_salt"] if self._salts else self._keys

    def scatter(self, df: DataFrame, by: Column) -> DataFrame:
        """Assign each row a salt: the integer ``by`` modulo its key's salt count."""
        if not self._salts:
            return df
        return df.withColumn("_salt", pmod(by, self._salt_count(df)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if not self._salts:
            return df
        salts = sequence(lit(0), self._salt_count(df) - 1)
        return df.withColumn("_salt", explode(salts))

    def _salt_count(self, df: DataFrame) -> Column:
        key_hash = _key_hash(df, self._keys)
        salt_counts = map_from_arrays(
            lit(list(self._salts)), lit(list(self._salts.values()))
        )
        return when(key_hash.isin(*self._salts), salt_counts[key_hash]).otherwise(1)


def _hot_key_threshold(rows_per_partition: float) -> float:
    """Return the row count above which a key is hot. This also bounds the number of hot keys."""
    return max(HOT_PARTITIONS * rows_per_partition, MIN_HOT_ROWS)


def _salts(counts: Mapping[int, float], rows_per_partition: float) -> dict[int, int]:
    return {
        key: math.ceil(SALTS_PER_PARTITION * row_count / rows_per_partition)
        for key, row_count in counts.items()
        if row_count > _hot_key_threshold(rows_per_partition)
    }


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, casting integers to bigint so their width does not affect the hash."""
    int_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return xxhash64(
        *(col(key).cast("bigint") if key in int_cols else key for key in keys)
    )
