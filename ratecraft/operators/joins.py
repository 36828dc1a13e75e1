"""Skew-resistant joins and row expansion."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from ratecraft.operators.hot_keys import HotKeys
from ratecraft.session import shuffle_partitions
from ratecraft.sources.scratch import materialize

TILE_ROWS = 1024
NUMBERS_PER_PIECE = 4096
# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution
    (AQE) splits skewed partitions of ``df``, but only if the join does not share its shuffle with
    an upstream or downstream aggregation, such as means grouped by the join key. Joining on the
    bitwise complement of the first key, which must be an integer, matches the same rows but gives
    the join its own partitioning, so AQE can still split it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [bitwise_not(keys[0]) == bitwise_not(aliases[keys[0]])]
    condition += [col(key) == col(aliases[key]) for key in keys[1:]]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    source: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Detect and salt the hot keys of ``df``, then run a ``lookup_join``.

    AQE detects skew by compressed partition size, so it misses skew from many identical rows.
    Counting keys takes a scan, so ``df`` must be materialized or derive from a materialized
    ``source``. If the hot keys are already known, pass them as ``source``.
    """
    keys = [keys] if isinstance(keys, str) else keys
    source = df if source is None else source
    hot_keys = source if isinstance(source, HotKeys) else HotKeys.find(source, keys)
    # Salt by input partition id. A row number would distribute hot rows more evenly, but is not
    # deterministic when a lost partition is recomputed.
    salted = hot_keys.scatter(df, by=spark_partition_id())
    return lookup_join(
        salted, hot_keys.replicate(lookup_df), hot_keys.salted_keys, how
    ).drop("_salt")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives.

    ``keys_df`` must contain only key columns. A Bloom filter with one bit per hashed key is
    broadcast, so a subsequent exact join shuffles only the likely matches.
    """
    types = dict(df.dtypes)
    key = xxhash64(*(col(name).try_cast(types[name]) for name in keys_df.columns))
    word = pmod(shiftright(key, 6), lit(BLOOM_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    might_contain = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on ``key``.

    The join's cost grows faster than its input, so splitting by input size is not enough. Each
    large key is split into a grid of tiles, about ``tile_rows`` rows per side, that are joined
    in separate tasks. Each side's rows must be distinct and cheap to rescan.
    """
    sides = {"_rows": left.select(key), "_columns": right.select(key)}
    tiles = (
        ceil(count_if(col("side") == name) / tile_rows).alias(name) for name in sides
    )
    grids = materialize(
        union_with_label("side", sides)
        .groupBy(key)
        .agg(*tiles)
        .filter(greatest(*sides) > 1)
    )
    tile_keys = [key, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_grid = lookup_join(df, grids, key, "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        tiled = with_grid.filter(col(f"{replica_axis}s") > 0).select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(replica_axis),
        )
        return tiled.repartition(shuffle_partitions(df.sparkSession), *tile_keys)

    # Force a sort-merge join: Spark underestimates the replicated sides and could broadcast one.
    tiled_left = assign_tiles(left, "_row", "_column").hint("merge")
    return tiled_left.join(assign_tiles(right, "_column", "_row"), tile_keys).drop(
        "_row", "_column"
    )


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, in ``output_col``.

    Long ranges are split into chunks that are expanded in separate tasks. Chunks are partitioned
    by row values, so those must be deterministic when Spark recomputes a lost partition.
    """
    length = last - first + 1
    chunk_size = greatest(lit(NUMBERS_PER_PIECE), ceil(sqrt(length)))
    start = col("_start")
    return (
        df.filter(length > 0)
        .withColumn("_start", explode(sequence(first, last, chunk_size)))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, start)
        .withColumn(
            output_col, explode(sequence(start, least(start + chunk_size - 1, last)))
        )
        .drop("_start")
    )


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's name."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)
