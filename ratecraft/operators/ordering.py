"""Ranks and running totals within groups of any size."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from ratecraft.functions.comparison import quantize_score
from ratecraft.sources.scratch import materialize

DEFAULT_K = 5


def top_k(
    df: DataFrame,
    score: str,
    k: int = DEFAULT_K,
    per: Sequence[str] = (),
    tiebreak: str = "item_id",
) -> DataFrame:
    """Return the top ``k`` rows by ``score``, overall or per group, with a 1-based ``rank``.

    Ties are broken by ascending ``tiebreak``. Spark keeps only each group's top ``k`` per partition
    before the shuffle, so no single task receives all of a large group.
    """
    order = [
        (-quantize_score(col(score))).alias("_shortfall"),
        col(tiebreak).alias("_tiebreak"),
    ]
    keyed = df.select(*order, "*")
    sort_keys = keyed.columns[:2]
    if per:
        rank = row_number().over(Window.partitionBy(*per).orderBy(sort_keys))
        return keyed.withColumn("rank", rank).filter(col("rank") <= k).drop(*sort_keys)
    sorted_rows = sort_array(collect_list(struct("*")))
    ranked = (
        keyed.orderBy(sort_keys)
        .limit(k)
        .agg(posexplode(sorted_rows).alias("place", "row"))
    )
    return ranked.select("row.*", (col("place") + 1).alias("rank")).drop(*sort_keys)


def with_positions(
    df: DataFrame, group: str, num_groups: int, order_by: Sequence[Column | str]
) -> tuple[DataFrame, list[int]]:
    """Return ``df`` materialized with a 0-based ``position`` per group, and the group sizes.

    The ``group`` column holds an integer below ``num_groups``, which should be small. Rows are
    shuffled once into sorted range partitions, and only a count per partition and group is
    collected. ``order_by`` has the same requirements as in ``with_prefix_sums``.
    """
    sorted_df = df.repartitionByRange(group, *order_by).sortWithinPartitions(
        group, *order_by
    )
    # The lower 33 bits of monotonically_increasing_id hold the row number within the partition.
    index_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id() % 2**33,
    }
    partitioned = materialize(sorted_df.withColumns(index_cols))

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_id, size in (
        partitioned.groupBy("_slice", group).count().collect()
    ):
        partition_sizes[partition_id] += size
        group_sizes[group_id] += size

    def offset(column: str, sizes: Counter) -> Column:
        starts = accumulate((sizes[i] for i in range(max(sizes, default=0))), initial=0)
        return expr(f"array({', '.join(f'{start}L' for start in starts)})")[col(column)]

    position = (
        offset("_slice", partition_sizes) + col("_row") - offset(group, group_sizes)
    )
    indexed = partitioned.select(*df.columns, position.alias("position"))
    return indexed, [group_sizes[i] for i in range(num_groups)]


def with_prefix_sums(
    df: DataFrame, group: str, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every named value.

    A window over the group would put all its rows in one task. Instead, rows are range-partitioned
    into similar sizes, and each adds its group's total from earlier partitions to a window sum
    over its own partition. ``order_by`` must be unique within a group and deterministic when Spark
    recomputes a lost partition, which is not guaranteed for sums of doubles.
    """
    # Range boundaries come from a sample, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(group, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    def prefix_sum(
        value: Column, keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*sort_keys)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(window), lit(0))

    offsets = (
        partitioned.groupBy("_slice", group)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: prefix_sum(col(name), [group], ["_slice"]) for name in values}
        )
    )
    prefix_sums = {
        name: col(name) + prefix_sum(value, ["_slice", group], order_by)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, ["_slice", group])
        .withColumns(prefix_sums)
        .drop("_slice")
    )
