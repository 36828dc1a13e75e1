"""High-cardinality aggregations with bounded partition sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratecraft.operators.hot_keys import HotKeys
from ratecraft.session import partitions_for


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``df`` with ``agg_fn``, which must include ``keys`` in every grouping.

    Spark sizes tasks by compressed bytes, so a task's hash table of small groups can take
    gigabytes. To avoid that, ``df`` is first repartitioned based on its row count. Only hot keys
    are partially aggregated before the shuffle. Counting takes two scans, so ``df`` must be
    materialized, or have only a few rows per row of a materialized ``source``.
    """
    source = df if source is None else source
    partitions = partitions_for(df.sparkSession, source.count())
    (hot_keys,) = HotKeys.find_each(source, keys, partitions=partitions)
    is_hot = hot_keys.holds(df)
    non_hot = agg_fn(df.filter(~is_hot).repartition(partitions, *keys))
    return non_hot.unionByName(agg_fn(df.filter(is_hot))) if hot_keys else non_hot
