"""Shared DataFrame helpers for sampling, salted aggregation and materializing intermediates."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from ratecraft.session import shuffle_partitions
from ratecraft.sources.scratch import materialize

# Spark regexes treat only U+0009 to U+000D and U+0020 as whitespace.
WORD_PATTERN = r"\S+"
SAMPLE_ORDER = "sample_order"
MIN_SALTS = 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bounded_sample(
    rows: DataFrame,
    keys: Sequence[str],
    size: int,
    balance: str | None = None,
    max_classes: int = 256,
) -> DataFrame:
    """Sample the rows of at most ``size`` keys by hash, independently of partitioning.

    ``balance`` names a non-null column to stratify by. Its ``max_classes`` most frequent values are
    sampled equally, subject to available rows. Any prefix of the result, ordered by the added
    ``SAMPLE_ORDER`` column, is a sample with the same properties.
    """
    if balance is None:
        population = lit(rows.count())
    else:
        population = lit(0)
        class_counts = rows.groupBy(balance).count().orderBy(desc("count"), balance)
        if top_classes := class_counts.take(max_classes):
            count_by_class = create_map(
                *(lit(field) for row in top_classes for field in row)
            )
            population = count_by_class[col(balance)]
    scored = rows.withColumn(
        SAMPLE_ORDER, hash_uniform(lit("sample"), *keys) * population
    )
    candidates = scored.select(SAMPLE_ORDER).filter(col(SAMPLE_ORDER) < 2 * size + 32)
    cutoff = (
        candidates.orderBy(SAMPLE_ORDER).limit(size).agg(F.max(SAMPLE_ORDER)).first()[0]
    )
    return scored.filter(col(SAMPLE_ORDER) <= (cutoff or 0.0))


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add aggregate columns for each non-null ``key``, using salting to handle skew.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with its argument. Groups are salted by
    ``salt_by``, so only partial aggregates are combined in one task. ``rows`` is read twice.
    """
    n_salts = max(MIN_SALTS, shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)).cast("int"))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    window = Window.partitionBy(key)
    final_aggs = {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "salt"]).drop("salt")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large intermediate result to shared storage and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, compression)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, which executors may not have."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
