"""Approximate aggregations with fixed-size sketches, where exact results need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from ratecraft.operators.statistics import ENTITIES, entity_means, with_month

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
MERGE_TASKS = 256


def mean_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of user and item means, with relative rank error <= ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        entity_means(ratings)
        .groupBy("entity")
        .agg(
            F.count("*").alias("entities"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("mean_rating", fractions, accuracy).alias("value"),
        )
    )
    rows = summaries.select(
        "entity", "entities", inline(arrays_zip("percentile", "value"))
    )
    return rows.select("entity", "percentile", "entities", "value")


def monthly_audience(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct users and items, by UTC month of ``rated_at``.

    Uses HyperLogLog sketches of ``2**precision`` buckets: a standard error of 0.8% by default.
    """
    monthly = (
        with_month(ratings)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("ratings"),
            *(
                hll_sketch_agg(f"{entity}_id", precision).alias(entity)
                for entity in ENTITIES
            ),
        )
        .unpivot(["month_start", "ratings"], list(ENTITIES), "entity", "sketch")
    )
    running_window = Window.partitionBy("entity").orderBy("month_start")
    merged = monthly.withColumn(
        "sketch_to_date", hll_union_agg("sketch").over(running_window)
    )

    def estimate(entity: str, suffix: str) -> Column:
        count = when(col("entity") == entity, hll_sketch_estimate(f"sketch{suffix}"))
        return F.max(count).alias(f"{entity}s{suffix}")

    estimates = (
        estimate(entity, suffix) for suffix in ("", "_to_date") for entity in ENTITIES
    )
    return merged.groupBy("month_start", "ratings").agg(*estimates)


def find_heavy_hitters(
    ratings: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the users and items that account for more than ``share`` of all ratings, in one scan.

    Counts are off by at most ``error`` times the total. Every entity above ``share`` is returned,
    and none below ``share - 2 * error``.
    """
    # A frequent-items sketch with c counters has an error below 3.5 / c of the total.
    num_counters = lit(math.ceil(3.5 / error))
    max_results = lit(math.ceil(1 / (share - 2 * error)))
    # Merge in two stages so that no task receives a sketch from every input partition.
    partial_sketches = ratings.groupBy(spark_partition_id() % MERGE_TASKS).agg(
        F.count("*").alias("ratings"),
        *(
            call_function(
                "approx_top_k_accumulate", col(f"{e}_id"), num_counters
            ).alias(e)
            for e in ENTITIES
        ),
    )
    merged = (
        partial_sketches.unpivot("ratings", list(ENTITIES), "entity", "sketch")
        .groupBy("entity")
        .agg(
            F.sum("ratings").alias("total_ratings"),
            call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
                "sketch"
            ),
        )
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_results)
    )
    return merged.select(
        "entity", estimates.alias("id", "estimated_ratings"), "total_ratings"
    ).filter(col("estimated_ratings") >= (share - error) * col("total_ratings"))
