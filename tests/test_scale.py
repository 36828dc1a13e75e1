"""Tests for data skew handling and query plan efficiency."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from ratecraft.operators.baseline import (
    BaselineModel,
    normalized_ratings,
    user_statistics,
)
from ratecraft.operators.joins import expand_range, lookup_join, tiled_join
from ratecraft.operators.ordering import with_prefix_sums, top_k, with_positions
from ratecraft.plans import prediction, recommendation, statistics
from tests.brute_force import group_by_key
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "24", **NO_BROADCAST}


@pytest.fixture
def skewed(spark):
    """Return skewed ratings where user 0 and item 0 each account for a third of the rows."""
    row_id = col("id")
    return spark.range(0, 60_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("user_id"),
        when(row_id % 3 == 1, 0).otherwise(xxhash64(row_id)).alias("item_id"),
        (1 + 4 * rand(1)).alias("rating"),
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_aqe_splits_skewed_lookup_join_between_aggregations(configure, skewed):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    configure({**MANY_PARTITIONS, **NO_COALESCING, **small_thresholds})
    joined = lookup_join(skewed, user_statistics(skewed), "user_id")
    per_user = joined.groupBy("user_id").agg(F.max(col("rating") - col("user_mean")))
    per_user.toArrow()
    assert "skew=true" in get_physical_plan(per_user)
    assert max_partition_fraction(joined) < 0.1


def test_duplicate_rows_are_distributed_regardless_of_file_size(
    spark, configure, tmp_path
):
    configure(
        {**MANY_PARTITIONS, **NO_COALESCING, "spark.sql.files.maxPartitionBytes": "1m"}
    )
    duplicates = spark.range(0, 200_000, numPartitions=16).select(
        lit(7), lit(7), lit(3.0)
    )
    duplicates.toDF("user_id", "item_id", "rating").write.parquet(
        str(tmp_path / "copies")
    )
    stored = spark.read.parquet(str(tmp_path / "copies"))
    assert max_partition_fraction(normalized_ratings(stored)) < 0.3
    assert "_salt" in get_physical_plan(BaselineModel.fit(stored).items)


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (prediction.predict_user_mean, 6),
        (prediction.predict_baseline, 11),
        (recommendation.recommend_for_users, 34),
    ],
)
def test_core_queries_stay_within_spark_job_limit(spark, data_dir, query, most):
    spark.sparkContext.setJobGroup(query.__name__, "")
    query(spark, data_dir).collect()
    spark.sparkContext.setJobGroup("", "")
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__))
        <= most
    )


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark, configure):
    configure(MANY_PARTITIONS)
    left = [(0, n) for n in range(90)] + [(1, 1), *((2, n) for n in range(30)), (4, 0)]
    right = [(0, n) for n in range(120)] + [
        (1, 2),
        (3, 3),
        *((4, n) for n in range(30)),
    ]
    left_df = make_df(spark, left, "key long, a long")
    right_df = make_df(spark, right, "key long, b long")
    joined = tiled_join(left_df, right_df, "key", tile_rows=8)
    assert collect_sorted_rows(joined.select("key", "a", "b")) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined) < 0.15


def test_expand_range_distributes_large_range_across_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    ranges = make_df(
        spark, [(1, 5, 400_004), (2, 3, 3), (3, 1, 0)], "id long, low long, high long"
    )
    expanded = expand_range(ranges, col("low"), col("high"), "n")
    actual = expanded.groupBy("id").agg(
        F.min("n"), F.max("n"), count("n"), count_distinct("n")
    )
    assert collect_sorted_rows(actual) == [
        (1, 5, 400_004, 400_000, 400_000),
        (2, 3, 3, 1, 1),
    ]
    assert max_partition_fraction(expanded) < 0.15


def test_prefix_sums_continue_across_partition_boundaries(spark, configure):
    configure({**MANY_PARTITIONS, **NO_COALESCING})
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, rng.randrange(9)]), n, rng.random()) for n in range(500)]
    expected = [
        (group, n, value, total)
        for group, members in group_by_key(
            (group, (n, value)) for group, n, value in rows
        ).items()
        for (n, value), total in zip(
            members, accumulate((v for _, v in members), initial=0.0)
        )
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), "group long, n long, value double")
    assert_same_rows(with_prefix_sums(df, "group", ["n"], total=col("value")), expected)


def test_positions_handle_partition_boundaries_and_empty_groups(spark, configure):
    configure({**MANY_PARTITIONS, **NO_COALESCING})
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 4]), n) for n in range(500)]
    members = group_by_key(rows)
    df = make_df(spark, rng.sample(rows, len(rows)), "group int, n long")
    indexed, sizes = with_positions(df, "group", 6, ["n"])
    assert_same_rows(
        indexed, [(group, n, members[group].index(n)) for group, n in rows]
    )
    assert sizes == [len(members.get(group, ())) for group in range(6)]


def test_top_k_limits_groups_before_shuffle(skewed):
    per_user_plan = get_physical_plan(top_k(skewed, "rating", per=["user_id"]))
    assert per_user_plan.index("Exchange") < per_user_plan.index("Partial")
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(skewed, "rating"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, data_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(statistics.user_means(spark, data_dir))
    assert "GreaterThanOrEqual(rating,1.0), LessThanOrEqual(rating,5.0)" in plan
    assert "rated_at" not in plan


def test_prediction_plan_has_no_python_udfs_or_windows(spark, data_dir):
    plan = get_physical_plan(prediction.predict_baseline(spark, data_dir))
    assert "Python" not in plan and "Window" not in plan
