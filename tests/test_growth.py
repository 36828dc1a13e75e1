"""Tests that shuffle volume is linear in input size and task size is bounded, on synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from ratecraft import session
from ratecraft.jobs.merging import CurrentRatingsTable
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.checks import train_test_overlap
from ratecraft.operators.recommend import BaselineRecommender
from ratecraft.operators.statistics import matrix_summary
from ratecraft.operators.structure import (
    TasteGroups,
    compute_k_core,
    greedy_max_coverage,
)
from ratecraft.operators.validation import cross_validate
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tests.traffic import traffic


def make_uniform_ratings(spark, num_users, num_items, ratings_per_user):
    """Generate a fixed number of ratings per user, with uniformly distributed item IDs."""
    return spark.range(num_users * ratings_per_user).select(
        expr(f"id div {ratings_per_user}").alias("user_id"),
        pmod(xxhash64("id"), lit(num_items)).alias("item_id"),
        (1.0 + pmod(F.hash("id"), lit(5))).alias("rating"),
    )


def test_clustering_shuffles_labels_instead_of_ratings(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    with traffic(spark) as shuffle_metrics:
        TasteGroups.find(
            make_uniform_ratings(spark, 500, 500, 20), min_gain=-1.0, max_passes=2
        )
    assert shuffle_metrics.rows < 3 * 10_000


def test_train_test_overlap_has_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000, raising=False)
    train, test = (
        make_uniform_ratings(spark, num_users, 2**40, 10) for num_users in (900, 100)
    )
    with traffic(spark) as shuffle_metrics:
        actual = collect_sorted_rows(train_test_overlap(train, test))
    assert actual == [
        (user, item, 1, 1, True) for user, item, _ in collect_sorted_rows(test)
    ]
    assert shuffle_metrics.most < 1500


def test_cross_validation_has_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000, raising=False)
    with traffic(spark) as shuffle_metrics:
        errors = cross_validate(make_uniform_ratings(spark, 1000, 2000, 10))
    assert shuffle_metrics.most < 1500
    assert sum(row[2] for row in collect_sorted_rows(errors)) == 5 * 10_000


def test_matrix_summary_has_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000, raising=False)
    duplicates = spark.range(5000).select(lit(-1), lit(-1), lit(3.0))
    ratings = make_uniform_ratings(spark, 1000, 2**40, 10).union(duplicates)
    with traffic(spark) as shuffle_metrics:
        (summary,) = collect_sorted_rows(matrix_summary(ratings))
    assert summary[:4] == (15_000, 1001, 10_001, 10_001)
    assert shuffle_metrics.most < 1500


def test_merge_shuffles_only_affected_keys(spark, tmp_path):
    def make_timestamped_ratings(num_users, epoch_seconds):
        ratings = make_uniform_ratings(spark, num_users, 2**40, 10)
        return ratings.withColumn("rated_at", timestamp_seconds(lit(epoch_seconds)))

    table = CurrentRatingsTable(spark, str(tmp_path))
    table.merge_history(make_timestamped_ratings(2000, 0))
    with traffic(spark) as shuffle_metrics:
        table.merge_history(make_timestamped_ratings(30, 1))
    assert shuffle_metrics.rows < 5000
    counts_by_timestamp = table.read().groupBy(unix_seconds("rated_at")).count()
    assert collect_sorted_rows(counts_by_timestamp) == [(0, 19_700), (1, 300)]


def test_greedy_max_coverage_does_not_reshuffle_pairs_per_iteration(spark):
    movies = spark.range(100).select(
        col("id").alias("item_id"), lit("A title").alias("title")
    )
    with traffic(spark) as shuffle_metrics:
        assert (
            len(
                collect_sorted_rows(
                    greedy_max_coverage(
                        make_uniform_ratings(spark, 1000, 100, 10), movies, picks=4
                    )
                )
            )
            == 4
        )
    assert shuffle_metrics.rows < 4 * 10_000


def test_k_core_does_not_reshuffle_pairs_per_iteration(spark):
    core = make_uniform_ratings(spark, 100, 200, 100)
    chain = [(-step, -step + offset, 3.0) for step in range(1, 4) for offset in (0, 1)]
    with traffic(spark) as shuffle_metrics:
        assert_same_rows(compute_k_core(core.union(make_df(spark, chain)), 2, 2), core)
    assert shuffle_metrics.rows < 6 * 10_000


def test_recommending_for_few_users_does_not_shuffle_candidate_items(spark):
    ratings = make_uniform_ratings(spark, 2000, 5000, 10)
    model = BaselineModel.fit(ratings)
    recommender = BaselineRecommender(model, spark.range(5000).toDF("item_id"))
    with traffic(spark) as shuffle_metrics:
        recommendations = recommender.recommend(
            model.users.filter("user_id < 3"), ratings.filter("user_id < 3")
        )
        assert len(collect_sorted_rows(recommendations)) == 15
    assert shuffle_metrics.rows < 2500
