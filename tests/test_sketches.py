"""Tests that estimates stay within their error bounds when cardinality exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from ratecraft.operators import sketches
from tests.brute_force import group_by_key
from tests.support import collect_sorted_rows

ROWS = 120_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings with item 0 in a third of the rows and users -1, -2, -3 in 0.51%, 0.39%, 2%."""
    row_id = col("id")
    bucket = row_id % 10_000
    hot_user_id = when(bucket < 51, -1).when(bucket < 90, -2).when(bucket < 290, -3)
    return spark.range(0, ROWS, numPartitions=5).select(
        hot_user_id.otherwise(pmod(xxhash64(row_id), lit(60_000))).alias("user_id"),
        when(row_id % 3 == 0, 0).otherwise(2**40 + row_id % 20_011).alias("item_id"),
        (1 + pmod(F.hash(row_id), lit(4001)) / 1000).alias("rating"),
        when(row_id % 50 > 0, timestamp_seconds(1_700_000_000 + row_id * 100)).alias(
            "rated_at"
        ),
    )


@pytest.fixture(scope="module")
def rows(ratings):
    return ratings.toArrow().to_pylist()


def test_find_heavy_hitters(ratings, rows):
    actual = collect_sorted_rows(sketches.find_heavy_hitters(ratings))
    assert [row[:2] for row in actual] == [("item", 0), ("user", -3), ("user", -1)]
    for entity, key, estimate, total in actual:
        exact = Counter(row[f"{entity}_id"] for row in rows)[key]
        assert total == ROWS and abs(estimate - exact) <= 0.0005 * ROWS


def test_mean_quantiles(ratings, rows):
    actual = collect_sorted_rows(sketches.mean_quantiles(ratings))
    assert len(actual) == 14
    for entity, quantiles in group_by_key((row[0], row[1:]) for row in actual).items():
        ratings_by_key = group_by_key(
            (row[f"{entity}_id"], row["rating"]) for row in rows
        )
        means = sorted(map(fmean, ratings_by_key.values()))
        for percentile, num_entities, value in quantiles:
            lower_rank = bisect_left(means, value - 1e-9)
            upper_rank = bisect_right(means, value + 1e-9)
            assert num_entities == len(means) and lower_rank < upper_rank
            assert (
                lower_rank / num_entities - 0.001
                <= percentile / 100
                <= upper_rank / num_entities + 0.001
            )


def test_monthly_audience(ratings, rows):
    rows_by_month = group_by_key(
        (r["rated_at"].date().replace(day=1), r) for r in rows if r["rated_at"]
    )
    actual = collect_sorted_rows(sketches.monthly_audience(ratings))
    assert [row[:2] for row in actual] == [
        (month, len(rows_by_month[month])) for month in sorted(rows_by_month)
    ]
    cumulative_rows = []
    for month, _, *estimates in actual:
        cumulative_rows += rows_by_month[month]
        exact = [
            len({row[key] for row in period_rows})
            for period_rows in (rows_by_month[month], cumulative_rows)
            for key in ("user_id", "item_id")
        ]
        assert estimates == pytest.approx(exact, rel=0.03)
