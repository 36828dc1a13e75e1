"""Queries that compute descriptive statistics for ratings and logged durations."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.jobs.reporting import report_statistics
from ratecraft.operators import sketches, statistics, timings
from ratecraft.plans.inputs import RATING_LINES_CTES, TRAIN_CTE, load_training_ratings
from ratecraft.sources.replay import restore_lines
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table

MEANS = """
keyed AS (
    SELECT 'user' AS entity, user_id AS id, * FROM train
    UNION ALL SELECT 'item', item_id, * FROM train),
means AS (
    SELECT entity, id, count(*) AS n, avg(rating) AS mean, max(g) AS centre,
           abs(mean - centre) AS distance, max(abs(rating - g)) AS farthest
    FROM keyed, (SELECT avg(rating) AS g FROM train)
    GROUP BY entity, id)"""

SPREAD = f"""{MEANS},
spread AS (
    SELECT entity, count(id) AS entities, max(centre) AS global_mean, min(mean) AS min_mean,
           max(mean) AS max_mean, avg(mean) AS mean_of_means,
           max(farthest) < 0.5 AS all_ratings_close, max(distance) < 0.5 AS all_means_close,
           avg((distance < 0.5)::INT) AS close_ratio
    FROM (VALUES ('user'), ('item')) AS kinds(entity) LEFT JOIN means USING (entity)
    GROUP BY entity)"""


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rating files and report the spread of user and item means around the global mean."""
    output_dir = new_output_folder(spark, "rating_statistics")
    line_count = restore_lines(
        read_table(spark, data_dir, "rating_lines"), f"{output_dir}/ratings"
    )
    return report_statistics(
        spark,
        f"{output_dir}/ratings",
        f"{output_dir}/spread.json",
        expected_lines=line_count,
        rejects_path=f"{output_dir}/rejects",
    )


RATING_STATISTICS_SQL = (
    f"WITH {RATING_LINES_CTES}, train AS (FROM valid_lines), {SPREAD} FROM spread"
)


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean, the rating range and exact rating, user, item and pair counts."""
    return statistics.matrix_summary(load_training_ratings(spark, data_dir))


RATING_MATRIX_SUMMARY_SQL = f"""WITH {TRAIN_CTE}
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(DISTINCT (user_id, item_id)) AS pairs, avg(rating) AS global_mean,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM train"""


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings keyed by user."""
    return statistics.select_ratings_by(
        load_training_ratings(spark, data_dir), "user_id"
    )


USER_RATINGS_SQL = f"WITH {TRAIN_CTE} SELECT user_id, rating FROM train"


def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings keyed by item."""
    return statistics.select_ratings_by(
        load_training_ratings(spark, data_dir), "item_id"
    )


ITEM_RATINGS_SQL = f"WITH {TRAIN_CTE} SELECT item_id, rating FROM train"


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all valid ratings."""
    return statistics.global_mean(load_training_ratings(spark, data_dir))


GLOBAL_MEAN_SQL = f"WITH {TRAIN_CTE} SELECT avg(rating) AS global_mean FROM train"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct users with a valid rating."""
    return statistics.count_distinct_users(load_training_ratings(spark, data_dir))


DISTINCT_USERS_SQL = (
    f"WITH {TRAIN_CTE} SELECT count(DISTINCT user_id) AS users FROM train"
)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user."""
    return statistics.mean_ratings(load_training_ratings(spark, data_dir), "user_id")


USER_MEANS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL"""


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per item."""
    return statistics.mean_ratings(load_training_ratings(spark, data_dir), "item_id")


ITEM_MEANS_SQL = f"""WITH {TRAIN_CTE}
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL"""


def min_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest user mean and the lowest item mean."""
    return _select_rating_spread(spark, data_dir, "min_mean")


MIN_OF_MEANS_SQL = f"WITH {TRAIN_CTE}, {SPREAD} SELECT entity, min_mean FROM spread"


def max_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest user mean and the highest item mean."""
    return _select_rating_spread(spark, data_dir, "max_mean")


MAX_OF_MEANS_SQL = f"WITH {TRAIN_CTE}, {SPREAD} SELECT entity, max_mean FROM spread"


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted averages of the user means and of the item means."""
    return _select_rating_spread(spark, data_dir, "mean_of_means")


MEAN_OF_MEANS_SQL = (
    f"WITH {TRAIN_CTE}, {SPREAD} SELECT entity, mean_of_means FROM spread"
)


def all_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all ratings, and all user or item means, are close to the global mean."""
    return _select_rating_spread(
        spark, data_dir, "all_ratings_close", "all_means_close"
    )


ALL_CLOSE_SQL = f"""WITH {TRAIN_CTE}, {SPREAD}
SELECT entity, all_ratings_close, all_means_close FROM spread"""


def close_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractions of users and of items whose mean is close to the global mean."""
    return _select_rating_spread(spark, data_dir, "close_ratio")


CLOSE_RATIO_SQL = f"WITH {TRAIN_CTE}, {SPREAD} SELECT entity, close_ratio FROM spread"


def close_to_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and items whose mean differs from the global mean by less than 0.5 stars."""
    return statistics.close_to_global(load_training_ratings(spark, data_dir))


CLOSE_TO_GLOBAL_SQL = f"""WITH {TRAIN_CTE}, {MEANS}
SELECT entity, id, mean AS mean_rating, centre AS global_mean FROM means WHERE distance < 0.5"""


def closeness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closeness ratio and both all-close checks at thresholds from 0.25 to 3 stars."""
    return statistics.threshold_sweep(load_training_ratings(spark, data_dir))


CLOSENESS_THRESHOLD_SWEEP_SQL = f"""WITH {TRAIN_CTE}, {MEANS}
SELECT entity, threshold, count(*) FILTER (distance < threshold) AS close_entities,
       close_entities / count(*) AS close_ratio, max(distance) < threshold AS all_means_close,
       max(farthest) < threshold AS all_ratings_close
FROM means, (SELECT range / 4 AS threshold FROM range(1, 13))
GROUP BY entity, threshold"""


def means_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread of user and item means, bucketed by rating count."""
    return statistics.spread_by_support(load_training_ratings(spark, data_dir))


MEANS_BY_SUPPORT_SQL = f"""WITH {TRAIN_CTE}, {MEANS}
SELECT entity, (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS entities,
       sum(n)::BIGINT AS ratings, min(mean) AS min_mean, max(mean) AS max_mean,
       avg(mean) AS mean_of_means, avg((distance < 0.5)::INT) AS close_ratio
FROM means GROUP BY ALL"""


def monthly_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread of user and item means by month to detect rating drift."""
    return statistics.monthly_spread(load_training_ratings(spark, data_dir))


MONTHLY_RATING_STATISTICS_SQL = f"""WITH {TRAIN_CTE}, {MEANS},
dated AS (
    SELECT *, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM keyed WHERE rated_at IS NOT NULL)
SELECT month_start, entity, count(*) AS entities, month_mean, min(mean) AS min_mean,
       max(mean) AS max_mean, avg(mean) AS mean_of_means,
       avg((round(abs(mean - month_mean), 9) < 0.5)::INT) AS close_ratio
FROM (SELECT month_start, entity, id, avg(rating) AS mean FROM dated GROUP BY ALL)
JOIN (SELECT month_start, avg(rating) AS month_mean FROM dated GROUP BY ALL) USING (month_start)
GROUP BY ALL"""


def approx_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct users and items."""
    return sketches.monthly_audience(load_training_ratings(spark, data_dir))


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the user means and of the item means."""
    return sketches.mean_quantiles(load_training_ratings(spark, data_dir))


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and items with over 0.5% of all ratings, which can skew global statistics."""
    return sketches.find_heavy_hitters(load_training_ratings(spark, data_dir))


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and standard deviation of logged durations per run and method."""
    return timings.duration_summary(read_table(spark, data_dir, "timings"))


MEASUREMENT_SUMMARY_SQL = """
SELECT run_id, method, count(t) AS samples, min(t) AS min_micros, max(t) AS max_micros,
       avg(t) AS mean_micros, stddev_pop(t) AS stddev_micros
FROM (SELECT *, CASE WHEN isfinite(micros) THEN micros END AS t FROM timings)
GROUP BY ALL"""


def measurement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of the baseline method's mean duration to the global method's, per run."""
    return timings.duration_ratio(read_table(spark, data_dir, "timings"))


MEASUREMENT_RATIO_SQL = """
SELECT run_id, avg(micros) FILTER (isfinite(micros) AND method = 'baseline') AS baseline_micros,
       avg(micros) FILTER (isfinite(micros) AND method = 'global') AS global_micros,
       baseline_micros / nullif(global_micros, 0) AS ratio
FROM timings GROUP BY run_id"""


def _select_rating_spread(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return statistics.rating_spread(load_training_ratings(spark, data_dir)).select(
        "entity", *columns
    )
