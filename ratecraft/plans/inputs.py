"""Validated inputs shared by the queries, as DataFrames and as SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.screening import RATING_COLUMNS, parse_personal_lines, usable
from ratecraft.sources.tables import read_table


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training ratings, including ``rated_at``."""
    return usable(read_table(spark, data_dir, "ratings"))


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test ratings."""
    return usable(read_table(spark, data_dir, "test_ratings")).select(RATING_COLUMNS)


def fit_baseline_model(spark: SparkSession, data_dir: str) -> BaselineModel:
    """Fit the baseline model on the training ratings."""
    return BaselineModel.fit(load_training_ratings(spark, data_dir))


def load_personal_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of a single new user's movie list."""
    parsed = parse_personal_lines(read_table(spark, data_dir, "personal_lines"))
    return parsed.filter(col("reason").isNull()).select("item_id", "title", "rating")


VALID_RATING_SQL = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5"
)

# Aliases in these expressions: m is the user mean, d the item deviation and g the global mean.
SCALE_SQL = "CASE WHEN rating > m THEN 5 - m WHEN rating < m THEN m - 1 ELSE 1 END"
DEVIATION_SQL = f"(rating - m) / nullif({SCALE_SQL}, 0)"
PREDICTION_SQL = "coalesce(m + d * CASE WHEN d > 0 THEN 5 - m ELSE m - 1 END, g)"

TRAIN_CTE = f"train AS (SELECT * FROM ratings WHERE {VALID_RATING_SQL})"
TEST_CTE = f"test AS (SELECT user_id, item_id, rating FROM test_ratings WHERE {VALID_RATING_SQL})"
RATE_EVENTS_CTE = f"rated AS (SELECT DISTINCT * FROM rating_feed WHERE action = 'rate' AND {VALID_RATING_SQL})"

FIT_CTES = f"""
totals AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM train),
users AS (SELECT user_id, count(*) AS user_rows, avg(rating) AS m FROM train GROUP BY ALL),
items AS (
    SELECT item_id, count(*) AS item_rows, avg(rating) AS item_mean, sum({DEVIATION_SQL}) AS z,
           z / item_rows AS plain, (z + 0.0013e0) / (item_rows + 0.0013e0 * max(u)) AS smoothed
    FROM train JOIN users USING (user_id), totals
    GROUP BY item_id)"""

SCORING_CTES = f"""
features AS (
    SELECT * FROM test JOIN users USING (user_id) LEFT JOIN items USING (item_id), totals),
methods(method) AS (VALUES ('global'), ('user'), ('item'), ('baseline'), ('smoothed')),
scored AS (
    SELECT *, CASE method WHEN 'smoothed' THEN smoothed ELSE plain END AS d,
           CASE method WHEN 'global' THEN g WHEN 'user' THEN m
                       WHEN 'item' THEN coalesce(item_mean, g) ELSE {PREDICTION_SQL} END AS prediction,
           abs(prediction - rating) AS miss
    FROM features, methods)"""

SCORED_TEST_CTES = f"{TRAIN_CTE}, {TEST_CTE}, {FIT_CTES}, {SCORING_CTES}"

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
TRIMMED_FIELD_SQL = r"regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

RATING_LINES_CTES = f"""
parsed AS (
    SELECT *,
           CASE WHEN f[1] SIMILAR TO {INTEGER_PATTERN} THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN f[2] SIMILAR TO {INTEGER_PATTERN} THEN try_cast(f[2] AS BIGINT) END AS item_id,
           CASE WHEN f[3] SIMILAR TO {DECIMAL_PATTERN} THEN try_cast(f[3] AS DOUBLE) END AS rating
    FROM (SELECT *, [{TRIMMED_FIELD_SQL} FOR field IN split(line, chr(9))] AS f FROM rating_lines)),
valid_lines AS (SELECT * FROM parsed WHERE {VALID_RATING_SQL})"""

PERSONAL_LINES_CTES = f"""
personal AS (
    SELECT CASE WHEN f[1] SIMILAR TO {INTEGER_PATTERN} THEN try_cast(f[1] AS BIGINT) END AS item_id,
           f[2] AS title,
           CASE WHEN f[3] SIMILAR TO {DECIMAL_PATTERN} THEN try_cast(f[3] AS DOUBLE) END AS rating
    FROM (SELECT [{TRIMMED_FIELD_SQL} FOR field IN split(rtrim(line, ','), ',')] AS f
          FROM personal_lines)
    WHERE item_id IS NOT NULL AND (len(f) = 2 OR len(f) = 3 AND rating BETWEEN 1 AND 5))"""
