"""Queries that predict ratings with the five methods and compute their intermediate features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.functions import scale
from ratecraft.jobs.serving import set_aside_cold_users
from ratecraft.operators import predictors
from ratecraft.operators.baseline import normalized_ratings
from ratecraft.plans.inputs import (
    DEVIATION_SQL,
    FIT_CTES,
    SCALE_SQL,
    SCORED_TEST_CTES,
    TRAIN_CTE,
    fit_baseline_model,
    held_out,
    load_training_ratings,
)
from ratecraft.sources.scratch import new_output_folder

PREDICTIONS = (
    f"WITH {SCORED_TEST_CTES} SELECT user_id, item_id, rating, prediction FROM scored"
)


def normalized_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from the user mean, normalized by its scale factor."""
    return normalized_ratings(load_training_ratings(spark, data_dir))


NORMALIZED_DEVIATION_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES}
SELECT user_id, item_id, rating, m AS user_mean, {SCALE_SQL} AS scale, {DEVIATION_SQL} AS deviation
FROM train JOIN users USING (user_id)"""


def rating_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's scale factor: the distance from user mean to the min or max rating."""
    return normalized_ratings(load_training_ratings(spark, data_dir)).drop("deviation")


RATING_SCALE_SQL = f"SELECT * EXCLUDE (deviation) FROM ({NORMALIZED_DEVIATION_SQL})"


def item_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean normalized deviation, with and without smoothing."""
    items = fit_baseline_model(spark, data_dir).item_features()
    return items.select(
        "item_id",
        col("item_ratings").alias("ratings"),
        col("item_deviation").alias("deviation"),
        "smoothed_deviation",
    )


ITEM_DEVIATION_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES}
SELECT item_id, item_rows AS ratings, plain AS deviation, smoothed AS smoothed_deviation
FROM items"""


def item_deviation_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's smoothed deviation and its difference from the unsmoothed value."""
    shift = col("smoothed_deviation") - col("deviation")
    return item_deviation(spark, data_dir).withColumn("shift", shift).drop("deviation")


ITEM_DEVIATION_SMOOTHED_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES}
SELECT item_id, item_rows AS ratings, smoothed AS smoothed_deviation, smoothed - plain AS shift
FROM items"""


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item's deviation to a star rating, using the global mean as the user mean."""
    model = fit_baseline_model(spark, data_dir)
    stars = scale.denormalize(col("item_deviation"), model.global_mean())
    return model.item_features().select(
        "item_id", "item_deviation", stars.alias("stars")
    )


DENORMALIZE_SQL = f"""WITH {TRAIN_CTE}, {FIT_CTES}
SELECT item_id, plain AS item_deviation, g + plain * if(plain > 0, 5 - g, g - 1) AS stars
FROM items, totals"""


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user mean and item deviation to the test ratings, excluding cold-start users."""
    scored = predictors.baseline_features(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )
    return _exclude_cold_start_users(spark, scored)


BASELINE_FEATURES_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT user_id, item_id, rating, m AS user_mean, plain AS item_deviation FROM features"""


def predict_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating using the global mean."""
    return predictors.predict_global_mean(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )


PREDICT_GLOBAL_MEAN_SQL = (
    f"WITH {SCORED_TEST_CTES} SELECT test.*, g AS prediction FROM test, totals"
)


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating using the item mean, falling back to the global mean."""
    return predictors.predict_item_mean(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )


PREDICT_ITEM_MEAN_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT test.*, coalesce(item_mean, g) AS prediction
FROM test LEFT JOIN items USING (item_id), totals"""


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using the user mean, excluding cold-start users."""
    scored = predictors.predict_user_mean(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )
    return _exclude_cold_start_users(spark, scored)


PREDICT_USER_MEAN_SQL = f"{PREDICTIONS} WHERE method = 'user'"


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using the user mean and item deviation, excluding cold-start users."""
    scored = predictors.predict_baseline(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )
    return _exclude_cold_start_users(spark, scored)


PREDICT_BASELINE_SQL = f"{PREDICTIONS} WHERE method = 'baseline'"


def predict_baseline_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings using the baseline, shrinking the deviations of rarely rated items."""
    scored = predictors.predict_baseline(
        fit_baseline_model(spark, data_dir),
        held_out(spark, data_dir),
        scale.DEFAULT_SMOOTHING,
    )
    return _exclude_cold_start_users(spark, scored)


PREDICT_BASELINE_SMOOTHED_SQL = f"{PREDICTIONS} WHERE method = 'smoothed'"


def _exclude_cold_start_users(
    spark: SparkSession, scored: predictors.Scored
) -> DataFrame:
    return set_aside_cold_users(scored, new_output_folder(spark, "scored_rows"))
