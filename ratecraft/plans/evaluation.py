"""Queries that evaluate, compare and tune the prediction methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.concurrency import run_concurrently
from ratecraft.functions.methods import UNSMOOTHED_METHODS
from ratecraft.jobs.reporting import report_errors
from ratecraft.operators import evaluation, tuning, validation
from ratecraft.operators.predictors import predict_baseline
from ratecraft.plans.inputs import (
    DEVIATION_SQL,
    FIT_CTES,
    PREDICTION_SQL,
    RATING_LINES_CTES,
    SCORING_CTES,
    SCORED_TEST_CTES,
    TRAIN_CTE,
    fit_baseline_model,
    held_out,
    load_training_ratings,
)
from ratecraft.sources import reports
from ratecraft.sources.replay import restore_lines
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table

# Scores each split in "tested" using a model fitted on the "trained" rows with the same "part".
ERRORS_BY_PART = f"""
totals AS (SELECT part, avg(rating) AS g, count(DISTINCT user_id) AS u FROM trained GROUP BY ALL),
users AS (SELECT part, user_id, avg(rating) AS m FROM trained GROUP BY ALL),
items AS (
    SELECT part, item_id, count(*) AS n, avg(rating) AS item_mean, sum({DEVIATION_SQL}) AS z
    FROM trained JOIN users USING (part, user_id) GROUP BY ALL),
features AS (
    SELECT *, if(method = 'smoothed', (z + 0.0013e0) / (n + 0.0013e0 * u), z / n) AS d
    FROM tested JOIN users USING (part, user_id) LEFT JOIN items USING (part, item_id)
    JOIN totals USING (part),
    (VALUES ('global'), ('user'), ('item'), ('baseline'), ('smoothed')) AS methods(method)),
errors AS (
    SELECT part, method, count(*) AS scored_rows,
           avg(abs(rating - CASE method WHEN 'global' THEN g WHEN 'user' THEN m
                   WHEN 'item' THEN coalesce(item_mean, g) ELSE {PREDICTION_SQL} END)) AS mae
    FROM features GROUP BY ALL)"""

PLAIN_ERRORS = """count(*) FILTER (method = 'global') AS scored_rows,
       avg(miss) FILTER (method = 'global') AS mae_global,
       avg(miss) FILTER (method = 'user') AS mae_user,
       avg(miss) FILTER (method = 'item') AS mae_item,
       avg(miss) FILTER (method = 'baseline') AS mae_baseline"""


def evaluate_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all five methods from the training and test files and write an MAE report."""
    output_dir = new_output_folder(spark, "evaluate_predictors")
    lines = read_table(spark, data_dir, "rating_lines")
    train_line_count, test_line_count = run_concurrently(
        spark,
        lambda: restore_lines(
            lines.filter(col("folder") == "train"), f"{output_dir}/train"
        ),
        lambda: restore_lines(
            lines.filter(col("folder") == "test"), f"{output_dir}/test"
        ),
    )
    return report_errors(
        spark,
        f"{output_dir}/train",
        f"{output_dir}/test",
        f"{output_dir}/errors.json",
        expected_train_lines=train_line_count,
        expected_test_lines=test_line_count,
        rejects_path=f"{output_dir}/rejects",
    )


EVALUATE_PREDICTORS_SQL = f"""WITH {RATING_LINES_CTES},
train AS (FROM valid_lines WHERE folder = 'train'),
test AS (SELECT user_id, item_id, rating FROM valid_lines WHERE folder = 'test'), {FIT_CTES}, {SCORING_CTES}
SELECT method, count(miss) AS scored_rows,
       (SELECT count(*) FROM test) - count(miss) AS cold_user_rows, avg(miss) AS mae
FROM methods LEFT JOIN scored USING (method) GROUP BY method"""


def json_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full error and timing report as JSON and return one row per leaf value."""
    errors = evaluation.method_errors(
        fit_baseline_model(spark, data_dir),
        held_out(spark, data_dir),
        UNSMOOTHED_METHODS,
    )
    timings = read_table(spark, data_dir, "timings")
    document = reports.evaluation_document(errors, UNSMOOTHED_METHODS, timings)
    path = f"{new_output_folder(spark, 'predictor_report')}/report.json"
    reports.write_report(document, path)
    return reports.report_leaves(reports.read_report(spark, path, document.schema))


JSON_REPORT_SINK_SQL = f"""WITH {SCORED_TEST_CTES},
names(method, name) AS (
    VALUES ('global', 'Global'), ('user', 'PerUser'), ('item', 'PerItem'),
           ('baseline', 'Baseline')),
durations AS (
    SELECT name, min(micros) AS "min", max(micros) AS "max", avg(micros) AS average,
           stddev_pop(micros) AS stddev
    FROM names LEFT JOIN (FROM timings WHERE isfinite(micros)) USING (method) GROUP BY name)
SELECT 'Q3.1.4/Mae' || name || 'Method' AS path, avg(miss) AS value
FROM names LEFT JOIN scored USING (method) GROUP BY name
UNION ALL
SELECT 'Q3.1.5/DurationInMicrosecFor' || name || 'Method/' || leaf, value
FROM durations UNPIVOT INCLUDE NULLS (value FOR leaf IN ("min", "max", average, stddev))
UNION ALL
SELECT 'Q3.1.5/RatioBetweenBaselineMethodAndGlobalMethod',
       max(average) FILTER (name = 'Baseline') / nullif(max(average) FILTER (name = 'Global'), 0)
FROM durations"""


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the baseline predictions."""
    scored = predict_baseline(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )
    return evaluation.mean_absolute_error(scored.rows)


MAE_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT count(*) AS scored_rows, avg(miss) AS mae FROM scored WHERE method = 'baseline'"""


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test ratings to baseline predictions on user and item, and add the absolute error."""
    test = held_out(spark, data_dir)
    predictions = predict_baseline(
        fit_baseline_model(spark, data_dir), test.drop("rating")
    ).rows
    return evaluation.align_predictions(test, predictions)


ALIGN_PREDICTIONS_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT test.*, prediction, abs(prediction - test.rating) AS abs_error
FROM test JOIN scored USING (user_id, item_id) WHERE method = 'baseline'"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's MAE, bucketed by user and item rating counts."""
    return evaluation.error_by_support(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


ERROR_BY_SUPPORT_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT (2 ** floor(log2(user_rows)))::BIGINT AS user_band,
       coalesce(2 ** floor(log2(item_rows)), 0)::BIGINT AS item_band, {PLAIN_ERRORS}
FROM scored GROUP BY ALL"""


def best_method_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's MAE per method and the method with the lowest MAE."""
    return evaluation.best_method_per_user(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


BEST_METHOD_PER_USER_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT *, CASE round(least(mae_global, mae_user, mae_item, mae_baseline), 9)
          WHEN round(mae_global, 9) THEN 'global' WHEN round(mae_user, 9) THEN 'user'
          WHEN round(mae_item, 9) THEN 'item' ELSE 'baseline' END AS best_method
FROM (SELECT user_id, {PLAIN_ERRORS} FROM scored GROUP BY ALL)"""


def compare_predictors_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline with each other method by paired per-user MAE, with standard errors."""
    return evaluation.paired_comparison(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


COMPARE_PREDICTORS_PAIRED_SQL = f"""WITH {SCORED_TEST_CTES},
errors AS (SELECT user_id, method, avg(miss) AS mae FROM scored GROUP BY ALL),
gaps AS (
    SELECT other.method, other.mae - own.mae AS gap
    FROM errors AS other JOIN errors AS own USING (user_id) WHERE own.method = 'baseline')
SELECT method, count(gap) AS users, avg(gap) AS mean_gap,
       stddev_samp(gap) / sqrt(count(gap)) AS standard_error,
       count(*) FILTER (gap > 1e-9) AS baseline_wins,
       count(*) FILTER (gap < -1e-9) AS baseline_losses
FROM methods LEFT JOIN gaps USING (method) WHERE method <> 'baseline' GROUP BY method"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each method's mean predicted and actual ratings, grouped by predicted stars."""
    return evaluation.calibration(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


PREDICTION_CALIBRATION_SQL = f"""WITH {SCORED_TEST_CTES}
SELECT method, round(round(prediction, 9))::INT AS stars, count(*) AS scored_rows,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, avg(miss) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM scored WHERE method <> 'smoothed' GROUP BY ALL"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's mean per-user NDCG@5 on the test set."""
    return evaluation.ranking_quality(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


RANKING_QUALITY_SQL = f"""WITH {SCORED_TEST_CTES},
pairs AS (
    SELECT method, user_id, item_id, round(prediction, 9) AS score, avg(rating) AS gain
    FROM scored GROUP BY ALL),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, item_id) AS given,
           row_number() OVER (PARTITION BY method, user_id ORDER BY gain DESC) AS ideal
    FROM pairs),
qualities AS (
    SELECT method, sum(gain / log2(given + 1)) FILTER (given <= 5)
                   / sum(gain / log2(ideal + 1)) FILTER (ideal <= 5) AS quality
    FROM ranked GROUP BY method, user_id HAVING count(*) > 5)
SELECT method, count(quality) AS users, avg(quality) AS ndcg
FROM methods LEFT JOIN qualities USING (method) GROUP BY method"""


def sampled_predictor_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each method's error and its uncertainty from a 10% random sample of the test set."""
    return evaluation.sampled_errors(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


def cross_validate_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of all five methods using 5-fold cross-validation."""
    return validation.cross_validate(load_training_ratings(spark, data_dir))


CROSS_VALIDATE_PREDICTORS_SQL = f"""WITH {TRAIN_CTE},
tested AS (
    SELECT *, (('0x' || md5('5:' || user_id || ':' || item_id)[:8])::BIGINT % 5)::INT AS part
    FROM train),
trained AS (SELECT tested.* REPLACE (range::INT AS part) FROM tested, range(5) WHERE part <> range),
{ERRORS_BY_PART}
SELECT part AS fold, method, scored_rows, mae FROM errors"""


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the methods by quarter, refitting on all earlier quarters each time."""
    return validation.backtest(load_training_ratings(spark, data_dir))


TEMPORAL_BACKTEST_SQL = f"""WITH {TRAIN_CTE},
tested AS (
    SELECT *, date_trunc('quarter', rated_at AT TIME ZONE 'UTC')::DATE AS part
    FROM train WHERE rated_at IS NOT NULL),
trained AS (
    SELECT tested.* REPLACE (later AS part)
    FROM tested JOIN (SELECT DISTINCT part AS later FROM tested) ON part < later),
{ERRORS_BY_PART}
SELECT part AS quarter_start, method, scored_rows, mae FROM errors WHERE method <> 'smoothed'"""


def leave_one_out_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's leave-one-out MAE, holding out one user-item pair at a time."""
    return validation.leave_one_out(load_training_ratings(spark, data_dir))


LEAVE_ONE_OUT_ERROR_SQL = f"""WITH {TRAIN_CTE},
normalized AS (
    SELECT user_id, item_id, rating, {DEVIATION_SQL} AS z
    FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS m FROM train)),
features AS (
    SELECT rating, avg(rating) OVER other_pairs AS g, avg(rating) OVER other_items AS m,
           avg(rating) OVER other_users AS item_mean, avg(z) OVER other_users AS d
    FROM normalized
    WINDOW other_pairs AS (ORDER BY user_id, item_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
           other_items AS (PARTITION BY user_id ORDER BY item_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
           other_users AS (PARTITION BY item_id ORDER BY user_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT unnest(['global', 'user', 'item', 'baseline']) AS method, count(*) AS scored_rows,
       unnest([avg(abs(g - rating)), avg(abs(m - rating)),
               avg(abs(coalesce(item_mean, g) - rating)), avg(abs({PREDICTION_SQL} - rating))]) AS mae
FROM features WHERE m IS NOT NULL"""


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline MAE for each smoothing value, overall and on rarely rated items."""
    return tuning.smoothing_sweep(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


SMOOTHING_SWEEP_SQL = f"""WITH {SCORED_TEST_CTES},
constants(smoothing) AS (VALUES (0e0), (1e-5), (1e-4), (1.3e-3), (1e-2), (1e-1)),
misses AS (
    SELECT smoothing, item_rows, (z + smoothing) / (item_rows + smoothing * u) AS d,
           abs({PREDICTION_SQL} - rating) AS miss
    FROM features, constants)
SELECT smoothing, count(miss) AS scored_rows, avg(miss) AS mae,
       avg(miss) FILTER (item_rows <= 5) AS rare_item_mae
FROM constants LEFT JOIN misses USING (smoothing) GROUP BY smoothing"""


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smoothing value that minimizes test MAE; the default suits only one dataset size."""
    return tuning.tune_smoothing(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir)
    )


def blend_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear blend of three methods on even user ids and evaluate it on odd ones."""
    is_fit_row = col("user_id") % 2 == 0
    return tuning.fit_blend(
        fit_baseline_model(spark, data_dir), held_out(spark, data_dir), is_fit_row
    )
