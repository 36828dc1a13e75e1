"""Data quality queries. Failed checks are reported in the result and never raise an exception."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.jobs.loading import quarantine_ratings
from ratecraft.operators import checks
from ratecraft.operators.joins import union_with_label
from ratecraft.plans.inputs import (
    DEVIATION_SQL,
    PREDICTION_SQL,
    TEST_CTE,
    TRAIN_CTE,
    held_out,
    load_training_ratings,
)
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table

SCREENED = f"""
screenings(screening) AS (VALUES ('raw'), ('usable')),
screened AS (
    SELECT *, avg(rating) OVER (PARTITION BY screening, user_id) AS m,
           avg(rating) OVER (PARTITION BY screening) AS g, {DEVIATION_SQL} AS z
    FROM ratings, screenings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
      AND (screening = 'raw' OR rating BETWEEN 1 AND 5))"""


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each rating file's line count matches the count declared by its sender."""
    lines = read_table(spark, data_dir, "rating_lines")
    return checks.reconcile_line_counts(
        lines, read_table(spark, data_dir, "rating_files")
    )


CHECK_ROW_COUNT_SQL = """
SELECT file_id, count(line) AS observed, declared_lines AS expected,
       count(line) IS NOT DISTINCT FROM declared_lines AS passed
FROM rating_lines FULL JOIN rating_files USING (file_id) GROUP BY file_id, declared_lines"""


def check_user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test users with no ratings in the training set."""
    return checks.uncovered_users(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )


CHECK_USER_COVERAGE_SQL = f"""WITH {TRAIN_CTE}, {TEST_CTE}
SELECT user_id, count(*) AS test_rows, count(DISTINCT item_id) AS test_items
FROM test ANTI JOIN train USING (user_id) GROUP BY ALL"""


def check_deviation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that normalized deviations are in [-1, 1] for both raw and validated ratings."""
    variants = checks.build_screening_variants(read_table(spark, data_dir, "ratings"))
    return union_with_label(
        "screening",
        {name: checks.deviation_range(train) for name, train in variants.items()},
    )


CHECK_DEVIATION_RANGE_SQL = f"""WITH {SCREENED}
SELECT screening, count(rating) AS checked_rows, count(rating) - count(z) AS undefined_rows,
       count(*) FILTER (abs(z) > 1 + 1e-9) AS out_of_range, min(z) AS min_deviation,
       max(z) AS max_deviation, undefined_rows + out_of_range = 0 AS passed
FROM screenings LEFT JOIN screened USING (screening) GROUP BY screening"""


def check_prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that baseline predictions are in [1, 5] for both raw and validated training data."""
    variants = checks.build_screening_variants(read_table(spark, data_dir, "ratings"))
    test = held_out(spark, data_dir)
    results = {
        name: checks.prediction_range(train, test) for name, train in variants.items()
    }
    return union_with_label("screening", results)


CHECK_PREDICTION_RANGE_SQL = f"""WITH {TEST_CTE}, {SCREENED},
predictions AS (
    SELECT screening, {PREDICTION_SQL} AS p
    FROM test JOIN (SELECT DISTINCT screening, user_id, m, g FROM screened) USING (user_id)
    LEFT JOIN (SELECT screening, item_id, avg(z) AS d FROM screened GROUP BY ALL)
        USING (screening, item_id))
SELECT screening, count(p) AS checked_rows, count(*) FILTER (p < 1 - 1e-9) AS below_range,
       count(*) FILTER (p > 5 + 1e-9) AS above_range, min(p) AS min_prediction,
       max(p) AS max_prediction, below_range + above_range = 0 AS passed
FROM screenings LEFT JOIN predictions USING (screening) GROUP BY screening"""


def check_unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate user-item pairs within the training set or the test set."""
    datasets = {
        "train": load_training_ratings(spark, data_dir),
        "test": held_out(spark, data_dir),
    }
    return union_with_label(
        "dataset",
        {name: checks.find_duplicate_pairs(df) for name, df in datasets.items()},
    )


CHECK_UNIQUE_PAIRS_SQL = f"""WITH {TRAIN_CTE}, {TEST_CTE}
SELECT dataset, user_id, item_id, count(*) AS occurrences, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM (SELECT 'train' AS dataset, * EXCLUDE (rated_at) FROM train
      UNION ALL SELECT 'test', * FROM test)
GROUP BY ALL HAVING occurrences > 1"""


def check_normalization_preserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that normalizing raw ratings into deviations drops no rows or items."""
    return checks.check_normalization_completeness(
        read_table(spark, data_dir, "ratings")
    )


CHECK_NORMALIZATION_PRESERVES_SQL = f"""WITH {TRAIN_CTE}
SELECT *, observed = expected AS passed
FROM (VALUES ('rows_preserved', (SELECT count(*) FROM train), (SELECT count(*) FROM ratings)),
             ('items_preserved', (SELECT count(DISTINCT item_id) FROM train),
                                 (SELECT count(DISTINCT item_id) FROM ratings))
     ) AS counts(check_name, observed, expected)"""


def check_rows_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the normalization join preserves the row count of valid ratings."""
    results = checks.check_normalization_completeness(
        load_training_ratings(spark, data_dir)
    )
    return results.filter(col("check_name") == "rows_preserved")


NORMALIZED = (
    "train JOIN (SELECT user_id, avg(rating) FROM train GROUP BY ALL) USING (user_id)"
)

CHECK_ROWS_PRESERVED_SQL = f"""WITH {TRAIN_CTE}
SELECT 'rows_preserved' AS check_name, *, observed = expected AS passed
FROM (SELECT count(*) AS observed FROM {NORMALIZED}), (SELECT count(*) AS expected FROM train)"""


def check_items_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the normalization join preserves every item with a valid rating."""
    results = checks.check_normalization_completeness(
        load_training_ratings(spark, data_dir)
    )
    return results.filter(col("check_name") == "items_preserved")


CHECK_ITEMS_PRESERVED_SQL = f"""WITH {TRAIN_CTE}
SELECT 'items_preserved' AS check_name, *, observed = expected AS passed
FROM (SELECT count(DISTINCT item_id) AS observed FROM {NORMALIZED}),
     (SELECT count(DISTINCT item_id) AS expected FROM train)"""


def check_cold_item_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that rows with known items and rows with cold-start items add up to the test set."""
    return checks.cold_item_accounting(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )


CHECK_COLD_ITEM_ACCOUNTING_SQL = f"""WITH {TRAIN_CTE}, {TEST_CTE}
SELECT count(*) AS test_rows, count(*) FILTER (has_user AND has_item) AS matched_rows,
       count(*) FILTER (has_user AND NOT has_item) AS cold_item_rows,
       count(*) FILTER (NOT has_user) AS cold_user_rows, cold_user_rows = 0 AS passed
FROM (SELECT user_id IN (SELECT user_id FROM train) AS has_user,
             item_id IN (SELECT item_id FROM train) AS has_item FROM test)"""


def check_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test rows by validation status and quarantine invalid rows."""
    datasets = {
        "train": read_table(spark, data_dir, "ratings"),
        "test": read_table(spark, data_dir, "test_ratings"),
    }
    return quarantine_ratings(datasets, new_output_folder(spark, "quarantined_ratings"))


CHECK_RATING_VALUES_SQL = """
SELECT dataset,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN item_id IS NULL THEN 'no_item'
            WHEN rating IS NULL THEN 'no_rating' WHEN isnan(rating) THEN 'not_a_number'
            WHEN rating < 1 THEN 'below_range' WHEN rating > 5 THEN 'above_range'
            ELSE 'usable' END AS status,
       count(*) AS row_count
FROM (SELECT 'train' AS dataset, * FROM ratings UNION ALL SELECT 'test', * FROM test_ratings)
GROUP BY ALL"""


def check_train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-item pairs in both train and test. This leakage understates the test error."""
    return checks.train_test_overlap(
        load_training_ratings(spark, data_dir), held_out(spark, data_dir)
    )


CHECK_TRAIN_TEST_OVERLAP_SQL = f"""WITH {TRAIN_CTE}, {TEST_CTE}
SELECT user_id, item_id, len(trained) AS train_rows, len(tested) AS test_rows,
       list_has_any(trained, tested) AS same_rating
FROM (SELECT user_id, item_id, list(rating) AS trained FROM train GROUP BY ALL)
JOIN (SELECT user_id, item_id, list(rating) AS tested FROM test GROUP BY ALL)
    USING (user_id, item_id)"""


def check_personal_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each new user rated at least 20 movies and has no out-of-range ratings."""
    personal_lists = read_table(spark, data_dir, "personal_lists")
    return checks.personal_list_quality(
        personal_lists, read_table(spark, data_dir, "movies")
    )


CHECK_PERSONAL_LISTS_SQL = """
SELECT user_id, count(DISTINCT item_id) FILTER (rating BETWEEN 1 AND 5) AS rated_items,
       count(DISTINCT item_id) FILTER (coalesce(rating BETWEEN 1 AND 5, true)) - rated_items
           AS unrated_items,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS invalid_rows,
       count(DISTINCT item_id) FILTER (movies.item_id IS NULL) AS unknown_items,
       rated_items >= 20 AND invalid_rows = 0 AS passed
FROM personal_lists LEFT JOIN movies USING (item_id) GROUP BY user_id"""
