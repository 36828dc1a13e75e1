"""Report jobs for rating statistics, prediction errors and personal recommendations.

Each reads text files, validates line counts, quarantines invalid lines under ``rejects_path``,
and optionally writes a JSON report. In ``strict`` mode, any violation fails the job instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.concurrency import run_concurrently
from ratecraft.errors import DataQualityError
from ratecraft.functions.methods import ALL_METHODS, FEATURES
from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.jobs.timing import benchmark_methods
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.evaluation import errors_from_features
from ratecraft.operators.ordering import DEFAULT_K
from ratecraft.operators.predictors import Scored
from ratecraft.operators.recommend import recommend_for_person
from ratecraft.operators.statistics import DEFAULT_THRESHOLD, rating_spread
from ratecraft.sources import reports
from ratecraft.sources.scratch import materialize
from ratecraft.sources.stores import publish
from ratecraft.sources.text import LineChecks, read_personal_list, read_ratings


def report_statistics(
    spark: SparkSession,
    ratings_path: str,
    report_path: str | None = None,
    *,
    expected_lines: int | None = None,
    rejects_path: str | None = None,
    strict: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report the spread of user and item means around the global mean."""
    checks = LineChecks(
        expected_lines, _optional_subpath(rejects_path, "rating_lines"), strict
    )
    spread = rating_spread(read_ratings(spark, ratings_path, checks), threshold)
    if report_path:
        spread = materialize(spread)
        reports.write_report(reports.statistics_document(spread), report_path)
    return spread


def report_errors(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str | None = None,
    *,
    expected_train_lines: int | None = None,
    expected_test_lines: int | None = None,
    rejects_path: str | None = None,
    strict: bool = False,
    smoothing: float = DEFAULT_SMOOTHING,
    timed_runs: int = 0,
) -> DataFrame:
    """Fit the five methods and report the mean absolute error of each on the test set.

    Test rows for cold-start users are quarantined like invalid lines. If ``timed_runs`` is set,
    each method is also benchmarked separately that many times, and the report includes the timings.
    """
    train_checks = LineChecks(
        expected_train_lines, _optional_subpath(rejects_path, "train_lines"), strict
    )
    test_checks = LineChecks(
        expected_test_lines, _optional_subpath(rejects_path, "test_lines"), strict
    )
    train, test = run_concurrently(
        spark,
        lambda: read_ratings(spark, train_path, train_checks),
        lambda: read_ratings(spark, test_path, test_checks),
    )

    features = BaselineModel.fit(train).features(test, smoothing, keep_cold_users=True)
    scored = Scored.of(test, features, *FEATURES, strict=strict)
    if rejects_path:
        scored = scored.materialized()
        publish(
            scored.cold_user_rows, _optional_subpath(rejects_path, "cold_user_rows")
        )
    errors = errors_from_features(scored.joined)
    if report_path:
        errors = materialize(errors)
        timings = (
            benchmark_methods(train, test, timed_runs, smoothing)
            if timed_runs
            else None
        )
        reports.write_report(
            reports.evaluation_document(errors, ALL_METHODS, timings), report_path
        )
    return errors


def report_recommendations(
    spark: SparkSession,
    ratings_path: str,
    personal_path: str,
    report_path: str | None = None,
    *,
    expected_rating_lines: int | None = None,
    expected_personal_lines: int | None = None,
    rejects_path: str | None = None,
    strict: bool = False,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Report the top ``k`` unrated movies from a new user's personal list.

    A user with no ratings gets no recommendations; in strict mode, this fails the job.
    """
    personal_checks = LineChecks(
        expected_personal_lines,
        _optional_subpath(rejects_path, "personal_lines"),
        strict,
    )
    rating_checks = LineChecks(
        expected_rating_lines, _optional_subpath(rejects_path, "rating_lines"), strict
    )
    personal_list, ratings = run_concurrently(
        spark,
        lambda: read_personal_list(spark, personal_path, personal_checks),
        lambda: read_ratings(spark, ratings_path, rating_checks),
    )
    if strict and personal_list.filter(col("rating").isNotNull()).isEmpty():
        raise DataQualityError(f"{personal_path} has no rated movie")

    recommendations = recommend_for_person(ratings, personal_list, k)
    if report_path:
        recommendations = materialize(recommendations)
        reports.write_report(
            reports.recommendation_document(recommendations), report_path
        )
    return recommendations


def _optional_subpath(base_dir: str | None, name: str) -> str | None:
    return f"{base_dir}/{name}" if base_dir else None
