"""Data quality checks. Each returns its results; ``enforce_checks`` raises on failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ratecraft.errors import DataQualityError
from ratecraft.functions.comparison import TIE_WIDTH
from ratecraft.functions.methods import prediction
from ratecraft.functions.scale import MAX_RATING, MIN_RATING
from ratecraft.functions.validity import has_ids, is_finite, is_in_rating_range
from ratecraft.operators.baseline import BaselineModel, normalized_ratings
from ratecraft.operators.grouping import aggregate_by_key
from ratecraft.operators.joins import salted_lookup_join, union_with_label
from ratecraft.operators.screening import PAIR_KEYS, RATING_COLUMNS, usable

MIN_PERSONAL_RATINGS = 20


def enforce_checks(results: DataFrame) -> None:
    """Raise if any row has ``passed`` false. Without that column, every row is a violation."""
    failures = (
        results.filter(~col("passed")) if "passed" in results.columns else results
    )
    if failure := failures.first():
        raise DataQualityError(f"check failed: {failure.asDict()}")


def reconcile_line_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare the line count per ``file_id`` with the manifest's ``declared_lines``."""
    observed = lines.groupBy("file_id").agg(count("*").alias("observed"))
    expected = manifest.select("file_id", col("declared_lines").alias("expected"))
    counts = observed.join(expected, "file_id", "full").fillna({"observed": 0})
    return counts.withColumn("passed", col("observed").eqNullSafe(col("expected")))


def uncovered_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return test users with no training ratings, whom the user-based methods cannot score."""
    test_users = test.groupBy("user_id").agg(
        count("*").alias("test_rows"), count_distinct("item_id").alias("test_items")
    )
    return test_users.join(train.select("user_id").distinct(), "user_id", "left_anti")


def cold_item_accounting(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return a one-row breakdown of test rows by whether user and item were seen in training."""
    df = test
    for entity in ("user", "item"):
        train_ids = (
            train.select(f"{entity}_id")
            .distinct()
            .withColumn(f"has_{entity}", lit(True))
        )
        df = salted_lookup_join(df, train_ids, f"{entity}_id", "left", source=test)
    has_user = col("has_user").isNotNull()
    has_item = col("has_item").isNotNull()
    counts = df.agg(
        count("*").alias("test_rows"),
        count_if(has_user & has_item).alias("matched_rows"),
        count_if(has_user & ~has_item).alias("cold_item_rows"),
        count_if(~has_user).alias("cold_user_rows"),
    )
    scored_count = col("matched_rows") + col("cold_item_rows")
    return counts.withColumn("passed", scored_count == col("test_rows"))


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return user-item pairs with more than one rating, with their min and max rating."""
    pairs = ratings.groupBy(PAIR_KEYS).agg(
        count("*").alias("occurrences"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return pairs.filter(col("occurrences") > 1)


def train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return user-item pairs present in both splits, flagging those with a matching rating."""
    splits = {
        "train": train.select(RATING_COLUMNS),
        "test": test.select(RATING_COLUMNS),
    }
    in_both = (col("train_rows") > 0) & (col("test_rows") > 0)

    def count_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(RATING_COLUMNS)
            .agg(
                *(
                    count_if(col("dataset") == name).alias(f"{name}_rows")
                    for name in splits
                )
            )
            .groupBy(PAIR_KEYS)
            .agg(
                *(F.sum(f"{name}_rows").alias(f"{name}_rows") for name in splits),
                bool_or(in_both).alias("same_rating"),
            )
        )

    return aggregate_by_key(
        union_with_label("dataset", splits), PAIR_KEYS, count_rows
    ).filter(in_both)


def build_screening_variants(raw_ratings: DataFrame) -> dict[str, DataFrame]:
    """Build training sets of all finite ratings (``'raw'``) and in-range ones (``'usable'``)."""
    finite = raw_ratings.filter(has_ids() & is_finite(col("rating")))
    return {"raw": finite, "usable": usable(raw_ratings)}


def deviation_range(train: DataFrame) -> DataFrame:
    """Check that every rating has a deviation in [-1, 1], returning one summary row.

    Input ratings may be out of range.
    """
    deviation = col("deviation")
    summary = normalized_ratings(train).agg(
        count("*").alias("checked_rows"),
        count_if(deviation.isNull()).alias("undefined_rows"),
        count_if(F.abs(deviation) > 1 + TIE_WIDTH).alias("out_of_range"),
        F.min(deviation).alias("min_deviation"),
        F.max(deviation).alias("max_deviation"),
    )
    return summary.withColumn(
        "passed", col("undefined_rows") + col("out_of_range") == 0
    )


def prediction_range(train: DataFrame, test: DataFrame) -> DataFrame:
    """Check that baseline predictions are within the rating range, returning one summary row.

    Training ratings may be out of range.
    """
    model = BaselineModel.fit(train)
    # Exclude ratings with a null deviation from each item's mean deviation.
    items = (
        normalized_ratings(train, model.users)
        .groupBy("item_id")
        .agg(avg("deviation").alias("item_deviation"))
    )
    with_users = salted_lookup_join(test, model.users, "user_id")
    features = salted_lookup_join(with_users, items, "item_id", "left", source=test)
    predicted = prediction("baseline")
    summary = features.withColumn("global_mean", model.global_mean()).agg(
        count("*").alias("checked_rows"),
        count_if(predicted < MIN_RATING - TIE_WIDTH).alias("below_range"),
        count_if(predicted > MAX_RATING + TIE_WIDTH).alias("above_range"),
        F.min(predicted).alias("min_prediction"),
        F.max(predicted).alias("max_prediction"),
    )
    return summary.withColumn("passed", col("below_range") + col("above_range") == 0)


def check_normalization_completeness(raw_ratings: DataFrame) -> DataFrame:
    """Check that the normalized ratings retain every row and item of the raw input."""
    before_and_after = {
        "expected": raw_ratings.select("item_id"),
        "observed": normalized_ratings(usable(raw_ratings)).select("item_id"),
    }
    sides = ("observed", "expected")
    item_counts = (
        union_with_label("side", before_and_after)
        .groupBy("item_id")
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    metrics = {
        "rows_preserved": lambda side: coalesce(F.sum(side), lit(0)),
        "items_preserved": lambda side: count(when(col(side) > 0, col("item_id"))),
    }
    results = (
        struct(
            lit(name).alias("check_name"), *(metric(side).alias(side) for side in sides)
        )
        for name, metric in metrics.items()
    )
    summary = item_counts.agg(inline(array(*results)))
    return summary.withColumn("passed", col("observed") == col("expected"))


def personal_list_quality(
    personal_ratings: DataFrame,
    catalogue: DataFrame,
    min_ratings: int = MIN_PERSONAL_RATINGS,
) -> DataFrame:
    """Check that each user's raw list has at least ``min_ratings`` ratings and no invalid ones."""
    rating = col("rating")
    pairs = personal_ratings.groupBy(PAIR_KEYS).agg(
        (count_if(is_in_rating_range(rating)) > 0).alias("rated"),
        bool_or(rating.isNull()).alias("left_open"),
        count_if(~is_in_rating_range(rating)).alias("invalid_rows"),
    )
    known_items = catalogue.select("item_id", lit(True).alias("known"))
    user_counts = (
        salted_lookup_join(
            pairs, known_items, "item_id", "left", source=personal_ratings
        )
        .groupBy("user_id")
        .agg(
            count_if("rated").alias("rated_items"),
            count_if(col("left_open") & ~col("rated")).alias("unrated_items"),
            F.sum("invalid_rows").alias("invalid_rows"),
            count_if(col("known").isNull()).alias("unknown_items"),
        )
    )
    passed = (col("rated_items") >= min_ratings) & (col("invalid_rows") == 0)
    return user_counts.withColumn("passed", passed)
