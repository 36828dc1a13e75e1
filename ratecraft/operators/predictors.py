"""Generate test set predictions with each prediction method."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from ratecraft.errors import DataQualityError
from ratecraft.functions.methods import prediction
from ratecraft.functions.validity import is_in_rating_range
from ratecraft.operators.baseline import BaselineModel, user_statistics
from ratecraft.operators.joins import salted_lookup_join
from ratecraft.operators.screening import PAIR_KEYS
from ratecraft.operators.statistics import global_mean
from ratecraft.sources.scratch import materialize


@dataclass(frozen=True)
class Scored:
    """A test set joined to a model once, split into scored and cold-start rows by ``trained``."""

    joined: DataFrame
    test_columns: list[str]

    @classmethod
    def of(
        cls,
        test: DataFrame,
        features: DataFrame,
        *extra_cols: Column | str,
        strict: bool = False,
    ) -> "Scored":
        """Build from a left join of the test set. Strict mode raises on cold-start users."""
        is_trained = col("user_mean").isNotNull().alias("trained")
        scored = cls(
            features.select(*test.columns, *extra_cols, is_trained), test.columns
        )
        if strict and (cold_row := scored.cold_user_rows.first()):
            raise DataQualityError(
                f"test user {cold_row.user_id} has no training rating"
            )
        return scored

    @property
    def rows(self) -> DataFrame:
        """The rows that could be scored."""
        return self.joined.filter("trained").drop("trained")

    @property
    def cold_user_rows(self) -> DataFrame:
        """The test rows of users with no training ratings."""
        return self.joined.filter(~col("trained")).select(self.test_columns)

    def materialized(self) -> "Scored":
        """Return a copy with the join materialized, for jobs that read both subsets."""
        return replace(self, joined=materialize(self.joined))


def predict_global_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add the mean of all training ratings to every test row as its ``prediction``."""
    return test.withColumn("prediction", global_mean(train).scalar())


def predict_item_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the item mean for every test row, or the global mean for cold-start items."""
    item_stats = train.groupBy("item_id").agg(
        count("*").alias("item_ratings"), F.sum("rating").alias("item_sum")
    )
    # Derive this from the item sums so Spark reuses their shuffle and scans the ratings once.
    overall_mean = item_stats.agg(F.sum("item_sum") / F.sum("item_ratings")).scalar()
    item_mean = col("item_sum") / col("item_ratings")
    return salted_lookup_join(test, item_stats, "item_id", "left").select(
        *test.columns, coalesce(item_mean, overall_mean).alias("prediction")
    )


def predict_user_mean(
    train: DataFrame, test: DataFrame, strict: bool = False
) -> Scored:
    """Add the user mean as the ``prediction`` for users seen in training."""
    features = salted_lookup_join(test, user_statistics(train), "user_id", "left")
    return Scored.of(
        test, features, prediction("user").alias("prediction"), strict=strict
    )


def predict_baseline(
    model: BaselineModel, test: DataFrame, smoothing: float = 0.0, strict: bool = False
) -> Scored:
    """Predict the user mean adjusted by the item deviation, for users seen in training.

    A positive ``smoothing`` shrinks the deviations of rarely rated items. Cold-start items
    fall back to the global mean, not the user mean.
    """
    features = model.features(test, smoothing, keep_cold_users=True)
    return Scored.of(
        test, features, prediction("smoothed").alias("prediction"), strict=strict
    )


def baseline_features(
    model: BaselineModel, test: DataFrame, strict: bool = False
) -> Scored:
    """Add the features ``user_mean`` and ``item_deviation`` (null for cold-start items)."""
    features = model.features(test, keep_cold_users=True)
    return Scored.of(test, features, "user_mean", "item_deviation", strict=strict)


def predict_unrated(model: BaselineModel, lists: DataFrame) -> DataFrame:
    """Predict ratings for the unrated items in personal lists, without refitting the model.

    ``lists`` is unvalidated input. Each user's mean is computed from their own list only; users
    with no valid ratings get a null prediction.
    """
    user_stats = user_statistics(lists.filter(is_in_rating_range(col("rating"))))
    unrated = lists.filter(col("rating").isNull()).select(PAIR_KEYS).distinct()
    rows = replace(model, users=user_stats).features(
        unrated, keep_cold_users=True, source=lists
    )
    predicted = when(col("user_mean").isNotNull(), prediction("baseline"))
    return rows.select(*PAIR_KEYS, "user_mean", predicted.alias("prediction"))
