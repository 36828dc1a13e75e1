"""The baseline model: user means, and each item's mean normalized deviation from them."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, coalesce, col, count, lit, when

from ratecraft.functions.scale import (
    DEFAULT_SMOOTHING,
    normalize,
    scale_factor,
    smoothed_deviation,
)
from ratecraft.operators.hot_keys import HotKeys
from ratecraft.operators.joins import salted_lookup_join
from ratecraft.operators.screening import PAIR_KEYS, RATING_COLUMNS
from ratecraft.session import partitions_for
from ratecraft.sources.scratch import materialize, materialize_and_measure


def user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of each user's ratings."""
    # If all ratings are equal, use that value directly to avoid floating-point error in the mean.
    mean = when(F.min("rating") == F.max("rating"), F.min("rating")).otherwise(
        avg("rating")
    )
    return ratings.groupBy("user_id").agg(
        count("*").alias("user_ratings"),
        F.sum("rating").alias("user_sum"),
        mean.alias("user_mean"),
    )


def normalized_ratings(
    ratings: DataFrame, users: DataFrame | None = None, hot_users: HotKeys | None = None
) -> DataFrame:
    """Return each rating with its ``user_mean``, ``scale`` factor and normalized ``deviation``.

    Pass ``users`` to reuse precomputed means, and ``hot_users`` if the keys to salt are known.
    """
    users = user_statistics(ratings) if users is None else users
    rating, mean = col("rating"), col("user_mean")
    return salted_lookup_join(ratings, users, "user_id", source=hot_users).select(
        *RATING_COLUMNS,
        mean,
        scale_factor(rating, mean).alias("scale"),
        normalize(rating, mean).alias("deviation"),
    )


def pair_deviations(ratings: DataFrame) -> DataFrame:
    """Compute the mean normalized deviation of each user-item pair as ``value``.

    Ratings are shuffled once, except those of hot users. The input should be cheap to scan.
    """
    partitions = partitions_for(ratings.sparkSession, ratings.count())
    (hot_users,) = HotKeys.find_each(ratings, ["user_id"], partitions=partitions)
    is_hot = hot_users.holds(ratings)
    value = avg("deviation").alias("value")
    # lookup_join uses the key's bitwise complement. Partition on it once for the join and groupBy.
    join_key = bitwise_not("user_id")
    non_hot = ratings.filter(~is_hot & col("user_id").isNotNull()).select(
        RATING_COLUMNS
    )
    users = user_statistics(non_hot).repartition(partitions, join_key).hint("merge")
    no_hot_keys = HotKeys(["user_id"], {})
    normalized = normalized_ratings(
        non_hot.repartition(partitions, join_key), users, no_hot_keys
    )
    pairs = (
        normalized.groupBy(join_key, *PAIR_KEYS).agg(value).select(*PAIR_KEYS, "value")
    )
    if hot_users:
        salted = normalized_ratings(ratings.filter(is_hot), hot_users=hot_users)
        pairs = pairs.unionByName(salted.groupBy(PAIR_KEYS).agg(value))
    return pairs


def item_statistics(
    ratings: DataFrame, users: DataFrame, hot_users: HotKeys | None = None
) -> DataFrame:
    """Compute each item's rating count, rating sum and deviation sum over ratings by ``users``."""
    return (
        normalized_ratings(ratings, users, hot_users)
        .groupBy("item_id")
        .agg(
            count("*").alias("item_ratings"),
            F.sum("rating").alias("item_sum"),
            F.sum("deviation").alias("deviation_sum"),
        )
    )


@dataclass(frozen=True)
class RatingTotals:
    """Rating count, rating sum and user count for the whole training set."""

    ratings: int
    rating_sum: float
    users: int
    most_by_one_user: int = 0

    @property
    def mean(self) -> float | None:
        """The global mean, or ``None`` if there are no ratings."""
        return self.rating_sum / self.ratings if self.ratings else None


@dataclass(frozen=True)
class BaselineModel:
    """Training set statistics used by the five prediction methods."""

    totals: RatingTotals
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "BaselineModel":
        """Fit in two scans: an eager one for users and totals, and a lazy one for items."""
        users, totals = _materialize_users(user_statistics(train))
        return cls(
            totals, users, item_statistics(train, users, _find_hot_users(users, totals))
        )

    def hot_users(self) -> HotKeys:
        """Return the user keys to salt when joining the training set, without rescanning it."""
        return _find_hot_users(self.users, self.totals)

    def materialized(self) -> "BaselineModel":
        """Return a copy with ``items`` materialized for reuse across query plans."""
        return replace(self, items=materialize(self.items))

    def with_ratings(self, new_ratings: DataFrame, train: DataFrame) -> "BaselineModel":
        """Return a model incrementally updated with ``new_ratings``, equivalent to a full refit.

        ``train`` is this model's training set. A new rating changes its user's mean and therefore
        all of that user's deviations, so their old values are subtracted from the item sums and
        the new values added. Other users' ratings are not shuffled.
        """
        affected_users = new_ratings.select("user_id").distinct()
        affected_ratings = salted_lookup_join(
            train, affected_users, "user_id", "left_semi"
        )
        before = materialize(affected_ratings.select(RATING_COLUMNS))
        after = before.unionByName(new_ratings.select(RATING_COLUMNS))
        unchanged_users = self.users.join(affected_users, "user_id", "left_anti")
        users, totals = _materialize_users(
            unchanged_users.unionByName(user_statistics(after))
        )

        sum_cols = ["item_ratings", "item_sum", "deviation_sum"]
        negated = item_statistics(before, self.users).withColumns(
            {c: -col(c) for c in sum_cols}
        )
        items = (
            self.items.unionByName(negated)
            .unionByName(item_statistics(after, users))
            .groupBy("item_id")
            .agg(*(F.sum(column).alias(column) for column in sum_cols))
        )
        return BaselineModel(totals, users, items)

    def global_mean(self) -> Column:
        """Return the global mean as a literal column."""
        return lit(self.totals.mean).cast("double")

    def deviation(self, smoothing: Column | float) -> Column:
        """Build the smoothed item deviation expression over the columns of ``items``."""
        return smoothed_deviation(
            col("deviation_sum"), col("item_ratings"), self.totals.users, smoothing
        )

    def item_features(self, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
        """Return ``items`` with ``item_mean``, ``item_deviation`` and ``smoothed_deviation``."""
        return self.items.withColumns(
            {
                "item_mean": col("item_sum") / col("item_ratings"),
                "item_deviation": col("deviation_sum") / col("item_ratings"),
                "smoothed_deviation": self.deviation(smoothing),
            }
        )

    def features(
        self,
        df: DataFrame,
        smoothing: float = DEFAULT_SMOOTHING,
        keep_cold_users: bool = False,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add the features required by ``functions.methods`` for users seen in training.

        With ``keep_cold_users``, other rows are retained with a null ``user_mean``. If ``df`` is
        expensive to compute, pass a materialized ``source`` for hot key detection.
        """
        source = df if source is None else source
        hot_users, hot_items = HotKeys.find_each(source, ["user_id"], ["item_id"])
        how = "left" if keep_cold_users else "inner"
        df = salted_lookup_join(df, self.users, "user_id", how, hot_users)
        df = salted_lookup_join(
            df, self.item_features(smoothing), "item_id", "left", hot_items
        )
        return df.withColumn("global_mean", self.global_mean())

    def describe(self) -> DataFrame:
        """Return the model as a single DataFrame with rows of ``kind`` global, user and item."""
        overall = self.users.sparkSession.range(1).select(
            lit("global").alias("kind"),
            "id",
            lit(self.totals.ratings).cast("bigint").alias("ratings"),
            self.global_mean().alias("mean_rating"),
            lit(None).cast("double").alias("deviation"),
            lit(self.totals.users).cast("bigint").alias("users"),
        )
        users = self.users.select(lit("user"), "user_id", "user_ratings", "user_mean")
        items = self.item_features().select(
            lit("item"), "item_id", "item_ratings", "item_mean", "item_deviation"
        )
        common_cols = ["kind", "id", "ratings", "mean_rating"]
        return overall.unionByName(
            users.toDF(*common_cols), allowMissingColumns=True
        ).unionByName(items.toDF(*common_cols, "deviation"), allowMissingColumns=True)


def deviation_changes(old: BaselineModel, new: BaselineModel) -> DataFrame:
    """Return the added rating count and the old and new deviations for each item in ``new``."""

    def item_stats(model: BaselineModel, prefix: str) -> DataFrame:
        return model.item_features().select(
            "item_id",
            col("item_ratings").alias(f"{prefix}_ratings"),
            col("item_deviation").alias(f"{prefix}_deviation"),
        )

    delta = col("new_ratings") - coalesce("old_ratings", lit(0))
    joined = item_stats(new, "new").join(item_stats(old, "old"), "item_id", "left")
    return joined.select(
        "item_id", delta.alias("added_ratings"), "old_deviation", "new_deviation"
    )


def _materialize_users(users: DataFrame) -> tuple[DataFrame, RatingTotals]:
    materialized, metrics = materialize_and_measure(
        users,
        ratings=coalesce(F.sum("user_ratings"), lit(0)),
        rating_sum=coalesce(F.sum("user_sum"), lit(0.0)),
        users=count("*"),
        most_by_one_user=coalesce(F.max("user_ratings"), lit(0)),
    )
    return materialized, RatingTotals(**metrics)


def _find_hot_users(users: DataFrame, totals: RatingTotals) -> HotKeys:
    counts = users.select("user_id", "user_ratings")
    return HotKeys.from_counts(counts, totals.ratings, totals.most_by_one_user)
