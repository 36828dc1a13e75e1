"""Train/test splitting, cross-validation and backtesting on a single ratings table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    try_divide,
    when,
)

from ratecraft.functions.buckets import PAIR_HASH_VALUES, pair_hash, utc_period
from ratecraft.functions.methods import (
    ALL_METHODS,
    UNSMOOTHED_METHODS,
    abs_error,
    explode_methods,
)
from ratecraft.functions.scale import DEFAULT_SMOOTHING, normalize, smoothed_deviation
from ratecraft.operators.baseline import BaselineModel, normalized_ratings
from ratecraft.operators.grouping import aggregate_by_key
from ratecraft.operators.joins import salted_lookup_join
from ratecraft.operators.screening import PAIR_KEYS, RATING_COLUMNS
from ratecraft.sources.scratch import materialize, materialize_and_measure

DEFAULT_SEED = 5


def assign_train_test_split(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each user-item pair to ``'test'`` or ``'train'``.

    The assignment depends only on the seed and the two ids, never on row order or file layout.
    """
    is_test = pair_hash(seed) < test_fraction * PAIR_HASH_VALUES
    return ratings.withColumn("side", when(is_test, "test").otherwise("train"))


def cross_validate(
    ratings: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each method's MAE on each random fold, training on the other folds."""
    fold = (pair_hash(seed) % num_folds).cast("int")
    metrics = _evaluate_holdout_splits(
        ratings, fold, lambda split, held_out: split != held_out, ALL_METHODS
    )
    return metrics.withColumnRenamed("held_out", "fold")


def backtest(ratings: DataFrame, period: str = "quarter") -> DataFrame:
    """Compute each method's MAE per UTC period of ``rated_at``, training on earlier periods."""
    timestamped = ratings.filter(col("rated_at").isNotNull())
    period_start = utc_period(col("rated_at"), period)
    metrics = _evaluate_holdout_splits(
        timestamped,
        period_start,
        lambda split, held_out: split < held_out,
        UNSMOOTHED_METHODS,
    )
    return metrics.withColumnRenamed("held_out", f"{period}_start")


def leave_one_out(ratings: DataFrame) -> DataFrame:
    """Compute each method's MAE when every user-item pair is predicted from all other ratings.

    No refit is needed. Excluding a pair changes only its own user's mean, and that user no longer
    contributes to the item, so each feature uses the full sum minus the pair's contribution.
    """
    model = BaselineModel.fit(ratings)
    pair_stats = (
        normalized_ratings(ratings, model.users)
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("*").alias("pair_ratings"),
            F.sum("rating").alias("pair_sum"),
            F.sum("deviation").alias("pair_deviation_sum"),
        )
    )

    def mean_excluding_pair(
        total: Column, count: Column, pair_sum_col: str = "pair_sum"
    ) -> Column:
        return try_divide(total - col(pair_sum_col), count - col("pair_ratings"))

    item_ratings = col("item_ratings")
    leave_one_out_cols = {
        "global_mean": mean_excluding_pair(
            lit(model.totals.rating_sum), lit(model.totals.ratings)
        ),
        "user_mean": mean_excluding_pair(col("user_sum"), col("user_ratings")),
        "item_mean": mean_excluding_pair(col("item_sum"), item_ratings),
        "item_deviation": mean_excluding_pair(
            col("deviation_sum"), item_ratings, "pair_deviation_sum"
        ),
    }
    with_pair_stats = salted_lookup_join(ratings, pair_stats, PAIR_KEYS)
    features = model.features(with_pair_stats, source=ratings).withColumns(
        leave_one_out_cols
    )
    return features.filter(col("user_mean").isNotNull()).agg(
        _error_metrics_by_method(UNSMOOTHED_METHODS)
    )


def _evaluate_holdout_splits(
    ratings: DataFrame,
    split_key: Column,
    train_predicate: Callable[[Column, Column], Column],
    methods: Sequence[str],
) -> DataFrame:
    """Evaluate on each split, training on those where ``train_predicate(split, held_out)`` is true.

    All fits share one query plan. A rating is replicated per fit only in the join with the user
    means, and users and items are aggregated in tasks of bounded size. Splits are folds or
    calendar periods, so their number does not grow with the data volume.
    """
    split_ratings, stats = materialize_and_measure(
        ratings.select(*RATING_COLUMNS, split_key.alias("part")),
        parts=collect_set("part"),
    )
    splits = lit(sorted(stats["parts"])).cast(
        f"array<{dict(split_ratings.dtypes)['part']}>"
    )
    is_train = train_predicate(col("part"), col("held_out"))
    mean = F.sum("rating_sum") / F.sum("ratings")

    def aggregate_users(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "part")
            .agg(F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
            .withColumn("held_out", explode(splits))
            .filter(is_train)
            .groupBy("user_id", "held_out")
            .agg(
                F.sum("ratings").alias("ratings"),
                F.sum("rating_sum").alias("rating_sum"),
            )
        )

    def aggregate_items(df: DataFrame) -> DataFrame:
        return df.groupBy("item_id", "held_out").agg(
            F.count("*").alias("item_ratings"),
            avg("rating").alias("item_mean"),
            F.sum(normalize(col("rating"), col("user_mean"))).alias("deviation_sum"),
        )

    users = materialize(aggregate_by_key(split_ratings, ["user_id"], aggregate_users))
    totals = users.groupBy("held_out").agg(
        mean.alias("global_mean"), F.count("*").alias("users")
    )
    user_means = users.select(
        "user_id", "held_out", (col("rating_sum") / col("ratings")).alias("user_mean")
    )
    train = salted_lookup_join(split_ratings, user_means, "user_id").filter(is_train)
    items = aggregate_by_key(train, ["item_id"], aggregate_items, source=split_ratings)

    test = split_ratings.withColumnRenamed("part", "held_out")
    known_user_rows = salted_lookup_join(test, user_means, ["user_id", "held_out"])
    deviation_sum = col("deviation_sum")
    item_ratings = col("item_ratings")
    smoothed = smoothed_deviation(
        deviation_sum, item_ratings, col("users"), DEFAULT_SMOOTHING
    )
    return (
        salted_lookup_join(
            known_user_rows, items, ["item_id", "held_out"], "left", source=test
        )
        .join(broadcast(totals), "held_out")
        .withColumn("item_deviation", deviation_sum / item_ratings)
        .withColumn("smoothed_deviation", smoothed)
        .groupBy("held_out")
        .agg(_error_metrics_by_method(methods))
    )


def _error_metrics_by_method(methods: Sequence[str]) -> Column:
    return explode_methods(
        methods,
        scored_rows=lambda _: F.count("*"),
        mae=lambda method: avg(abs_error(method)),
    )
