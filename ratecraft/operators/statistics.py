"""Statistics on the spread of user and item mean ratings around the global mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from ratecraft.functions.buckets import rating_count_bucket, utc_period
from ratecraft.functions.comparison import TIE_DECIMALS, is_close
from ratecraft.operators.grouping import aggregate_by_key

ENTITIES = ("user", "item")
DEFAULT_THRESHOLD = 0.5
SWEEP_THRESHOLDS = tuple(step / 4 for step in range(1, 13))


def select_ratings_by(ratings: DataFrame, key: str) -> DataFrame:
    """Select the ``key`` column (``user_id`` or ``item_id``) and ``rating``."""
    return ratings.select(key, "rating")


def global_mean(ratings: DataFrame) -> DataFrame:
    """Return one row with the mean of all ratings, which is null if there are none."""
    return ratings.agg(avg("rating").alias("global_mean"))


def count_distinct_users(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct users."""
    return ratings.agg(count_distinct("user_id").alias("users"))


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count and mean per ``user_id`` or ``item_id``."""
    return ratings.groupBy(key).agg(
        count("*").alias("ratings"), avg("rating").alias("mean_rating")
    )


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Return one row with the user-item matrix's dimensions, entry counts, mean and value range."""

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            count("*").alias("ratings"),
            count_distinct(struct("item_id")).alias("pairs"),
            F.sum("rating").alias("rating_sum"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )

    users = aggregate_by_key(ratings, ["user_id"], aggregate_by_user)
    items = aggregate_by_key(
        ratings.select("item_id"), ["item_id"], lambda df: df.distinct()
    )
    return users.unionByName(items, allowMissingColumns=True).agg(
        coalesce(F.sum("ratings"), lit(0)).alias("ratings"),
        count("user_id").alias("users"),
        count("item_id").alias("items"),
        coalesce(F.sum("pairs"), lit(0)).alias("pairs"),
        (F.sum("rating_sum") / F.sum("ratings")).alias("global_mean"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )


def entity_means(ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the rating count, mean, minimum and maximum per user and per item in one scan.

    ``entity`` indicates whether ``id`` is a user or an item. ``within`` adds grouping columns.
    """
    grouping_sets = [[*within, "user_id"], [*within, "item_id"]]
    means = ratings.groupingSets(grouping_sets, *within, "user_id", "item_id").agg(
        count("*").alias("ratings"),
        avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    entity = when(col("user_id").isNotNull(), "user").otherwise("item")
    tagged = means.select(
        entity.alias("entity"), coalesce("user_id", "item_id").alias("id"), "*"
    )
    return tagged.drop("user_id", "item_id")


def close_to_global(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the users and items whose mean is strictly within ``threshold`` of the global mean."""
    filtered = _entity_means_with_global_mean(ratings).filter(
        _close("mean_rating", threshold)
    )
    return filtered.select("entity", "id", "mean_rating", "global_mean")


def rating_spread(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize the spread of means around the global mean: one row for users, one for items.

    ``all_means_close`` checks every mean. ``all_ratings_close`` is the stricter check on every
    individual rating, so it has the same value in both rows.
    """
    spread = (
        _entity_means_with_global_mean(ratings)
        .groupBy("entity")
        .agg(
            count("*").alias("entities"),
            F.max("global_mean").alias("global_mean"),
            *_range_of_means(),
            _all_ratings_close(threshold),
            _all_means_close(threshold),
            _close_ratio(_close("mean_rating", threshold)),
        )
    )
    entities = ratings.sparkSession.tvf.explode(lit(list(ENTITIES))).toDF("entity")
    return entities.join(spread, "entity", "left").fillna({"entities": 0})


def threshold_sweep(
    ratings: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Summarize how many user and item means are within each threshold of the global mean."""
    threshold = col("threshold")
    return (
        _entity_means_with_global_mean(ratings)
        .withColumn("threshold", explode(lit([float(value) for value in thresholds])))
        .groupBy("entity", "threshold")
        .agg(
            count_if(_close("mean_rating", threshold)).alias("close_entities"),
            _close_ratio(_close("mean_rating", threshold)),
            _all_means_close(threshold),
            _all_ratings_close(threshold),
        )
    )


def spread_by_support(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize the spread of means by rating count bucket (1, 2 to 3, 4 to 7, ...)."""
    return (
        _entity_means_with_global_mean(ratings)
        .groupBy("entity", rating_count_bucket(col("ratings")).alias("band"))
        .agg(
            count("*").alias("entities"),
            F.sum("ratings").alias("ratings"),
            *_range_of_means(),
            _close_ratio(_close("mean_rating", threshold)),
        )
    )


def monthly_spread(
    ratings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize the spread of means around the monthly mean, per UTC month of ``rated_at``."""
    dated = with_month(ratings)
    monthly_means = dated.groupBy("month_start").agg(avg("rating").alias("month_mean"))
    within_threshold = is_close(
        col("mean_rating"), col("month_mean"), threshold, TIE_DECIMALS
    )
    return (
        entity_means(dated, within=["month_start"])
        # Safe to broadcast: one row per calendar month, regardless of the number of ratings.
        .join(broadcast(monthly_means), "month_start")
        .groupBy("month_start", "entity")
        .agg(
            count("*").alias("entities"),
            F.max("month_mean").alias("month_mean"),
            *_range_of_means(),
            _close_ratio(within_threshold),
        )
    )


def with_month(ratings: DataFrame) -> DataFrame:
    """Add the UTC month of ``rated_at`` as ``month_start``, dropping rows with no timestamp."""
    dated = ratings.filter(col("rated_at").isNotNull())
    return dated.withColumn("month_start", utc_period(col("rated_at"), "month"))


def _entity_means_with_global_mean(ratings: DataFrame) -> DataFrame:
    return entity_means(ratings).withColumn(
        "global_mean", global_mean(ratings).scalar()
    )


def _close(column: str, threshold: Column | float) -> Column:
    return is_close(col(column), col("global_mean"), threshold)


def _range_of_means() -> list[Column]:
    return [
        F.min("mean_rating").alias("min_mean"),
        F.max("mean_rating").alias("max_mean"),
        avg("mean_rating").alias("mean_of_means"),
    ]


def _close_ratio(within_threshold: Column) -> Column:
    return avg(within_threshold.cast("double")).alias("close_ratio")


def _all_means_close(threshold: Column | float) -> Column:
    return bool_and(_close("mean_rating", threshold)).alias("all_means_close")


def _all_ratings_close(threshold: Column | float) -> Column:
    extremes_close = _close("min_rating", threshold) & _close("max_rating", threshold)
    return bool_and(extremes_close).alias("all_ratings_close")
