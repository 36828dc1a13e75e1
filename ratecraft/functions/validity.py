"""Validation predicates for ratings and change feed events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from ratecraft.functions.scale import MAX_RATING, MIN_RATING

USABLE = "usable"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is in range. Returns false for NaN and null for null."""
    return rating.between(MIN_RATING, MAX_RATING)


def has_ids() -> Column:
    """Check that ``user_id`` and ``item_id`` are both non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_usable() -> Column:
    """Check for non-null IDs and an in-range rating. Supports Parquet predicate pushdown."""
    return has_ids() & is_in_rating_range(col("rating"))


def rating_status() -> Column:
    """Return the row's first rejection reason, or ``'usable'`` if it is valid."""
    rating = col("rating")
    return (
        when(col("user_id").isNull(), "no_user")
        .when(col("item_id").isNull(), "no_item")
        .when(rating.isNull(), "no_rating")
        .when(isnan(rating), "not_a_number")
        .when(rating < MIN_RATING, "below_range")
        .when(rating > MAX_RATING, "above_range")
        .otherwise(USABLE)
    )


def is_rate_event() -> Column:
    """Check for a ``rate`` event with non-null IDs and a valid rating."""
    return (col("action") == "rate") & is_usable()


def is_retract_event() -> Column:
    """Check for a ``retract`` event with non-null IDs. Its rating value is ignored."""
    return (col("action") == "retract") & has_ids()
