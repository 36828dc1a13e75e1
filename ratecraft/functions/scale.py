"""Rating scale bounds and normalization of ratings around the user mean."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

MIN_RATING = 1.0
MAX_RATING = 5.0
DEFAULT_SMOOTHING = 0.0013


def scale_factor(
    value: Column, mean: Column, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Return the distance from ``mean`` to the bound on ``value``'s side, or 1 at the mean."""
    return (
        when(value > mean, high - mean)
        .when(value < mean, mean - low)
        .when(value == mean, 1.0)
    )


def normalize(
    rating: Column, mean: Column, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Normalize a rating to a deviation from the user mean in [-1, 1].

    Returns null if the scale factor is zero, which only happens with out-of-range ratings.
    """
    return try_divide(rating - mean, scale_factor(rating, mean, low, high))


def denormalize(
    deviation: Column, mean: Column, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Convert a normalized ``deviation`` back to a rating, given the user mean."""
    return mean + deviation * scale_factor(mean + deviation, mean, low, high)


def smoothed_deviation(
    deviation_sum: Column,
    rating_count: Column,
    user_count: Column | int,
    smoothing: Column | float,
) -> Column:
    """Return an item's mean deviation, smoothed as if a fraction of users rated it neutrally."""
    return (deviation_sum + smoothing) / (rating_count + smoothing * user_count)


def clamp(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
