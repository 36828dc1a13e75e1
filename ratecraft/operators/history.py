"""Deduplicate ratings to the latest version per user-item pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ratecraft.operators.screening import PAIR_KEYS

VERSION_SCHEMA = (
    "user_id bigint, item_id bigint, event_id bigint, rating double, rated_at timestamp"
)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest rating by ``rated_at``, with its number of ``versions``.

    Null timestamps sort earliest; ties are broken by the higher rating.
    """
    pairs = ratings.groupBy(PAIR_KEYS).agg(
        F.max(struct("rated_at", "rating")).alias("latest"),
        count("*").alias("versions"),
    )
    return pairs.select(*PAIR_KEYS, "latest.rating", "latest.rated_at", "versions")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each pair's latest change by ``rated_at``, then ``event_id``. Supports streaming."""
    pairs = changes.groupBy(PAIR_KEYS).agg(F.max(_version_order()).alias("latest"))
    return pairs.select(
        *PAIR_KEYS, "latest.event_id", "latest.rating", "latest.rated_at"
    )


def filter_newer_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return changes that are newer than their pair's ``existing`` row, or have no such row.

    Both inputs must have one row per pair. On equal timestamps, an event takes precedence over an
    existing row with a null ``event_id``.
    """
    current = existing.select(*PAIR_KEYS, _version_order().alias("stored"))
    is_newer = col("stored").isNull() | (_version_order() > col("stored"))
    return changes.join(current, PAIR_KEYS, "left").filter(is_newer).drop("stored")


def _version_order() -> Column:
    return struct("rated_at", "event_id", "rating")
