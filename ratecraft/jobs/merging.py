"""Merge a change feed into a persistent table of current ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ratecraft.operators.grouping import aggregate_by_key
from ratecraft.operators.history import (
    VERSION_SCHEMA,
    latest_changes,
    filter_newer_changes,
)
from ratecraft.operators.screening import PAIR_KEYS, get_rating_changes
from ratecraft.sources.stores import KeyedTable


class CurrentRatingsTable:
    """Table holding the latest rating for each user-item pair.

    A merge upserts only changes newer than the stored row, and retractions are kept as tombstones
    with a null rating. Batches can therefore be split, reordered or replayed safely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, VERSION_SCHEMA, PAIR_KEYS)

    def merge_history(self, ratings: DataFrame) -> None:
        """Merge valid ratings with a ``rated_at``. Feed events take precedence on ties."""
        self._merge(ratings.withColumn("event_id", lit(None).cast("bigint")))

    def merge_feed(self, feed: DataFrame) -> None:
        """Merge a batch of raw feed events as inserts, updates and deletes."""
        self._merge(get_rating_changes(feed))

    def read(self) -> DataFrame:
        """Return current ratings with an ``origin`` of ``'stored'`` (historical) or ``'feed'``."""
        origin = when(col("event_id").isNull(), "stored").otherwise("feed")
        current_ratings = self._table.read().filter(col("rating").isNotNull())
        return current_ratings.select(
            *PAIR_KEYS, "rating", "rated_at", origin.alias("origin")
        )

    def _merge(self, updates: DataFrame) -> None:
        changes = aggregate_by_key(updates, PAIR_KEYS, latest_changes)
        batch_id = self._table.next_batch()
        if batch_id > 0:
            changes = filter_newer_changes(
                changes, self._table.read(matching=updates.select(PAIR_KEYS))
            )
        self._table.write(batch_id, changes)
