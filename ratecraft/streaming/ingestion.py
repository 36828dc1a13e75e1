"""Streaming jobs that ingest ratings and incrementally update their means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from ratecraft.operators.history import VERSION_SCHEMA, latest_changes
from ratecraft.operators.screening import (
    PAIR_KEYS,
    parse_rating_lines,
    get_rating_changes,
    clear_valid_raw_lines,
)
from ratecraft.sources.stores import BatchLog, KeyedTable
from ratecraft.sources.tables import RATING_SCHEMA
from ratecraft.streaming.base import TALLY_SCHEMA, StreamJob, add_to_stored, as_tallies

REJECTED_SCHEMA = "file string, reason string, line string"


class RatingFileStream(StreamJob):
    """Ingests tab-separated rating files as they arrive and maintains each user's mean rating.

    Consumes the stream from ``sources.text.stream_lines``. Valid lines are written to ``ratings``
    and invalid lines to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        parsed_log = BatchLog(
            spark, f"{folder}/parsed", f"{RATING_SCHEMA}, {REJECTED_SCHEMA}"
        )
        super().__init__(spark, folder, parsed_log)
        self.ratings = BatchLog(spark, f"{folder}/ratings", RATING_SCHEMA)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", REJECTED_SCHEMA)
        self._means = _mean_table(spark, f"{folder}/user_means", "user_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_valid_raw_lines(parse_rating_lines(stream_df))

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.quarantine.write(batch_id, batch_df.filter(col("reason").isNotNull()))
        valid_df = self.ratings.write(batch_id, batch_df.filter(col("reason").isNull()))
        _update_means(self._means, batch_id, as_tallies(valid_df), valid_df)

    def result(self) -> DataFrame:
        return self._means.read().drop("rating_sum")


class CurrentRatingStream(StreamJob):
    """Maintains each user-item pair's current rating from out-of-order ratings and retractions.

    Spark's state store holds the latest change for each pair. A retraction is kept there and in
    the table as a tombstone (a row with a null rating), so an older event cannot restore a rating.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ratings_table = KeyedTable(
            spark, f"{folder}/current_ratings", VERSION_SCHEMA, PAIR_KEYS
        )
        super().__init__(spark, folder, ratings_table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return latest_changes(get_rating_changes(stream_df))

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """No-op: the landing table already holds the result."""

    def result(self) -> DataFrame:
        return self.landing.read().filter(col("rating").isNotNull())


class ItemMeanStream(CurrentRatingStream):
    """Maintains each item's mean rating by adding new ratings and subtracting superseded ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._means = _mean_table(spark, f"{folder}/item_means", "item_id")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        previous_df = self.landing.read(
            before=batch_id, matching=batch_df.select(PAIR_KEYS)
        )
        delta_df = as_tallies(batch_df).unionByName(as_tallies(previous_df, sign=-1))
        _update_means(
            self._means, batch_id, delta_df.filter(col("rating").isNotNull()), batch_df
        )

    def result(self) -> DataFrame:
        rated_items_df = self._means.read().filter(col("ratings") > 0)
        return rated_items_df.select(
            "item_id", col("ratings").alias("raters"), "mean_rating"
        )


def _mean_table(spark: SparkSession, path: str, key: str) -> KeyedTable:
    return KeyedTable(
        spark, path, f"{key} bigint, {TALLY_SCHEMA}, mean_rating double", [key]
    )


def _update_means(
    table: KeyedTable, batch_id: int, delta_df: DataFrame, affected_df: DataFrame
) -> None:
    totals_df = add_to_stored(table, batch_id, delta_df, affected_df.select(table.keys))
    mean = try_divide(col("rating_sum").cast("double"), "ratings")
    table.write(batch_id, totals_df.withColumn("mean_rating", mean))
