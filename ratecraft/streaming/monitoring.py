"""Streaming jobs that maintain metrics per UTC day and update them when late events arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, min_by, unix_micros

from ratecraft.functions.buckets import utc_day
from ratecraft.functions.comparison import TIE_DECIMALS, is_close
from ratecraft.functions.methods import UNSMOOTHED_METHODS, abs_error, explode_methods
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.statistics import DEFAULT_THRESHOLD
from ratecraft.sources.stores import BatchLog, KeyedTable
from ratecraft.streaming.base import (
    EVENT_SCHEMA,
    TALLY_SCHEMA,
    RateEventJob,
    add_to_stored,
    as_tallies,
)


class DailyStatisticsStream(RateEventJob):
    """Maintains daily rating and user counts, the mean, and the share of users close to that mean.

    Events received more than ``lateness`` after their event time are only counted as late and
    logged to ``late_events``. Lateness depends on ``rated_at`` and ``received_at``, not on
    processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness: timedelta = timedelta(hours=24),
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        delay_micros = unix_micros("received_at") - unix_micros("rated_at")
        self._is_late = delay_micros > lateness // timedelta(microseconds=1)
        self._threshold = threshold
        self.late_events = BatchLog(spark, f"{folder}/late_events", EVENT_SCHEMA)
        self._tallies = KeyedTable(
            spark,
            f"{folder}/user_tallies",
            f"day date, user_id bigint, {TALLY_SCHEMA}",
            ["day", "user_id"],
            index=["day"],
        )
        self._days = KeyedTable(
            spark,
            f"{folder}/days",
            "day date, ratings bigint, late_events bigint, users bigint, day_mean double, "
            "close_user_ratio double",
            ["day"],
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        late_df = _with_day(
            self.late_events.write(batch_id, batch_df.filter(self._is_late))
        )
        late_counts_df = late_df.select("day", lit(1).alias("late_events"))
        stored_df = self._days.read(
            before=batch_id, matching=_with_day(batch_df).select("day")
        )
        on_time_df = as_tallies(_with_day(batch_df.filter(~self._is_late)))
        keys_df = on_time_df.select(self._tallies.keys)
        updated_df = self._tallies.write(
            batch_id, add_to_stored(self._tallies, batch_id, on_time_df, keys_df)
        )
        # A new rating changes the daily mean that all of that day's users are compared with, so
        # affected days are recomputed from per-user aggregates. Late events only increment a count.
        recomputed_df = self._summarize(
            self._tallies.read(matching=updated_df.select("day"))
        )
        combined_df = (
            stored_df.withColumn("age", lit(1))
            .unionByName(
                recomputed_df.withColumn("age", lit(0)), allowMissingColumns=True
            )
            .unionByName(late_counts_df, allowMissingColumns=True)
        )
        metrics = (
            min_by(name, "age").alias(name)
            for name in recomputed_df.columns
            if name != "day"
        )
        daily_df = combined_df.groupBy("day").agg(
            F.sum("late_events").alias("late_events"), *metrics
        )
        self._days.write(
            batch_id, daily_df.fillna(0, ["ratings", "late_events", "users"])
        )

    def result(self) -> DataFrame:
        return self._days.read()

    def _summarize(self, user_totals_df: DataFrame) -> DataFrame:
        daily_df = user_totals_df.groupBy("day").agg(
            F.sum("ratings").alias("ratings"),
            (F.sum("rating_sum").cast("double") / F.sum("ratings")).alias("day_mean"),
        )
        user_mean = col("rating_sum").cast("double") / col("ratings")
        is_near_mean = is_close(
            col("user_mean"), col("day_mean"), self._threshold, TIE_DECIMALS
        )
        return (
            user_totals_df.select("day", user_mean.alias("user_mean"))
            # Safe to broadcast: one row per calendar day, regardless of event volume.
            .join(broadcast(daily_df), "day")
            .groupBy(daily_df.columns)
            .agg(
                count("*").alias("users"),
                avg(is_near_mean.cast("double")).alias("close_user_ratio"),
            )
        )


class DailyErrorStream(RateEventJob):
    """Tracks each method's daily MAE for a fixed model, to show when it needs refitting."""

    def __init__(self, spark: SparkSession, folder: str, model: BaselineModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._errors = KeyedTable(
            spark,
            f"{folder}/daily_errors",
            "day date, method string, scored_events bigint, error_sum double, mae double",
            ["day", "method"],
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        events_df = _with_day(batch_df)
        error_aggs = explode_methods(
            UNSMOOTHED_METHODS,
            scored_events=lambda _: count("*"),
            error_sum=lambda method: F.sum(abs_error(method)),
        )
        delta_df = self._model.features(events_df).groupBy("day").agg(error_aggs)
        totals_df = add_to_stored(
            self._errors,
            batch_id,
            delta_df,
            events_df.select("day"),
            ["scored_events", "error_sum"],
        )
        mae = col("error_sum") / col("scored_events")
        self._errors.write(batch_id, totals_df.withColumn("mae", mae))

    def result(self) -> DataFrame:
        return self._errors.read().drop("error_sum")


def _with_day(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("day", utc_day(col("rated_at")))
