"""Statistics on logged predictor durations, with columns ``run_id``, ``method`` and ``micros``.

Failed attempts (null, NaN or infinite durations) are excluded. Method names must match exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, try_divide, when

from ratecraft.functions.validity import is_finite


def sample_duration(method: str | None = None) -> Column:
    """Return the duration if it is finite and the row matches ``method`` (if given), else null."""
    matches_method = lit(True) if method is None else col("method") == method
    return when(matches_method & is_finite(col("micros")), col("micros"))


def duration_summary(timings: DataFrame) -> DataFrame:
    """Return the count, range, mean and population standard deviation per run and method."""
    return timings.groupBy("run_id", "method").agg(
        count(sample_duration()).alias("samples"),
        F.min(sample_duration()).alias("min_micros"),
        F.max(sample_duration()).alias("max_micros"),
        avg(sample_duration()).alias("mean_micros"),
        stddev_pop(sample_duration()).alias("stddev_micros"),
    )


def duration_ratio(
    timings: DataFrame, slow: str = "baseline", fast: str = "global"
) -> DataFrame:
    """Return both methods' mean durations and the ratio of ``slow`` to ``fast`` for each run."""
    means = timings.groupBy("run_id").agg(
        *(
            avg(sample_duration(method)).alias(f"{method}_micros")
            for method in (slow, fast)
        )
    )
    return means.withColumn("ratio", try_divide(f"{slow}_micros", f"{fast}_micros"))
