"""Benchmarks of the prediction methods, for comparing runtime against accuracy."""

import time

from pyspark.sql import DataFrame

from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.predictors import (
    predict_baseline,
    predict_global_mean,
    predict_item_mean,
    predict_user_mean,
)
from ratecraft.sources.tables import SCHEMAS


def benchmark_methods(
    train: DataFrame,
    test: DataFrame,
    repetitions: int = 10,
    smoothing: float = DEFAULT_SMOOTHING,
    run_id: int = 0,
) -> DataFrame:
    """Time repeated fit-and-score runs of each method and return rows for the ``timings`` table."""
    predictors = {
        "global": lambda: predict_global_mean(train, test),
        "user": lambda: predict_user_mean(train, test).rows,
        "item": lambda: predict_item_mean(train, test),
        "baseline": lambda: predict_baseline(BaselineModel.fit(train), test).rows,
        "smoothed": lambda: predict_baseline(
            BaselineModel.fit(train), test, smoothing
        ).rows,
    }
    timings = []
    for method, predict in predictors.items():
        for repetition in range(1, repetitions + 1):
            start = time.perf_counter()
            predict().write.format("noop").mode("append").save()
            timings.append(
                (run_id, method, repetition, (time.perf_counter() - start) * 1e6)
            )
    return train.sparkSession.createDataFrame(timings, SCHEMAS["timings"])
