"""Smoothing parameter tuning and linear blending of the methods, evaluated on held-out ratings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ratecraft.functions.methods import abs_error, baseline_prediction, prediction
from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.operators.baseline import BaselineModel
from ratecraft.sources.scratch import materialize, materialize_and_measure

SWEEP_SMOOTHINGS = (0.0, 0.00001, 0.0001, DEFAULT_SMOOTHING, 0.01, 0.1)
RARE_ITEM_RATINGS = 5
BLENDED_METHODS = ("user", "item", "baseline")
GRID_POINTS = 48
POINTS_PER_LOCAL_MINIMUM = 9


def smoothing_sweep(
    model: BaselineModel,
    test: DataFrame,
    smoothings: Sequence[float] = SWEEP_SMOOTHINGS,
) -> DataFrame:
    """Compute the baseline MAE for each smoothing value, overall and on rarely rated items."""
    is_rare_item = col("item_ratings") <= RARE_ITEM_RATINGS

    def build_metrics(smoothing: float) -> Column:
        error = _abs_error_for_smoothing(model, smoothing)
        return struct(
            lit(float(smoothing)).alias("smoothing"),
            F.count("*").alias("scored_rows"),
            avg(error).alias("mae"),
            avg(when(is_rare_item, error)).alias("rare_item_mae"),
        )

    return model.features(test).agg(inline(array(*map(build_metrics, smoothings))))


def tune_smoothing(
    model: BaselineModel,
    test: DataFrame,
    upper_bound: float = 0.1,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Return one row with the best smoothing value in [0, ``upper_bound``] and its MAE.

    The MAE may have several local minima, so a grid search covers the whole range and is refined
    around each local minimum that could improve the MAE by more than ``tolerance``. A whole grid
    is evaluated in one scan. The row also includes the MAE with default and with no smoothing.
    """
    input_cols = ["rating", "global_mean", "user_mean", "item_ratings", "deviation_sum"]
    features = materialize(model.features(test).select(input_cols))
    num_users = max(model.totals.users, 1)

    def build_grid(low: float, high: float, num_points: int) -> list[float]:
        # Use log spacing: smoothing is a pseudo-count of neutral ratings with a logarithmic effect.
        log_points = np.linspace(
            np.log1p(low * num_users), np.log1p(high * num_users), num_points
        )
        return [low, *(np.expm1(log_points[1:-1]) / num_users).tolist(), high]

    def compute_maes(smoothings: set[float]) -> dict[float, float]:
        exploded = features.withColumn("smoothing", explode(lit(sorted(smoothings))))
        mae = avg(_abs_error_for_smoothing(model, col("smoothing")))
        return dict(exploded.groupBy("smoothing").agg(mae).collect())

    grids = [build_grid(0.0, upper_bound, GRID_POINTS)]
    maes = compute_maes({*grids[0], DEFAULT_SMOOTHING})
    best = None
    while maes and grids:
        best = min((s for s in maes if s <= upper_bound), key=lambda s: (maes[s], s))
        intervals = [
            bounds
            for grid in grids
            for bounds in _find_candidate_intervals(grid, maes, maes[best] - tolerance)
        ]
        grids = [
            build_grid(low, high, POINTS_PER_LOCAL_MINIMUM) for low, high in intervals
        ]
        if grids:
            maes |= compute_maes({s for grid in grids for s in grid})

    result = {
        "smoothing": best,
        "best_mae": maes.get(best),
        "default_mae": maes.get(DEFAULT_SMOOTHING),
        "plain_mae": maes.get(0.0),
    }
    return test.sparkSession.range(1).select(*_double_literals(result))


def fit_blend(
    model: BaselineModel, test: DataFrame, is_fit_row: Column, penalty: float = 1.0
) -> DataFrame:
    """Fit a linear blend of the user, item and baseline predictions and return one summary row.

    The coefficients are fitted on test rows matching ``is_fit_row``, using ridge regression with
    an unpenalized intercept. The remaining rows are used to compare the blend with the baseline.
    """
    variables = [*map(prediction, BLENDED_METHODS), col("rating")]
    inputs = model.features(test).select(
        is_fit_row.alias("fits"),
        array(*variables).alias("variables"),
        abs_error("baseline").alias("baseline_error"),
    )
    values = [col("variables")[index] for index in range(len(variables))]
    fit_values = [when(col("fits"), value) for value in values]
    scored, moments = materialize_and_measure(
        inputs,
        count=count_if("fits"),
        means=array(*map(avg, fit_values)),
        covariances=array(
            *(covar_pop(a, b) for a in fit_values[:-1] for b in fit_values)
        ),
    )

    names = ["intercept", *(f"w_{method}" for method in BLENDED_METHODS)]
    solution = (
        _solve_ridge_regression(**moments, penalty=penalty)
        if moments["count"]
        else [None] * len(names)
    )
    intercept, *weights = coefficients = _double_literals(dict(zip(names, solution)))
    blended = sum((weight * value for weight, value in zip(weights, values)), intercept)
    return scored.filter(~col("fits")).agg(
        lit(moments["count"]).cast("bigint").alias("fit_rows"),
        F.count("*").alias("check_rows"),
        *coefficients,
        avg(F.abs(blended - values[-1])).alias("blend_mae"),
        avg("baseline_error").alias("baseline_mae"),
    )


def _solve_ridge_regression(
    count: int, means: list[float], covariances: list[float], penalty: float
) -> list[float]:
    """Return the intercept and weights that predict the last variable from the others."""
    num_features = len(means) - 1
    scatter = count * np.reshape(covariances, (num_features, num_features + 1))
    weights = np.linalg.solve(
        scatter[:, :-1] + penalty * np.eye(num_features), scatter[:, -1]
    )
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def _find_candidate_intervals(
    grid: list[float], maes: dict[float, float], target: float
) -> list[tuple[float, float]]:
    """Return the intervals around a grid's local minima where the MAE could fall below ``target``.

    Assuming local convexity, the MAE can drop below a sampled minimum by at most the largest
    increase from that minimum to the nearby grid points.
    """
    intervals = []
    for index, point in enumerate(grid):
        bracket = grid[max(index - 1, 0) : index + 2]
        nearby = grid[max(index - 2, 0) : index + 3]
        max_drop = max(maes[s] for s in nearby) - maes[point]
        if (
            maes[point] <= min(maes[s] for s in bracket)
            and maes[point] - max_drop < target
        ):
            intervals.append((bracket[0], bracket[-1]))
    return intervals


def _abs_error_for_smoothing(model: BaselineModel, smoothing: Column | float) -> Column:
    return F.abs(baseline_prediction(model.deviation(smoothing)) - col("rating"))


def _double_literals(values: dict[str, float | None]) -> list[Column]:
    return [lit(value).cast("double").alias(name) for name, value in values.items()]
