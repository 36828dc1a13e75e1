"""The five prediction methods, implemented as expressions over feature columns.

The features are ``global_mean``, ``user_mean``, ``item_mean``, ``item_deviation`` and
``smoothed_deviation``. The last three are null for cold-start items, which use the global mean.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from ratecraft.functions.scale import denormalize

UNSMOOTHED_METHODS = ("global", "user", "item", "baseline")
FEATURES = (
    "global_mean",
    "user_mean",
    "item_mean",
    "item_deviation",
    "smoothed_deviation",
)
ALL_METHODS = (*UNSMOOTHED_METHODS, "smoothed")


def baseline_prediction(deviation: Column) -> Column:
    """Adjust the user mean by an item deviation, falling back to the global mean if it is null."""
    return coalesce(denormalize(deviation, col("user_mean")), col("global_mean"))


def prediction(method: str) -> Column:
    """Return the prediction expression for ``method``. Assumes the user was seen in training."""
    match method:
        case "global":
            return col("global_mean")
        case "user":
            return col("user_mean")
        case "item":
            return coalesce("item_mean", "global_mean")
        case "baseline":
            return baseline_prediction(col("item_deviation"))
        case "smoothed":
            return baseline_prediction(col("smoothed_deviation"))
    raise ValueError(f"unknown method {method!r}; expected one of {ALL_METHODS}")


def abs_error(method: str) -> Column:
    """Return the absolute error of ``method`` against the actual rating."""
    return F.abs(prediction(method) - col("rating"))


def explode_methods(
    methods: Sequence[str], **column_builders: Callable[[str], Column]
) -> Column:
    """Explode into one row per method, with a ``method`` column and one column per builder.

    Inside ``agg``, this evaluates all methods in one pass and emits each row even for empty input.
    """
    method_structs = [
        struct(
            lit(method).alias("method"),
            *(builder(method).alias(name) for name, builder in column_builders.items()),
        )
        for method in methods
    ]
    return inline(array(*method_structs))
