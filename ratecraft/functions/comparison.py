"""Floating-point comparisons that do not depend on Spark's summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

TIE_DECIMALS = 9
TIE_WIDTH = 10.0**-TIE_DECIMALS


def quantize_score(score: Column) -> Column:
    """Quantize a score to integer units of 1e-9, so scores equal to nine decimals rank as ties."""
    # Spark's built-in rounding goes through a decimal string and is many times slower.
    return floor(score * 10.0**TIE_DECIMALS + 0.5)


def is_close(
    value: Column, reference: Column, threshold: Column | float, decimals: int = 12
) -> Column:
    """Check whether ``abs(value - reference)`` is below the threshold, to ``decimals`` places.

    The comparison is strict, so a difference mathematically equal to the threshold is never close.
    """
    return F.abs(value - reference) < threshold - 0.5 * 10.0**-decimals
