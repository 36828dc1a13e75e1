"""Expressions for bucketing rows by calendar period, rating count or hash."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    date_from_unix_date,
    floor,
    length,
    lit,
    md5,
    substring,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
PAIR_HASH_VALUES = 2**32


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period(timestamp: Column, unit: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``'month'``, ``'quarter'`` or ``'year'``."""
    return trunc(utc_day(timestamp), unit)


def rating_count_bucket(rating_count: Column) -> Column:
    """Round a positive count down to a power of two. A null count maps to 0."""
    return coalesce(F.pow(2.0, length(F.bin(rating_count)) - 1), lit(0)).cast("bigint")


def pair_hash(seed: int) -> Column:
    """Return a deterministic hash of the user-item pair in ``[0, PAIR_HASH_VALUES)``.

    Uses a prefix of the MD5 of ``seed:user_id:item_id``, so other tools can reproduce a split.
    """
    digest = md5(concat_ws(":", lit(seed), "user_id", "item_id"))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
