"""Parse and validate raw rating rows, events and text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    raise_error,
    size,
    split,
    when,
)

from ratecraft.functions.fields import (
    parse_decimal,
    parse_integer,
    is_blank,
    trim_padding,
)
from ratecraft.functions.validity import (
    is_rate_event,
    is_retract_event,
    is_usable,
    is_in_rating_range,
    rating_status,
)

PAIR_KEYS = ["user_id", "item_id"]
RATING_TYPES = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
RATING_COLUMNS = list(RATING_TYPES)

# Fast path for the common valid format. Only non-matching lines need per-field validation.
CANONICAL_RATING_PATTERN = (
    r"\A[0-9]{1,18}\t[0-9]{1,18}\t(?:[1-4](?:\.[0-9]+)?|5(?:\.0)?)(?:\t|\z)"
)


def usable(ratings: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rows with both ids and a rating in the valid range.

    In strict mode, an invalid row fails the job that reads it.
    """
    if not strict:
        return ratings.filter(is_usable())
    failure = raise_error(concat(lit("unusable rating: "), rating_status()))
    return ratings.filter(when(is_usable(), True).otherwise(failure))


def get_rate_events(events: DataFrame) -> DataFrame:
    """Return the valid rate events, deduplicated by ``event_id`` to drop redeliveries."""
    return events.filter(is_rate_event()).drop("action").dropDuplicates(["event_id"])


def get_rating_changes(events: DataFrame) -> DataFrame:
    """Return the events that set or retract a rating. Retractions have a null ``rating``."""
    return events.filter(is_rate_event() | is_retract_event()).select(
        *PAIR_KEYS,
        "event_id",
        when(is_rate_event(), col("rating")).alias("rating"),
        "rated_at"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse a tab-separated ``line`` into ``user_id``, ``item_id``, ``rating`` and ``reason``.

    ``reason`` is null for valid lines. For invalid lines it holds the first validation error,
    and the parsed columns are null. Fields after the third are ignored.
    """
    fields = split("line", "\t", 4)
    user, item, rating = (get(fields, index) for index in range(3))
    reason = (
        when(col("line").rlike(CANONICAL_RATING_PATTERN), None)
        .when(is_blank(col("line")), "blank")
        .when(rating.isNull(), "short")
        .when(parse_integer(user).isNull(), "user")
        .when(parse_integer(item).isNull(), "item")
        .when(parse_decimal(rating).isNull(), "rating")
        .when(~is_in_rating_range(parse_decimal(rating)), "range")
    )
    valid_fields = when(col("reason").isNull(), fields)
    parsed_columns = {
        name: get(valid_fields, index).cast(data_type)
        for index, (name, data_type) in enumerate(RATING_TYPES.items())
    }
    return lines.withColumn("reason", reason).withColumns(parsed_columns)


def parse_personal_lines(lines: DataFrame) -> DataFrame:
    """Parse ``item,title[,rating]`` lines into ``item_id``, ``title``, ``rating`` and ``reason``.

    The format has no quoting, and trailing commas are ignored. Unrated items have a null
    ``rating``. ``reason`` holds the first validation error, or null for valid lines.
    """
    fields = split(expr("trim(TRAILING ',' FROM line)"), ",", 4)
    parsed = lines.withColumns(
        {
            "item_id": parse_integer(get(fields, 0)),
            "title": trim_padding(get(fields, 1)),
            "rating": parse_decimal(get(fields, 2)),
        }
    )
    reason = (
        when(is_blank(col("line")), "blank")
        .when(size(fields) < 2, "short")
        .when(size(fields) > 3, "long")
        .when(col("item_id").isNull(), "item")
        .when((size(fields) == 3) & col("rating").isNull(), "rating")
        .when(~is_in_rating_range(col("rating")), "range")
    )
    return parsed.withColumn("reason", reason)


def clear_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Null out the raw ``line`` of valid rows before a write; it is large and no longer needed."""
    return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))
