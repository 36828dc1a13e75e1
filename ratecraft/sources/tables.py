"""Schemas and reader for the rating service's input tables, each a Parquet dataset."""

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"

SCHEMAS = {
    "ratings": f"{RATING_SCHEMA}, rated_at timestamp",
    "test_ratings": f"{RATING_SCHEMA}, rated_at timestamp",
    "personal_lists": RATING_SCHEMA,
    "movies": "item_id bigint, title string",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, action string, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": "line_id bigint, file_id bigint, folder string, line string",
    "rating_files": "file_id bigint, file_name string, declared_lines bigint",
    "personal_lines": "line_id bigint, line string",
    "timings": "run_id bigint, method string, repetition int, micros double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` without validating its rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
