"""Test helpers for building small DataFrames and comparing results."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecraft.sources.tables import RATING_SCHEMA, SCHEMAS

# Four users with means 3, 4, 2 and 3.5; the global mean is 3.2.
TINY_TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (1, 30, 1.0),
    (2, 10, 5.0),
    (2, 20, 4.0),
    (2, 40, 3.0),
    (3, 20, 2.0),
    (3, 30, 2.0),
    (4, 20, 5.0),
    (4, 40, 2.0),
]
TINY_TEST = [(1, 40, 2.0), (2, 30, 3.0), (3, 10, 4.0), (4, 30, 3.0), (3, 99, 1.0)]

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RATING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables as Parquet and return their folder. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def to_tsv_lines(rows: Iterable[Sequence]) -> list[str]:
    return ["\t".join(map(str, row)) for row in rows]


def random_ratings(
    seed: int, count: int, num_users: int, num_items: int
) -> list[tuple[int, int, float]]:
    """Generate skewed ratings in half-star steps, about a third by user 0 and a third for item 0."""
    rng = random.Random(seed)

    def sample_skewed_id(num_ids: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_ids)

    return [
        (
            sample_skewed_id(num_users),
            sample_skewed_id(num_items),
            rng.randint(2, 10) / 2,
        )
        for _ in range(count)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        # Use a table: with a view, DuckDB skips filters based on Parquet statistics that omit NaN.
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            round(value + 1e-10, 6) if isinstance(value, float) else value,
        )

    return sorted(map(tuple, result), key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual: object, expected: object, tolerance: float = 1e-9) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    counts = len(actual_rows), len(expected_rows)
    assert counts[0] == counts[1], "{} rows instead of {}".format(*counts)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
