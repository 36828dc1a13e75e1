"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That cuts lineage, survives the loss of
executors, and tells the planner their true size before it decides whether to broadcast them.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ratecraft.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_scoped_folder: ContextVar[Folder | None] = ContextVar("scoped_folder", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job run's tables and reports."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", label, path)
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame backed by those files.

    The files are kept until the DataFrame is released or the application exits.
    """
    spark = rows.sparkSession
    folder = _scoped_folder.get() or _new_intermediates_folder(
        spark, get_shared_folder(spark)
    )
    path, cleanup = folder.removable_child("table")
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``.

    Released DataFrames must not be read again. Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _cleanup_callbacks:
            _cleanup_callbacks.pop(df)()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected when the returned DataFrame is written.

    Write it without further transformations: Spark only avoids double-counting retried tasks
    in a job's final stage.
    """
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results materialized within the block when it exits."""
    with Folder(spark, get_shared_folder(spark)).scoped_child(
        "intermediates"
    ) as scratch_dir:
        token = _scoped_folder.set(Folder(spark, scratch_dir))
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@cache
def _new_intermediates_folder(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, Folder(spark, parent).temporary_child("intermediates"))


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="ratecraft-", ignore_cleanup_errors=True)
