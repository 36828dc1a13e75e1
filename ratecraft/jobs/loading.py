"""Jobs that ingest ratings into tables and quarantine invalid records for repair."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from ratecraft.functions.validity import USABLE, rating_status
from ratecraft.operators.checks import reconcile_line_counts
from ratecraft.operators.joins import salted_lookup_join, union_with_label
from ratecraft.operators.screening import (
    RATING_COLUMNS,
    parse_rating_lines,
    clear_valid_raw_lines,
    usable,
)
from ratecraft.operators.validation import DEFAULT_SEED, assign_train_test_split
from ratecraft.sources.files import Folder
from ratecraft.sources.stores import AppendTable, VersionedOutput, publish, read_folders
from ratecraft.sources.tables import RATING_SCHEMA
from ratecraft.sources.text import LineChecks, read_rating_folders

REJECTED_COLUMNS = ["line_id", "file_id", "reason", "line"]


def load_rating_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    path: str,
    checks: LineChecks = LineChecks(),
) -> DataFrame:
    """Overwrite the table at ``path`` with the valid ratings from named folders of text files."""
    return publish(read_rating_folders(spark, folders, checks), path)


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the invalid rating lines and their rejection reasons."""
    rejected = parse_rating_lines(lines).filter(col("reason").isNotNull())
    return publish(rejected.select(REJECTED_COLUMNS), path)


def quarantine_ratings(datasets: dict[str, DataFrame], path: str) -> DataFrame:
    """Overwrite the table at ``path`` with invalid rows; count all rows by dataset and status."""
    ratings = union_with_label("dataset", datasets).withColumn(
        "status", rating_status()
    )
    publish(ratings.filter(col("status") != USABLE), path)
    return ratings.groupBy("dataset", "status").agg(count("*").alias("row_count"))


def extend_training_set(
    history: DataFrame,
    personal_lists: DataFrame,
    path: str,
    batch_name: str = "newcomers",
) -> DataFrame:
    """Append valid ratings from new users' lists to the training set at ``path`` and return it.

    The first run seeds the table with ``history``. Appends are idempotent: each ``batch_name`` is
    written only once across reruns.
    """
    table = AppendTable(history.sparkSession, path, RATING_SCHEMA)
    table.write("history", history)
    table.write(batch_name, usable(personal_lists))
    return table.read()


def export_split(
    ratings: DataFrame, path: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish a random train/test split as TSV files and return the rows with a ``side`` column.

    The new version at ``path`` is partitioned into ``side=train`` and ``side=test``.
    """
    spark = ratings.sparkSession
    output = VersionedOutput(spark, path)
    with output.publishing() as staging_dir:
        split_ratings = assign_train_test_split(
            ratings.select(RATING_COLUMNS), test_fraction, seed
        )
        split_ratings.write.partitionBy("side").csv(staging_dir, sep="\t")
        for side in ("train", "test"):
            Folder(spark, f"{staging_dir}/side={side}").create()
    return spark.read.csv(
        output.latest(), schema=f"{RATING_SCHEMA}, side string", sep="\t"
    )


class FileLoader:
    """Exactly-once loader for rating files whose line counts match the manifest.

    A run's ratings, rejected lines and load decisions are committed with a single rename. An
    interrupted run therefore commits nothing, and the next run retries its files.
    """

    RATINGS, REJECTED = "lines/valid=true", "lines/valid=false"
    SCHEMAS = {
        RATINGS: f"file_id bigint, {RATING_SCHEMA}",
        REJECTED: "line_id bigint, file_id bigint, reason string, line string",
        "decisions": (
            "file_id bigint, file_name string, observed bigint, expected bigint, loaded boolean"
        ),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def load(self, lines: DataFrame, manifest: DataFrame, share: float = 1.0) -> None:
        """Load pending files in ``lines`` that match the manifest, and record those that do not.

        A ``share`` below 1 processes only that fraction of the backlog, lowest ``file_id`` first,
        and defers the rest to the next run.
        """
        pending_files = (
            reconcile_line_counts(lines, manifest)
            .filter(col("observed") > 0)
            .join(self.loaded_files(), "file_id", "left_anti")
        )
        if share < 1:
            cutoff_file_id = pending_files.agg(
                percentile_approx("file_id", share)
            ).scalar()
            pending_files = pending_files.filter(col("file_id") <= cutoff_file_id)
        decisions = pending_files.join(manifest, "file_id", "left").select(
            "file_id",
            "file_name",
            "observed",
            "expected",
            col("passed").alias("loaded"),
        )

        with self._folder.staging(f"run-{uuid.uuid4().hex}") as run_dir:
            decisions.write.parquet(f"{run_dir}/decisions")
            complete_files = self._read("decisions", [run_dir]).filter("loaded")
            parsed = parse_rating_lines(
                salted_lookup_join(lines, complete_files, "file_id", "left_semi")
            )
            output_lines = clear_valid_raw_lines(
                parsed.select(*REJECTED_COLUMNS, *RATING_COLUMNS)
            )
            output_lines = output_lines.withColumn("valid", col("reason").isNull())
            output_lines.write.partitionBy("valid").parquet(f"{run_dir}/lines")
            for table in (self.RATINGS, self.REJECTED):
                Folder(self._spark, f"{run_dir}/{table}").create()

    def ratings(self) -> DataFrame:
        """Return the loaded ratings with their source ``file_id``."""
        return self._read(self.RATINGS)

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines from the loaded files."""
        return self._read(self.REJECTED)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_id`` and ``file_name`` of each loaded file."""
        return self._read("decisions").filter("loaded").select("file_id", "file_name")

    def held_back_files(self) -> DataFrame:
        """Return rejected files not yet loaded, with each distinct observed/expected count pair."""
        rejected_files = (
            self._read("decisions").filter(~col("loaded")).drop("loaded").distinct()
        )
        return rejected_files.join(self.loaded_files(), "file_id", "left_anti")

    def summary(self) -> DataFrame:
        """Return the loaded row count, rejected row count and rating sum for each loaded file."""
        rating_stats = (
            self.ratings()
            .groupBy("file_id")
            .agg(count("*").alias("loaded_rows"), F.sum("rating").alias("rating_sum"))
        )
        rejected_counts = (
            self.rejected_lines()
            .groupBy("file_id")
            .agg(count("*").alias("rejected_rows"))
        )
        return (
            self.loaded_files()
            .join(rating_stats, "file_id", "left")
            .join(rejected_counts, "file_id", "left")
            .fillna(0)
            .select(
                "file_id", "file_name", "loaded_rows", "rejected_rows", "rating_sum"
            )
        )

    def _read(self, table: str, run_dirs: list[str] | None = None) -> DataFrame:
        run_dirs = run_dirs or [
            self._folder / name for name in self._folder.names("run-")
        ]
        return read_folders(
            self._spark,
            [f"{run_dir}/{table}" for run_dir in run_dirs],
            self.SCHEMAS[table],
        )
