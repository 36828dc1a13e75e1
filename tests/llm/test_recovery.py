"""Test that results are unchanged when shuffle files are lost mid-job, as with executor loss."""

import random
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, expr, lit

from ratecraft.llm.jaccard_join import JaccardJoin
from ratecraft.llm.mixing import Mixture, TemperedTarget, word_count
from ratecraft.llm.pivot_index import PivotIndex
from ratecraft.llm.preferences import format_preferences
from ratecraft.llm.shards import read_sequences, write_shards
from ratecraft.sources.scratch import materialize, new_output_folder
from tests.llm.corpus import generate_text
from tests.support import NO_BROADCAST, NO_COALESCING, make_df, collect_sorted_rows

# Spark aborts a stage after four consecutive failed attempts.
FAILURES_PER_JOB = 2


@contextmanager
def losing_shuffle_files(spark) -> Iterator[None]:
    """Unregister all map outputs as stages start, and assert that a stage was retried."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    seen_stages, disrupted_jobs = set(), []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            new_stages, active_jobs = (
                set(status_tracker.getActiveStageIds()) - seen_stages,
                status_tracker.getActiveJobsIds(),
            )
            seen_stages.update(new_stages)
            if new_stages and all(
                disrupted_jobs.count(job) < FAILURES_PER_JOB for job in active_jobs
            ):
                disrupted_jobs.extend(active_jobs)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    attempt_ids = (
        stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, seen_stages)
        if stage
    )
    assert any(attempt_ids), "no stage had to be run again"


def near_duplicates(docs):
    return collect_sorted_rows(JaccardJoin.of(docs).components())


def nearest_vectors(docs):
    vectors = docs.select(
        col("doc_id").alias("vec_id"), col("token_ids").alias("vector")
    )
    return collect_sorted_rows(
        PivotIndex.build(vectors).search(vectors.filter("vec_id % 10 = 0"), k=3)
    )


def mixture(docs):
    fitted_mixture = Mixture.rake(docs, {"source": TemperedTarget(0.5)}, word_count())
    return collect_sorted_rows(fitted_mixture.sample(docs).select("doc_id"))


def shards(docs):
    spark = docs.sparkSession
    export_path = write_shards(
        docs, new_output_folder(spark, "shards"), 999, 16, 8, waves=2
    )
    index = collect_sorted_rows(spark.read.parquet(f"{unquote(export_path)}/index"))
    return index, [sequence.tolist() for sequence in read_sequences(export_path)]


def preferences(docs):
    # The turns are synthetic test data.
    turns = docs.selectExpr("doc_id div 4 AS conv_id", "doc_id AS turn", "text")
    chosen = turns.withColumn("role", lit("assistant"))
    rejected = chosen.withColumn("text", expr("if(turn % 3 = 0, 'no', text)"))
    return sorted(format_preferences(chosen, rejected).collect())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(n % 40, 80)} {n % 3}",
            "ab"[n % 5 == 0],
            rng.choices(range(999), k=8),
        )
        for n in range(200)
    ]
    schema = "doc_id bigint, text string, source string, token_ids array<int>"
    return materialize(make_df(spark, rows, schema).repartition(4))


@pytest.mark.parametrize(
    "job", [near_duplicates, nearest_vectors, mixture, shards, preferences]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, configure, docs, job):
    configure({**NO_BROADCAST, **NO_COALESCING})
    expected = job(docs)
    with losing_shuffle_files(spark):
        assert job(docs) == expected
