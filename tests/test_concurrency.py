"""Test that concurrent steps behave as if they ran on the calling thread."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from ratecraft.concurrency import run_concurrently
from ratecraft.sources.scratch import materialize, short_lived_intermediates


def test_runs_steps_concurrently_and_preserves_result_order(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(run_concurrently(spark, *[barrier.wait] * 3)) == [0, 1, 2]
    assert run_concurrently(spark, str, int, list) == ["", 0, []]


def test_propagates_exception_from_first_failing_step(spark):
    with pytest.raises(KeyError):
        run_concurrently(spark, int, {}.popitem, [].pop)


def test_steps_inherit_job_group_and_scratch_scope(spark):
    spark.sparkContext.setJobGroup("inherited", "")
    with short_lived_intermediates(spark):
        _, materialized = run_concurrently(
            spark, int, lambda: materialize(spark.range(3))
        )
        path = Path(urlparse(materialized.inputFiles()[0]).path)
    spark.sparkContext.setJobGroup("", "")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("inherited")
    assert not path.exists()
