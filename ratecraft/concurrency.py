"""Concurrent execution of independent job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently to use cores left idle by straggler tasks; return results in order.

    Steps inherit the caller's job group and scratch scope. If any fail, the first error in step
    order is raised once all steps have finished.
    """
    first_step, *other_steps = steps
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(step) for step in other_steps
        )
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
        return [first_step(), *(future.result() for future in futures)]
