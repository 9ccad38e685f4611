"""Helpers for running batch and streaming jobs in tests."""

import inspect
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from pitlens.plans import (
    feed,
    players,
    teams,
)
from pitlens.streaming.job import Mode, StreamOptions
from pitlens.streaming.runner import StreamRunner

# Disable restarts so that a broken job fails its test immediately.
BACKLOG = StreamOptions(max_restarts=0)
CATCH_UP = StreamOptions(Mode.CATCH_UP, max_restarts=0)
LIVE = StreamOptions(Mode.LIVE, max_restarts=0)


def is_streaming_job(job) -> bool:
    return "options" in inspect.signature(job).parameters


def run(job, spark: SparkSession, data_dir: str, **arguments) -> DataFrame:
    if is_streaming_job(job):
        arguments.setdefault("options", BACKLOG)
    return job(spark, data_dir, **arguments)


def wait_until(condition, timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


@contextmanager
def running_live(
    job, spark: SparkSession, data_dir: str, **arguments
) -> Iterator[None]:
    """Run a job in live mode on a background thread and stop it gracefully on exit."""
    with ThreadPoolExecutor(1) as pool:
        with patch.object(
            StreamRunner, "run", autospec=True, side_effect=StreamRunner.run
        ) as spy:
            future = pool.submit(job, spark, data_dir, options=LIVE, **arguments)
            wait_until(lambda: spy.call_args or future.done() and future.result())
        try:
            yield
        finally:
            spy.call_args.args[0].stop()
        future.result()


def get_selected_jobs(request, **parameters) -> list:
    """Return the ``job`` of each selected test in the requesting module matching ``parameters``."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return [case["job"] for case in cases if parameters.items() <= case.items()]
