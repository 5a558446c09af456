"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Every load and batch rebuilds the same plans. Capturing a call site for each column expression costs more than
    # building it, and the default codegen cache is too small to reuse generated code across loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master, memory and parallelism via ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently to keep executors busy while a job is planning or committing.

    Waits for all jobs to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def one_ahead(
    spark: SparkSession, results: Iterator[Result]
) -> Iterator[Iterator[Result]]:
    """Iterate over ``results``, prefetching one item in a background thread. The first fetch starts on entry."""
    compute_next = inheritable_thread_target(spark)(lambda: next(results, None))

    def iter_prefetched(future: Future) -> Iterator[Result]:
        while (result := future.result()) is not None:
            future = pool.submit(compute_next)
            yield result

    with ThreadPoolExecutor(1) as pool:
        yield iter_prefetched(pool.submit(compute_next))
