"""Test session settings, concurrent job execution, and prefetching."""

from threading import Event

import pytest

from tallyhouse.session import one_ahead, session_settings, run_concurrently


def test_session_settings_are_restored(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "9"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failed, finished = Event(), []

    def fail():
        failed.set()
        raise OSError("the store is unreachable")

    with pytest.raises(OSError):
        run_concurrently(spark, [fail, lambda: finished.append(failed.wait(30))])
    assert finished == [True]


def test_prefetches_exactly_one_result(spark):
    started = [Event() for _ in range(3)]

    def generate_numbers():
        for number, event in enumerate(started):
            event.set()
            yield number

    with one_ahead(spark, generate_numbers()) as results:
        assert started[0].wait(30) and not started[1].is_set()
        assert next(results) == 0
        assert started[1].wait(30) and not started[2].is_set()
        assert list(results) == [1, 2]


def test_prefetch_error_is_deferred_until_result_is_consumed(spark):
    with one_ahead(spark, (1 / number for number in (1, 0))) as results:
        assert next(results) == 1
        with pytest.raises(ZeroDivisionError):
            next(results)
