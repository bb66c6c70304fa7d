"""Tests for running Spark actions concurrently."""

import signal
import time

import pytest

from shelfcast.runtime import run_concurrently


def test_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[spark.range(3).count] * 20], limit=2)


def test_interrupt_cancels_running_jobs(spark):
    def interrupt(*_):
        raise InterruptedError

    slow_action = spark.range(10**13).selectExpr("max(hash(id))").collect
    previous_handler = signal.signal(signal.SIGALRM, interrupt)
    start = time.monotonic()
    signal.alarm(1)
    try:
        with pytest.raises(InterruptedError):
            run_concurrently(
                spark, [lambda: run_concurrently(spark, [slow_action] * 3, limit=1)] * 2
            )
    finally:
        signal.signal(signal.SIGALRM, previous_handler)
    assert time.monotonic() - start < 30
