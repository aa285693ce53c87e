import threading
import time

import pytest

from skymart.parallel import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(name: str) -> str:
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")
    ) == ["first", "second"]


def test_error_propagates_only_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_steps_inherit_local_properties_from_caller(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "night shift")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("owner")) == [
        "night shift"
    ]
