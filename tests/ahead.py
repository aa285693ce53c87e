"""Run parametrised test cases in background threads, since small Spark jobs mostly wait."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_cases_in_background(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit `run_case` with the parameters of each test that uses the calling module fixture.

    Yields a function that takes the same parameters and waits for that case's result.
    """
    cases = dict.fromkeys(
        frozenset(item.callspec.params.items())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    futures = {case: pool.submit(run_case, **dict(case)) for case in cases}
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
