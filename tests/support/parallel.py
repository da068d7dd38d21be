"""Run parametrized test cases concurrently, because a single small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each selected test using the fixture; yield futures by node ID."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            test.nodeid: pool.submit(run_case, **test.callspec.params) for test in tests
        }
        pool.shutdown(cancel_futures=True)
