"""Helpers for sharing a single SparkSession across tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

MAX_CONCURRENT_CHECKS = 6
CHECK_TIMEOUT_SECONDS = 600


@contextmanager
def changed_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def started_early(request, check: Callable[..., None]) -> Iterator[Callable[..., None]]:
    """Submit `check` with the parameters of each selected test that uses the calling fixture.

    Single-threaded query planning dominates on small tables, so checks run concurrently on the
    shared session. Yields a function that waits for one check and re-raises any exception from it.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CHECKS)
    futures = {
        frozenset(test.callspec.params.items()): pool.submit(
            check, **test.callspec.params
        )
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result(
            CHECK_TIMEOUT_SECONDS
        )
    finally:
        pool.shutdown(cancel_futures=True)
