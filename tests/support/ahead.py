"""Run parametrized test cases concurrently, since one Spark job on small tables leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

_LOOKAHEAD = 6


@contextmanager
def running_ahead(action, cases):
    """Yield a function that prefetches the next few cases and returns ``action(case)`` or re-raises its exception."""
    futures = {}

    def get_result(case):
        for upcoming_case in cases[cases.index(case) :][:_LOOKAHEAD]:
            if upcoming_case not in futures:
                futures[upcoming_case] = pool.submit(action, upcoming_case)
        return futures[case].result()

    with ThreadPoolExecutor(_LOOKAHEAD) as pool:
        yield get_result
