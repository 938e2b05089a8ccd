"""Discover the built-in queries that have a SQL equivalent and run their checks concurrently."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import emberline.queries

WORKERS = 5


def _collect_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    queries = {}
    for module_info in pkgutil.iter_modules(emberline.queries.__path__):
        members = vars(importlib.import_module(f"emberline.queries.{module_info.name}"))
        for name, member in members.items():
            if callable(member) and f"{name.upper()}_SQL" in members:
                queries[name] = member, members[f"{name.upper()}_SQL"]
    return queries


QUERIES = _collect_queries_with_sql()


@contextmanager
def checked_ahead(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check(name)` for every selected test that uses the requesting fixture.

    On small inputs a single query leaves most cores idle, so the checks run in a thread pool.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(WORKERS) as pool:
        yield {name: pool.submit(check, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
