"""Every query that has reference SQL beside its code returns the same rows as it."""

from __future__ import annotations

import inspect
import os
import pytest

from fixtape.plans import feed, logs, market, responses
from fixtape.streaming import jobs
from tests.oracle import assert_same, reference_names, reference_sql

MODULES = (logs, responses, market, feed, jobs)


def _plan(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and inspect.isfunction(f) and f.__module__ == m.__name__:
            return f
    raise LookupError(name)


NAMES = reference_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, tables, name):
    """``odd`` holds nulls, repeated rows and repeated keys in every table."""
    folder = os.path.join(data_root, tables)
    df = _plan(name)(spark, folder)
    assert_same(df, reference_sql(name), folder)
