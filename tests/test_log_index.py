"""The index of a log archive spares files and never changes what a search finds.

Log lines are made up for the test.
"""

from __future__ import annotations

import pytest

from fixtape.schemas import FIX_LINES
from fixtape.sources.log_index import possible_files, search_archive, update_index

DAYS = [["55=AAA", "login 😀 ok", ""], ["55=BBB", "sesión", "55=BBB"], ["no", "55=A"]]
NEEDLES = ["55=A", "55=AAA", "😀 o", "SESIÓN", "sesión", "5", "", None, "55=A", "absent"]


def _add(spark, folder: str, day: int) -> None:
    rows = [(10 * day + k, f"day{day} +%.log", v) for k, v in enumerate(DAYS[day])]
    spark.createDataFrame(rows, FIX_LINES).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def archive(spark, scratch):
    folder = f"{scratch}/day logs+%20"
    for day in (0, 1):
        _add(spark, folder, day)
    return folder


def _expected(days: int) -> list[tuple]:
    return sorted((n, 10 * d + k, v) for n in {n for n in NEEDLES if n is not None}
                  for d in range(days) for k, v in enumerate(DAYS[d]) if n in v)


def _found(spark, archive, index) -> list[tuple]:
    return sorted((r["needle"], r["line_id"], r["value"]) for r in search_archive(spark, archive, index, NEEDLES).collect())


def test_same_lines_before_and_after_each_update(spark, scratch, archive):
    index = f"{scratch}/index"
    assert _found(spark, archive, index) == _expected(2)  # nothing is indexed yet
    assert update_index(spark, archive, index) == 2
    assert _found(spark, archive, index) == _expected(2)
    _add(spark, archive, 2)
    assert _found(spark, archive, index) == _expected(3)  # the new file is read without its index
    assert update_index(spark, archive, index) == 1
    assert update_index(spark, archive, index) == 0
    assert _found(spark, archive, index) == _expected(3)


def test_files_that_cannot_match_are_not_read(spark, scratch, archive):
    index = f"{scratch}/index"
    update_index(spark, archive, index)
    assert len(possible_files(spark, archive, index, ["55=AAA"])) == 1
    assert len(possible_files(spark, archive, index, ["55=AAA", "sesión"])) == 2
    assert len(possible_files(spark, archive, index, ["5"])) == 2
    assert possible_files(spark, archive, index, ["absent"]) == []
    found = search_archive(spark, archive, index, ["55=AAA"])
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.collectToPython()
    scan = plan.collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_no_search_text(spark, scratch, archive):
    assert search_archive(spark, archive, f"{scratch}/index", [None]).count() == 0
