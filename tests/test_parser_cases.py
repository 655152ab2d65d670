"""FIX parsing and search on hand-written lines (^ stands for SOH, U+0001).

The lines are made up for the test; they exercise Java split("=") acceptance rules.
"""

from __future__ import annotations

import pytest

from fixtape import configure
from fixtape.operators import logs

SOH = "\u0001"

PARSER_CASES = [
    ("8=FIX.4.4^35=0^", {"8": "FIX.4.4", "35": "0"}),
    ("", {}),
    ("junk", {}),
    ("58=", {}),
    ("58=a=b", {}),
    ("58=a=", {"58": "a"}),
    ("58=a==", {"58": "a"}),
    ("58==a", {}),
    ("=a", {"": "a"}),
    ("=", {}),
    ("270=1^270=2", {"270": "2"}),
    ("270=1^270=", {"270": "1"}),
    ("35=0^^34=7", {"35": "0", "34": "7"}),
    (" 55 = A ", {" 55 ": " A "}),
    ("09:00 : 8=FIX.4.4^35=0", {"09:00 : 8": "FIX.4.4", "35": "0"}),
]


def _lines(spark, values):
    rows = [(i + 1, "f.log", v.replace("^", SOH)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file string, value string")


def test_parser_cases(spark):
    configure(spark)
    lines = _lines(spark, [v for v, _ in PARSER_CASES])
    got = {r["line_id"]: dict(r["fields"]) for r in logs.fix_messages(lines).collect()}
    for i, (_, expected) in enumerate(PARSER_CASES):
        assert got[i + 1] == expected, PARSER_CASES[i]


def test_rendering_sorted_by_tag(spark):
    configure(spark)
    lines = _lines(spark, ["35=0^10=1^9=2", ""])
    got = {r["line_id"]: r["fields_text"] for r in logs.fix_messages(lines).collect()}
    assert got == {1: "{10=1, 35=0, 9=2}", 2: "{}"}


def test_fields_and_rejects_cover_every_non_empty_token(spark):
    configure(spark)
    values = [v for v, _ in PARSER_CASES]
    lines = _lines(spark, values)
    accepted = {(r["line_id"], r["pos"]) for r in logs.fix_fields(lines).collect()}
    rejected = {(r["line_id"], r["pos"]): r["reason"] for r in logs.fix_rejects(lines).collect()}
    assert not accepted & set(rejected)
    expected = {(i + 1, p) for i, v in enumerate(values)
                for p, t in enumerate(v.replace("^", SOH).split(SOH)) if t != ""}
    assert accepted | set(rejected) == expected
    reasons = {values[line - 1].replace("^", SOH).split(SOH)[pos]: why for (line, pos), why in rejected.items()}
    assert reasons["junk"] == "no_separator"
    assert reasons["58="] == "empty_value"
    assert reasons["="] == "empty_value"
    assert reasons["58=a=b"] == "extra_separator"
    assert reasons["58==a"] == "extra_separator"


SEARCH_LINES = ["35=A^55=ABC", "135=A", "35=AE", ""]


@pytest.mark.parametrize("needle,expected", [
    (None, []), ("", [1, 2, 3, 4]), (" ", []), ("35=A", [1, 2, 3]), ("abc", []), ("35=.", []), ("A^55", [1]),
])
def test_search_cases(spark, needle, expected):
    configure(spark)
    lines = _lines(spark, SEARCH_LINES)
    if needle is not None:
        needle = needle.replace("^", SOH)
    got = sorted(r["line_id"] for r in logs.log_search(lines, needle).collect())
    assert got == expected


def test_entries_split_on_start_tag(spark):
    configure(spark)
    line = "35=X^34=3^268=2^279=0^269=0^55=A^270=1^271=2^279=2^269=1^55=A^270=3^10=1"
    got = logs.fix_entries(_lines(spark, [line])).orderBy("entry_pos").collect()
    assert [r["entry_pos"] for r in got] == [1, 2]
    assert dict(got[0]["header"]) == {"35": "X", "34": "3", "268": "2"}
    assert dict(got[0]["entry"]) == {"279": "0", "269": "0", "55": "A", "270": "1", "271": "2"}
    assert dict(got[1]["entry"]) == {"279": "2", "269": "1", "55": "A", "270": "3"}


def test_typed_columns_do_not_trim(spark):
    configure(spark)
    lines = _lines(spark, ["35=0^34= 34^52=20240306-12:00:00.5^43=Y", "34=12^52=20240306-12:00:00.1234567^43=N"])
    got = {r["line_id"]: r for r in logs.fix_columns(lines).collect()}
    assert got[1]["seq_num"] is None and got[1]["poss_dup"] is True
    assert got[1]["sending_time"].microsecond == 500000
    assert got[2]["seq_num"] == 12 and got[2]["sending_time"] is None and got[2]["poss_dup"] is False
