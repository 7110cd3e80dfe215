"""Every report against its DuckDB SQL on the smallest table set and the odd one.

The SQL beside each report states what it returns independently of the Spark
code; both must give the same multiset of rows.
"""

from __future__ import annotations

import pytest

from transitlens.plans import (
    audits, bus, geo, ingest, names, rail, rollups, share, steps, stops, transfers, trends)
from transitlens.plans.catalog import report_sql, report_sql_names

from helpers import multiset

MODULES = (rail, bus, transfers, share, trends, geo, audits, ingest, steps,
           stops, names, rollups)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def plain(rows):
    """Rows as tuples, with their lists as tuples too."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("name", report_sql_names())
def test_report_matches_sql(spark, small_dir, small_duck, name):
    got = job(name)(spark, small_dir)
    rows = plain(got)
    expected = small_duck.execute(report_sql(name)).fetchall()
    assert rows, f"{name} returned no rows"
    assert multiset(rows) == multiset(plain(expected))


@pytest.mark.parametrize("name", report_sql_names())
def test_report_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    rows = plain(job(name)(spark, odd_dir))
    assert multiset(rows) == multiset(plain(odd_duck.execute(report_sql(name)).fetchall()))


def test_every_sql_has_a_job():
    for name in report_sql_names():
        assert job(name)
