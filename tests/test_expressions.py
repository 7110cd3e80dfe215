"""Column expressions: exact rounding, peak classes, clock hours and route recovery."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.functions.expressions import (
    hh24,
    peak_class,
    recover_route_code,
    recovery_rule,
    rounded_ratio,
    slice_text,
)

from helpers import ts


def half_up(n: int, d: int, places: int) -> float | None:
    """Exact half-up rounding of n/d, away from zero, by fractions."""
    if d == 0:
        return None
    q = Fraction(n, d) * 10**places
    units = int(abs(q) + Fraction(1, 2))
    return (units if q >= 0 else -units) / 10**places


def test_rounding_ties_round_up(spark):
    pairs = [(57, 200), (201, 200), (1, 8), (240, 3), (100, 3), (-57, 200), (5, 0), (None, 3),
             (3, None), (0, 7)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.29, 1.01, 0.13, 80.0, 33.33, -0.29, None, None, None, 0.0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-5000, 5000)),
                min_size=1, max_size=40), st.sampled_from([2, 4]))
def test_rounding_matches_exact_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", places)).collect()]
    assert got == [half_up(n, d, places) for n, d in pairs]


def test_peak_class_and_clock_hour(spark):
    rows = [("AM Peak", ts("2021-09-07 07:05:00")), ("PM Peak", ts("2021-09-07 16:00:00")),
            ("Midday", ts("2021-09-07 00:30:00")), (None, ts("2021-09-08 03:10:00")),
            ("am peak", ts("2021-09-07 23:59:59"))]
    df = spark.createDataFrame(rows, "period string, t timestamp_ntz")
    got = df.select(peak_class("period"), hh24("t")).collect()
    assert [tuple(r) for r in got] == [("Peak", "07"), ("Peak", "16"), ("Off Peak", "00"),
                                       ("Off Peak", "03"), ("Off Peak", "23")]


def test_clock_hour_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2019-10-02 07:30:00"),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(hh24("t")).first()[0] == "07"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_slice_text_below_one_is_null(spark):
    df = spark.createDataFrame([("abcdef",)], "s string")
    got = df.select(slice_text("s", 2, 3), slice_text("s", 2, 0), slice_text("s", 2, -2)).first()
    assert tuple(got) == ("bcd", None, None)


# Route recovery: given code, description, expected code (untrimmed).
RECOVERY_CASES = [
    ("Z9", "#A12-Main", "Z9"),
    (None, "#A12-Main", "A12"),
    (None, "Route #B2-Cross", "B2"),
    (None, "Route 70", " 70"),
    (None, "Route 7-North", " 7-North"),
    (None, "X2: East-West", "X2"),
    (None, "S4 - North", "S4 "),
    (None, "#A12", None),
    (None, "Route #B2", None),
    (None, ":x", None),
    (None, "Shuttle", None),
    (None, None, None),
    (None, "-x", None),
    (None, "#-x", None),
    (None, "route 70", None),
]


def test_route_recovery_rules(spark):
    df = spark.createDataFrame([c[:2] for c in RECOVERY_CASES], "code string, desc string")
    got = [r[0] for r in df.select(recover_route_code("code", "desc")).collect()]
    assert got == [c[2] for c in RECOVERY_CASES]


def test_route_recovery_trimmed(spark):
    df = spark.createDataFrame([(None, "Route 70"), (None, "S4 - North")], "code string, desc string")
    got = [r[0] for r in df.select(F.trim(recover_route_code("code", "desc"))).collect()]
    assert got == ["70", "S4"]


@pytest.mark.parametrize("code,desc,rule", [
    ("Z9", "#A12-Main", 0), (None, "#A12", 1), (None, "Route #B2", 2), (None, "Route 70", 3),
    (None, "X2: East", 4), (None, "S4-North", 5), (None, "Shuttle", 6), (None, None, None),
    ("Z9", None, 0),
])
def test_recovery_rule_numbers(spark, code, desc, rule):
    df = spark.createDataFrame([(code, desc)], "code string, desc string")
    assert df.select(recovery_rule("code", "desc")).first()[0] == rule
