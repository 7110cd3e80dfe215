"""The 2019-to-2021 trends against exact arithmetic on generated daily parts.

Daily parts hold one row per key and day, with null, zero and positive day
totals and null destinations. The expected rows are worked out in Python with
exact fractions; the rail-only station trend must equal the rail rows of the
full boardings trend on the real tables.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from transitlens.plans.share import share_trend_from_days
from transitlens.plans.trends import boardings_trend, station_boardings_trend
from transitlens.sources.readers import Sources
from transitlens.sources.schemas import ddl_schema

from helpers import multiset, rows_of

TRANSFER_DAYS = ddl_schema("tfr_type string, mode string, tfr_to string, yearmo int,"
                           " peak string, dateday date, day_sum bigint")
BOARDING_DAYS = ddl_schema("dest string, yearmo int, peak string, dateday date, day_sum bigint")

MONTHS = [201910, 202010, 202109, 202110]
PEAKS = ["Peak", "Off Peak"]
KINDS = {"B2R": ("rail", ["S1", "S2", None]), "R2B": ("bus", ["A", "B", None])}
day_sum = st.one_of(st.none(), st.integers(0, 40))


def day_of(yearmo: int, day: int) -> dt.date:
    return dt.date(yearmo // 100, yearmo % 100, day)


def keyed(rows, key_len):
    """One row per key and day: later draws of the same key and day are dropped."""
    out = {}
    for r in rows:
        out.setdefault(r[:key_len], r)
    return list(out.values())


transfer_rows = st.lists(
    st.tuples(st.sampled_from(sorted(KINDS)), st.integers(0, 2), st.sampled_from(MONTHS),
              st.sampled_from(PEAKS), st.integers(1, 4), day_sum),
    max_size=30,
).map(lambda rows: keyed(
    [(k, KINDS[k][0], KINDS[k][1][i], m, p, day_of(m, d), s) for k, i, m, p, d, s in rows], 6))

side_rows = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "A", "B"]), st.sampled_from(MONTHS),
              st.sampled_from(PEAKS), st.integers(1, 4), day_sum),
    max_size=30,
).map(lambda rows: keyed([(dest, m, p, day_of(m, d), s) for dest, m, p, d, s in rows], 4))


def half_up(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10**places
    units = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return (units if q >= 0 else -units) / 10**places


def totals(rows, key, years=(2019, 2021)):
    """Per key and year: (sum of non-null day totals or None, number of days)."""
    out = {}
    for r in rows:
        year = (r[3] if len(r) == 7 else r[1]) // 100
        if year not in years:
            continue
        s, n = out.get((key(r), year), (None, 0))
        v = r[-1]
        out[(key(r), year)] = ((v if s is None else s + v) if v is not None else s, n + 1)
    return out


def expected_share_trend(transfers, rail, bus):
    t = totals(transfers, lambda r: (r[0], r[1], r[2], r[4]))
    b = {**{(("rail",) + k, y): v for (k, y), v in totals(rail, lambda r: (r[0], r[2])).items()},
         **{(("bus",) + k, y): v for (k, y), v in totals(bus, lambda r: (r[0], r[2])).items()}}
    rows = {}
    for ((kind, mode, to, peak), year), (t_sum, t_days) in t.items():
        b_sum, b_days = b.get(((mode, to, peak), year), (None, None)) if to is not None else (None, None)
        avg = None if t_sum is None else t_sum / t_days
        share = None
        if t_sum is not None and b_sum is not None and b_sum != 0:
            share = half_up(t_sum * b_days, t_days * b_sum, 4)
        rows.setdefault((kind, to, peak), {})[year] = (avg, share)
    out = []
    for (kind, to, peak), by_year in rows.items():
        base, comp = by_year.get(2019, (None, None)), by_year.get(2021, (None, None))
        change = None if base[1] is None or comp[1] is None else round(comp[1] - base[1], 4)
        out.append((kind, to, peak, base[0], comp[0], base[1], comp[1], change))
    return out


@settings(max_examples=12, deadline=None)
@given(transfer_rows, side_rows, side_rows)
def test_share_trend_matches_exact_arithmetic(spark, transfers, rail, bus):
    got = share_trend_from_days(spark.createDataFrame(transfers, TRANSFER_DAYS),
                                spark.createDataFrame(rail, BOARDING_DAYS),
                                spark.createDataFrame(bus, BOARDING_DAYS))
    assert rows_of(got) == multiset(expected_share_trend(transfers, rail, bus))


def test_station_trend_is_the_rail_part_of_the_boardings_trend(spark, small_dir):
    src = Sources(spark, small_dir)
    full = boardings_trend(src.rail, src.station_dim, src.bus, src.hour_period)
    rail_only = station_boardings_trend(src.rail, src.station_dim)
    assert rows_of(rail_only) == rows_of(full.where("mode = 'rail'"))
