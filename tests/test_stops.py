"""Stop reports worked out by hand, and against plain searches. All rows are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from transitlens.plans.access import access_origin_nodes
from transitlens.plans.rollups import COUNT_ERROR, boardings_cube, daily_stop_sketches, stops_served
from transitlens.plans.stops import (
    bus_stop_headways,
    fill_event_routes,
    in_space,
    stop_directory,
    stop_nearest_station,
)

from helpers import d, rows_of, table, ts
from test_reports_by_hand import HOURS, bus_row, rows_of_list


@pytest.fixture(scope="module")
def hours(spark):
    return table(spark, "hour_period", HOURS)


def passing(day, time, event_id, **other):
    return bus_row(day, 7, 1) | {"i_event_time": ts(f"{day} {time}"), "event_id": event_id} | other


def test_headways_end_with_the_day_and_the_period(spark, hours):
    rows = [
        passing("2021-09-07", "07:00:00", 1), passing("2021-09-07", "07:30:00", 3), passing("2021-09-07", "07:10:00", 2),
        passing("2021-09-07", "07:10:00", 2), passing("2021-09-07", "07:10:00", 2),     # copies of one event
        passing("2021-09-07", "08:59:30", 4), passing("2021-09-07", "09:00:00", 5),     # the peak ends between them
        passing("2021-09-08", "08:00:00", 6), passing("2021-09-08", "08:00:00", 7, place_name="other"),  # equal times
        passing("2021-09-08", "16:00:00", 8), passing("2021-09-08", "07:00:00", 9, route=None),
        passing("2021-09-09", "16:00:00", 10), passing("2021-09-12", "16:05:00", 11, date_service_type="Sunday")]
    out = {r.period: r for r in bus_stop_headways(table(spark, "bus_movement", rows), hours).collect()}
    am, gaps = out["AM Peak"], [10, 20, 89.5, 0]
    assert (am.date_year_month, am.reg_id, am.route, am.visits, am.longest_gap) == (202109, 7, "A1", 6, 89.5)
    assert am.avg_headway == pytest.approx(sum(gaps) / 4)
    assert am.avg_wait == pytest.approx(sum(g * g for g in gaps) / (2 * sum(gaps)))
    assert tuple(out["PM Peak"])[4:] == (2, None, None, None)


def test_no_wait_between_equal_times(spark, hours):
    rows = [passing("2021-09-08", "08:00:00", i) for i in (1, 2)]
    assert tuple(bus_stop_headways(table(spark, "bus_movement", rows), hours).first())[4:] == (2, 0.0, 0.0, None)


def test_directory_of_stops_known_to_one_source_only(spark):
    bus = table(spark, "bus_movement", [
        {"place_id": 1, "place_name": n, "route": r, "svc_date": d(day)} for n, r, day in [
            ("Elm St", "70", "2021-09-02"), ("ELM ST", "X2", "2021-09-01"), ("Elm St", None, "2021-09-03"),
            ("ELM ST", "X2", "2021-09-01")]])
    sched = table(spark, "sched_stops", [{"reg_id": i, "route": r} for i, r in [(1, "16E"), (2, "70"), (2, "70")]])
    geo = table(spark, "stop_geo", [{"reg_id": i, "x_coord": i + 0.5, "y_coord": -1.0} for i in (1, 3)])
    assert {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in stop_directory(bus, sched, geo).collect()} == {
        (1, "ELM ST", 1.5, -1.0, ("16E", "70", "X2"), True, d("2021-09-01"), d("2021-09-03")),
        (2, None, None, None, ("70",), True, None, None),
        (3, None, 3.5, -1.0, (), False, None, None)}


def metres(a, b):
    (x1, y1), (x2, y2) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, half)))


def test_nearest_station_anywhere_on_earth(spark):
    rng = random.Random(4)
    near = [(-77 + rng.random() / 9, 38.9 + rng.random() / 9) for _ in range(40)]
    far = [(179.99, 10), (-179.99, 10), (0, 90), (50, -89.9), (103, -38.9), (-77.05, 38.95)]
    stations = {f"S{i:02}": p for i, p in enumerate(near[:25] + far[:2] + [near[0]])}
    stops = dict(enumerate(near + far + near[:1]))
    out = stop_nearest_station(
        table(spark, "stop_geo", [{"reg_id": i, "x_coord": float(x), "y_coord": float(y)} for i, (x, y) in stops.items()]),
        table(spark, "station_geo", [{"mstn_id": i, "x_coord": float(x), "y_coord": float(y)} for i, (x, y) in stations.items()]))
    found = {r.reg_id: (r.mstn_id, r.distance_m) for r in out.collect()}
    assert len(found) == len(stops)
    for i, place in stops.items():
        nearest = min((round(metres(place, s), 4), name) for name, s in stations.items())
        assert found[i][0] == nearest[1] and found[i][1] == pytest.approx(nearest[0], abs=1e-3)


def test_routes_are_filled_only_where_the_schedule_leaves_no_choice(spark):
    sched = table(spark, "sched_stops", [
        {"reg_id": s, "stop_sequence": q, "route": r, "pattern_id": p} for s, q, r, p in [
            (1, 1, "70", "70_1"), (1, 1, "70", "70_1"), (1, 2, "70", "70_2"), (2, 1, "70", "70_1"), (2, 1, "X2", "X2_1")]])
    events = [(1, 1, None, None), (1, None, None, None), (2, 1, None, None), (2, 1, None, "X2_1"), (2, 1, "70", None),
              (2, 1, "16", None), (1, 1, "70", "zz"), (3, 1, None, None), (1, 1, None, None)]
    bus = table(spark, "bus_movement", [
        {"event_id": i, "place_id": s, "i_stop_sequence": q, "route": r, "route_id": p} for i, (s, q, r, p) in enumerate(events)])
    out = fill_event_routes(bus, sched)
    assert out.columns == [*bus.columns, "route_source"]
    assert rows_of(out, "event_id", "route", "route_id", "route_source") == rows_of_list([
        (0, "70", "70_1", "schedule"), (1, "70", None, "schedule"), (2, None, None, "none"), (3, "X2", "X2_1", "schedule"),
        (4, "70", "70_1", "given"), (5, "16", None, "given"), (6, "70", "zz", "given"), (7, None, None, "none"),
        (8, "70", "70_1", "schedule")])


@pytest.mark.parametrize("spread", [0.004, 0.02])
def test_origins_as_chosen_one_by_one(spark, spread):
    rng = random.Random(8)
    rows = [("bus" if i % 4 else "rail", f"n{i}", rng.randint(1, 20) / 4, 10 + rng.random() * spread, 50 + rng.random() * spread)
            for i in range(150)]
    chosen, expected = [], {}
    for mode, node, n, x, y in sorted(rows, key=lambda r: (-r[2], r[0], r[1])):
        near = [o for o in chosen if metres((x, y), o[2:]) <= 400]
        if not near:
            chosen.append((mode, node, x, y))
        expected[node] = (near or [(mode, node)])[0][:2]
    nodes = spark.createDataFrame(rows, "mode string, node string, boardings double, x_coord double, y_coord double")
    placed = nodes.select("mode", "node", "boardings").join(in_space(nodes, "node"), "node")
    assert {r.node: (r.origin_mode, r.origin_node) for r in access_origin_nodes(placed).collect()} == expected


def test_no_nodes_no_origins(spark):
    none = spark.createDataFrame([], "mode string, node string, boardings double, x double, y double, z double")
    assert access_origin_nodes(none).collect() == []


def test_subtotals_keep_missing_routes_apart_from_totals(spark, hours):
    bus = table(spark, "bus_movement", [bus_row("2021-09-07", 7, 5), bus_row("2021-09-07", 7, 2, route="B"),
                                        bus_row("2021-10-07", 12, 3) | {"route": None}])
    out = boardings_cube(bus, hours)
    assert rows_of(out.where("grouped_by = 'route'"), "route", "boardings", "events") == rows_of_list(
        [("A1", 5, 1), ("B", 2, 1), (None, 3, 1)])
    assert rows_of(out.where("grouped_by = ''"), "route", "boardings", "events") == rows_of_list([(None, 10, 3)])
    assert out.select("grouped_by").distinct().count() == 16


def test_sketches_of_days_count_stops_over_any_span(spark):
    days = [d(f"2021-09-{i:02}") for i in range(1, 9)]
    bus = spark.range(40_000).select(
        F.lit("70").alias("route"), F.expr("date_add(date '2021-09-01', cast(id % 8 as int))").alias("svc_date"),
        (F.col("id") % 9_000 + F.col("id") % 8 * 500).alias("place_id"))
    spans = [(days[0], days[7]), (days[2], days[4]), (days[7], days[7])]
    found = {(r.first_day, r.last_day): r for r in stops_served(daily_stop_sketches(bus), spans).collect()}
    for first, last in spans:
        exact = bus.where(F.col("svc_date").between(first, last)).select("place_id").distinct().count()
        assert abs(found[first, last].approx_stops - exact) <= COUNT_ERROR * exact
        assert found[first, last].service_days == (last - first).days + 1
