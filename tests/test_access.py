"""How far each station and stop reaches, against shortest paths over all pairs. All rows are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from transitlens.plans.access import access_within_minutes, morning_arrivals, network_moves, network_nodes, reached_nodes

from helpers import rows_of, table
from test_reports_by_hand import bus_row, rail_row, rows_of_list


def metres(a, b):
    (x1, y1), (x2, y2) = [[math.radians(v) for v in p] for p in (a, b)]
    half = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def test_every_quickest_way_is_found(spark):
    rng = random.Random(3)
    stations = {f"S{i}": (10 + rng.random() * 0.3, 50 + rng.random() * 0.2) for i in range(12)}
    stops = {i: (10 + rng.random() * 0.06, 50 + rng.random() * 0.04) for i in range(110)}
    calls = [(f"P{p}", q, rng.randrange(110)) for p in range(9) for q in range(12)]
    lines = [(s, rng.choice("AB")) for s in stations for _ in range(2)]
    places = [*stations.items(), *stops.items()]
    at = {name: i for i, (name, _) in enumerate(places)}
    best = np.full((len(places), len(places)), np.inf)

    def move(a, b, minutes):
        best[at[a], at[b]] = min(best[at[a], at[b]], minutes)

    for a, x in places:
        for b, y in places:
            if metres(x, y) <= 400:
                move(a, b, metres(x, y) / 80)
    for p, q, a in calls:
        for r, s, b in calls:
            if p == r and q < s:
                move(a, b, 5 + metres(stops[a], stops[b]) / 250)
    for a, line in lines:
        for b, other in lines:
            if line == other:
                move(a, b, 5 + metres(stations[a], stations[b]) / 600)
    np.fill_diagonal(best, 0)
    for k in range(len(places)):
        best = np.minimum(best, best[:, k:k + 1] + best[k])

    nodes = network_nodes(
        table(spark, "station_geo", [{"mstn_id": s, "x_coord": x, "y_coord": y} for s, (x, y) in stations.items()]),
        table(spark, "stop_geo", [{"reg_id": s, "x_coord": x, "y_coord": y} for s, (x, y) in stops.items()]))
    moves = network_moves(
        nodes, table(spark, "sched_stops", [{"pattern_id": p, "stop_sequence": q, "reg_id": s} for p, q, s in calls * 2]),
        table(spark, "station_lines", [{"mstn_id": s, "line": line} for s, line in lines]))
    name = {r.id: r.node for r in nodes.collect()}
    found = {(name[r.origin], name[r.id]): r.minutes for r in reached_nodes(nodes, moves).collect()}
    expected = {(str(a), str(b)): best[at[a], at[b]] for a in at for b in at if best[at[a], at[b]] <= 30}
    assert len(expected) > 1000 and found == pytest.approx(expected, abs=1e-5)


@pytest.fixture()
def small(spark):
    """Stops 7 and 8 a short walk apart, stop 9 without any service, and one far station."""
    nodes = network_nodes(
        table(spark, "station_geo", [{"mstn_id": "M1", "x_coord": 11.0, "y_coord": 50.0}]),
        table(spark, "stop_geo", [{"reg_id": i, "x_coord": x, "y_coord": 50.0} for i, x in [(7, 10.0), (8, 10.004), (9, 10.5)]]))
    return nodes, network_moves(nodes, table(spark, "sched_stops", []), table(spark, "station_lines", []))


def test_arrivals_of_an_average_morning(spark, small):
    hours = table(spark, "hour_period", [{"period_hour": 7, "period_desc": "AM Peak"}, {"period_hour": 16, "period_desc": "PM Peak"}])
    bus = table(spark, "bus_movement", [
        bus_row("2021-09-07", 7, 0) | {"offs": 5}, bus_row("2021-09-07", 7, 0) | {"offs": 5},
        bus_row("2021-09-08", 7, 0) | {"offs": None}, bus_row("2021-09-08", 16, 0) | {"offs": 50},
        bus_row("2021-09-08", 7, 0) | {"offs": 3, "place_id": 8}, bus_row("2021-09-08", 7, 0) | {"offs": 9, "place_id": 1}])
    rail = table(spark, "rail_ridership", [
        rail_row("2019-10-02", "Alpha", "AM Peak", 1, 1, 40), rail_row("2019-10-03", "Alpha", "AM Peak", 1, 1, None),
        rail_row("2019-10-03", "Alpha", "PM Peak", 1, 1, 99), rail_row("2019-10-03", "alpha", "AM Peak", 1, 1, 99)])
    dim = table(spark, "station_dim", [{"id": "M1", "name_od": "Alpha"}])
    out = access_within_minutes(*small, morning_arrivals(rail, dim, bus, hours))
    assert rows_of(out) == rows_of_list([
        (mode, node, month, stations, stops, by_month.get(month, 0.0))
        for mode, node, stations, stops, by_month in [
            ("rail", "M1", 1, 0, {201910: 20.0}), ("bus", "7", 0, 2, {202109: 8.0}),
            ("bus", "8", 0, 2, {202109: 8.0}), ("bus", "9", 0, 1, {})]
        for month in (201910, 202109, 202110)])


def test_an_empty_network(spark):
    nodes = network_nodes(table(spark, "station_geo", []), table(spark, "stop_geo", []))
    moves = network_moves(nodes, table(spark, "sched_stops", []), table(spark, "station_lines", []))
    assert reached_nodes(nodes, moves).count() == 0
