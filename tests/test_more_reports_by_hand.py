"""Hand-worked cases for joins, counts, ordering and the reports built on them.

Every row here is made up for the test.
"""

from __future__ import annotations

import pytest

from transitlens.operators.aggregates import count_keyed, null_counts
from transitlens.operators.joins import with_scheduled_stop, with_station_geo, with_stop_geo
from transitlens.operators.ordering import slice_by
from transitlens.plans.bus import (
    busiest_stops_top_k,
    daily_route_boardings,
    in_window_months,
    route_load_profile,
    stop_period_averages,
)
from transitlens.plans.geo import stop_peak_map, stops_near_stations
from transitlens.plans.ingest import load_bus_movement
from transitlens.plans.rail import rail_daily_station_totals, run_sort_rail_station_peak
from transitlens.plans.share import (
    destination_transfer_share,
    grouped_station_share,
    run_sort_transfer_share,
    station_transfer_share,
    track_sections,
)
from transitlens.plans.transfers import attribute_bus_transfers, rail_to_rail_transfers
from transitlens.plans.trends import weekday_ridership_index
from transitlens.sources.readers import Sources

from helpers import d, rows_of, table
from test_reports_by_hand import HOURS, bus_row, rail_row, rows_of_list, xfer


@pytest.fixture(scope="module")
def hours(spark):
    return table(spark, "hour_period", HOURS)


def event(day, hour, ons, **other):
    return bus_row(day, hour, ons) | other


def test_stop_map_averages_over_the_days_of_the_stop(spark, hours):
    bus = table(spark, "bus_movement", [
        event("2021-09-07", 7, 10), event("2021-09-08", 7, 20),
        event("2021-09-08", 7, 6, place_name="stop  7"),            # another spelling, one day
        event("2021-09-08", 8, 4, route_id="B_2", i_stop_sequence=9),  # a pattern of one day
        event("2021-09-08", 16, 5, offs=3)])
    geo = table(spark, "stop_geo", [{"reg_id": 7, "x_coord": 1.0, "y_coord": 2.0}])
    row = stop_peak_map(bus, hours, geo).collect()
    assert len(row) == 1
    assert (row[0].am_peak_boardings, row[0].pm_peak_boardings, row[0].pm_peak_alightings) == (20.0, 5.0, 3.0)
    assert (row[0].x_coord, row[0].y_coord) == (1.0, 2.0)
    assert rows_of(stop_period_averages(bus, hours)) == rows_of_list(
        [(202109, "AM Peak", 7, 20.0, 0.0), (202109, "PM Peak", 7, 5.0, 3.0)])


def test_share_of_all_kinds_of_transfer(spark, hours):
    bus = table(spark, "bus_movement", [event("2021-09-07", 7, 30), event("2021-09-08", 7, 50)])
    rail = table(spark, "rail_ridership", [])
    dim = table(spark, "station_dim", [])
    xfers = {
        "b2r": table(spark, "xfers_b2r", [xfer("B2R", "2021-09-07", "MSTN_9", "AM Peak", 5)]),
        "r2b": table(spark, "xfers_r2b", [xfer("R2B", "2021-09-07", "A1", "AM Peak", 6),
                                          xfer("R2B", "2021-09-08", "A1", "PM Peak", 4)]),
        "b2b": table(spark, "xfers_b2b", [xfer("B2B", "2021-09-08", "A1", "AM Peak", 2),
                                          xfer("B2B", "2021-09-08", None, "AM Peak", 3)]),
    }
    got = rows_of(destination_transfer_share(rail, dim, bus, hours, xfers))
    # Twelve transfers over two days into A1, with forty boardings a day: 6 / 40.
    assert got == rows_of_list([("bus", "A1", 202109, "Peak", 6.0, 40.0, 0.15),
                                ("bus", None, 202109, "Peak", 3.0, None, None),
                                ("rail", "MSTN_9", 202109, "Peak", 5.0, None, None)])


def test_an_interchange_counts_in_each_section(spark):
    geo = table(spark, "station_geo", [
        {"mstn_id": "S1", "display_name": "ALPHA(A01)"}, {"mstn_id": "S2", "display_name": "BETA(A07/D12)"},
        {"mstn_id": "S3", "display_name": "GAMMA (EAST)"}, {"mstn_id": "S4", "display_name": "DELTA(B01/B35)"}])
    sections = track_sections(geo)
    assert rows_of(sections) == rows_of_list([("S1", "A"), ("S2", "A"), ("S2", "D"), ("S4", "B")])
    dim = table(spark, "station_dim", [{"id": f"S{i}", "name_od": n} for i, n in enumerate(["", "ONE", "TWO"])])
    rail = table(spark, "rail_ridership", [
        rail_row("2021-09-07", "ONE", "AM Peak", 60, 0, 0), rail_row("2021-09-07", "TWO", "AM Peak", 30, 10, 0),
        rail_row("2021-09-08", "TWO", "AM Peak", 20, 0, 0)])
    b2r = table(spark, "xfers_b2r", [xfer("B2R", "2021-09-07", "S1", "AM Peak", 6),
                                     xfer("B2R", "2021-09-07", "S2", "PM Peak", 9)])
    got = rows_of(grouped_station_share(rail, dim, b2r, sections, "section"))
    assert got == rows_of_list([("A", 202109, "Peak", 15.0, 60.0, 0.25), ("D", 202109, "Peak", 9.0, 30.0, 0.3)])


def test_station_share_reads_no_bus_events(spark, small_dir):
    src = Sources(spark, small_dir)
    plan = station_transfer_share(src.rail, src.station_dim, src.transfers("b2r"))
    assert not any("bus_movement" in f for f in plan.inputFiles())


def test_window_months_prune_partitions(spark, small_dir, scratch, hours):
    src = Sources(spark, small_dir)
    stored = load_bus_movement(spark, src.path("bus_movement"), f"{scratch}/bus")
    report = daily_route_boardings(in_window_months(stored), hours)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_year_month" in plan or "PartitionFilters: [date_year_month" in plan
    kept = {r[0] for r in in_window_months(stored).select("date_year_month").distinct().collect()}
    assert kept == {201910, 202109, 202110}


def test_rail_to_rail_transfers(spark):
    row = {"tfr_type": "R2R", "yearmo": 202109, "dateday": d("2021-09-07"), "date_day_type": "Weekday",
           "date_holiday": "No", "period_desc": "AM Peak", "from_operator_id": 22, "to_operator_id": 22,
           "trans_count": 4, "to_mstn_id": "S1"}
    rows = [row, row | {"period_desc": "PM Peak"}, row | {"dateday": d("2021-09-08"), "trans_count": None},
            row | {"from_operator_id": 99}, row | {"date_holiday": "Yes"}]
    assert rows_of(rail_to_rail_transfers(table(spark, "xfers_r2r", rows))) == rows_of_list(
        [("R2R", "S1", 202109, "Peak", 4.0)])


def test_every_bus_transfer_gets_its_route(spark):
    def row(code, desc, number):
        return {"to_route_alpha": code, "to_bus_route_desc": desc, "to_bus_route_number": number}

    rows = [row("70 ", None, 1), row(None, "Route #X2-Elm St", 1), row(None, None, 1), row(" ", None, 2),
            row("A", None, 3), row("B", None, 3), row(None, None, 3), row(None, None, None)]
    got = attribute_bus_transfers(table(spark, "xfers_b2b", rows)).select("route_code", "code_source")
    assert rows_of(got) == rows_of_list([
        ("70", "given"), ("X2", "description"), ("70", "number"), (None, "none"), ("A", "given"), ("B", "given"),
        (None, "none"), (None, "none")])


def test_load_along_a_route(spark, hours):
    rows = [event("2021-09-07", 7, 8, i_stop_sequence=1), event("2021-09-08", 7, 4, i_stop_sequence=1, place_id=5),
            event("2021-09-08", 7, 2, i_stop_sequence=2, offs=2), event("2021-09-08", 7, None, i_stop_sequence=3, offs=9)]
    got = route_load_profile(table(spark, "bus_movement", rows), hours).select(
        "i_stop_sequence", "reg_id", "avg_boardings", "avg_load", "fullest")
    assert rows_of(got) == rows_of_list([(1, 5, 6.0, 6.0, True), (2, 7, 1.0, 6.0, True), (3, 7, 0.0, 1.5, False)])


def test_days_against_their_month(spark):
    rail = table(spark, "rail_ridership", [rail_row("2021-09-07", "A", "Midday", 10, 0, 0),
                                           rail_row("2021-09-08", "A", "Midday", 30, 10, 0),
                                           rail_row("2021-09-09", "A", "Midday", 5, None, 0)])
    got = rows_of(weekday_ridership_index(rail, table(spark, "bus_movement", [])))
    assert got == rows_of_list([("rail", d("2021-09-07"), 10, 25.0, 0.4), ("rail", d("2021-09-08"), 40, 25.0, 1.6),
                                ("rail", d("2021-09-09"), None, 25.0, None)])


def test_stops_in_walking_distance(spark):
    stations = table(spark, "station_geo", [{"mstn_id": "S1", "x_coord": -77.0, "y_coord": 38.9}])
    stops = table(spark, "stop_geo", [{"reg_id": i, "x_coord": -77.0 + x, "y_coord": 38.9 + y} for i, (x, y) in enumerate(
        [(0, 0), (0, 0.0035), (0, 0.0037), (0.0045, 0), (0.0047, 0), (0.003, -0.003)])])
    got = {r.reg_id: r.distance_m for r in stops_near_stations(stations, stops).collect()}
    assert set(got) == {0, 1, 3} and got[1] == pytest.approx(389.2, abs=0.1)


def test_equal_totals_of_different_fractions_tie(spark, hours):
    # Stop 1: 0.1 + 0.2 a day over two patterns, stop 2: 0.3 at once; both of ten days.
    days = [f"2021-09-{x:02d}" for x in (7, 8, 9, 10, 13, 14, 15, 16, 17, 20)]
    rows = [event(x, 7, int(i < n), place_id=p, route_id=r) for i, x in enumerate(days)
            for p, r, n in ((1, "a", 1), (1, "b", 2), (2, "c", 3))]
    got = busiest_stops_top_k(table(spark, "bus_movement", rows), hours, k=1)
    assert rows_of(got.select("reg_id", "rank")) == rows_of_list([(1, 1), (2, 1)])


def test_joins_keep_rows_that_find_nothing(spark):
    ids = spark.createDataFrame([("S1", 7), ("S2", 8), (None, None)], "id string, reg_id long")
    directory = spark.createDataFrame([("S1", "Alpha")], "id string, name_rr string")
    assert rows_of(with_station_geo(ids, directory, "id", ["name_rr"]), "id", "name_rr") == rows_of_list(
        [("S1", "Alpha"), ("S2", None), (None, None)])
    stops = table(spark, "stop_geo", [{"reg_id": 8, "x_coord": 1.0, "y_coord": 2.0}])
    assert rows_of(with_stop_geo(ids, stops), "reg_id", "y_coord") == rows_of_list([(7, None), (8, 2.0), (None, None)])
    load = table(spark, "pax_load", [{"route_id": "a_1", "route_id_substr": "a", "stop_sequence": 1, "ons": 3},
                                     {"route_id": "a_1", "route_id_substr": None, "stop_sequence": 1, "ons": 4}])
    trip = {"pattern_id": "a_1", "route": "a", "stop_sequence": 1}
    sched = table(spark, "sched_stops", [trip | {"reg_id": 5}] * 3 + [trip | {"reg_id": 6}])
    assert rows_of(with_scheduled_stop(load, sched), "ons", "reg_id") == rows_of_list([(3, 5), (3, 6), (4, None)])


def test_counts_of_keys_and_slices(spark):
    rows = spark.createDataFrame([("x", "a", 1), ("x", "a", 2), ("x", None, 1), ("y", None, 1)], "k string, v string, n int")
    assert rows_of(count_keyed(rows, "k", "v")) == rows_of_list([("x", 2)])
    assert rows_of(null_counts(rows, ["k"], "v")) == rows_of_list([("x", 1, 2, 1), ("y", 1, 0, 0)])
    assert slice_by(rows, "n", 1).count() == 3


def test_daily_station_totals(spark):
    rail = table(spark, "rail_ridership", [rail_row("2021-09-07", "A", "Midday", 1, 2, 3),
                                           rail_row("2021-09-07", "A", "Midday", 4, None, 6)])
    assert rows_of(rail_daily_station_totals(rail), "row_count", "entries", "transfers", "exits", "boardings") == (
        rows_of_list([(2, 5, 2, 9, 3)]))


def test_sorted_reports_come_in_order(spark, small_dir):
    last = (1, "")

    def nulls_last(v):
        return last if v is None else (0, v)

    rows = run_sort_transfer_share(spark, small_dir).collect()
    keys = [(r.yearmo, nulls_last(r.tfr_to), r.peak != "Peak") for r in rows]
    assert len(rows) > 50 and keys == sorted(keys)
    rows = run_sort_rail_station_peak(spark, small_dir).collect()
    keys = [(r.yearmo, nulls_last(r.period), nulls_last(r.station)) for r in rows]
    assert len(rows) > 40 and keys == sorted(keys)
