"""Small hand-worked cases for the rail, bus and transfer-share reports.

Every row here is made up for the test; expected values are worked out by hand
from the report definitions.
"""

from __future__ import annotations

import pytest

from transitlens.plans.bus import (
    bus_route_peak_offpeak,
    bus_stop_peak,
)
from transitlens.plans.rail import rail_peak_offpeak, rail_station_peak
from transitlens.plans.share import (
    combined_boardings,
    share_trend_from_days,
    transfer_share,
    transfer_share_corrected,
)
from transitlens.plans.trends import boardings_trend_from_days, stop_boardings_trend
from transitlens.sources.schemas import ddl_schema
from transitlens.plans.transfers import transfer_totals

from helpers import d, multiset, rows_of, table, ts

rows_of_list = multiset

HOURS = [{"period_hour": h, "period_desc": p} for h, p in
         [(0, "Late Night"), (1, "Late Night"), (2, "Late Night"), (4, "Early Morning"),
          (5, "Early Morning"), (6, "AM Peak"), (7, "AM Peak"), (8, "AM Peak"),
          *[(h, "Midday") for h in range(9, 15)], *[(h, "PM Peak") for h in range(15, 19)],
          *[(h, "Evening") for h in range(19, 23)], (23, "Late Night")]]


def rail_row(day, station, period, entry, transfer, exit_, holiday="No"):
    return {"yearmo": int(day[:4] + day[5:7]), "dateday": d(day), "servicetype": "Weekday",
            "holiday": holiday, "period": period, "station": station, "entry_cnt": entry,
            "transfer_cnt": transfer, "exit_cnt": exit_}


@pytest.fixture()
def rail(spark):
    rows = [
        rail_row("2019-10-01", "Alpha", "AM Peak", 999, 0, 999),
        rail_row("2019-10-02", "Alpha", "AM Peak", 100, 10, 50),
        rail_row("2019-10-03", "Alpha", "AM Peak", 90, 0, 40),
        rail_row("2019-10-04", "Alpha", "AM Peak", 70, None, 10),
        rail_row("2019-10-02", "Alpha", "PM Peak", 40, 0, 80),
        rail_row("2019-10-02", "Alpha", "Midday", 30, 0, 30),
        rail_row("2019-10-14", "Alpha", "AM Peak", 999, 0, 999, holiday="Yes"),
        rail_row("2019-10-02", "Ghost", "AM Peak", 5, 1, 2),
    ]
    return table(spark, "rail_ridership", rows)


@pytest.fixture()
def dim(spark):
    return table(spark, "station_dim", [{"id": "MSTN_001", "name_od": "Alpha"}])


@pytest.fixture()
def hours(spark):
    return table(spark, "hour_period", HOURS)


def bus_row(day, hour, ons, service="Weekday", holiday="No", route="A1"):
    return {"event_id": 1, "svc_date": d(day), "date_year_month": int(day[:4] + day[5:7]),
            "date_holiday": holiday, "date_service_type": service,
            "i_event_time": ts(f"{day} {hour:02d}:15:00"), "place_id": 7, "place_name": "STOP 7",
            "route_id": f"{route}_1", "route": route, "i_stop_sequence": 3, "ons": ons, "offs": 0,
            "loaded_at": ts(f"{day} 23:00:00")}


@pytest.fixture()
def bus(spark):
    rows = [
        bus_row("2021-09-06", 7, 4, holiday="Yes"),
        bus_row("2021-09-07", 7, 10),
        bus_row("2021-09-07", 16, 30),
        bus_row("2021-09-08", 7, 10),
        bus_row("2021-09-08", 3, 7),
        bus_row("2021-09-11", 7, 1, service="Saturday"),
        bus_row("2019-10-05", 7, 999, service="Saturday"),
    ]
    return table(spark, "bus_movement", rows)


def xfer(kind, day, dest, period, count, frm=None, to=None):
    pairs = {"B2R": (21, 22), "R2B": (22, 21), "B2B": (21, 21)}
    f, t = pairs[kind]
    row = {"tfr_type": kind, "yearmo": int(day[:4] + day[5:7]), "dateday": d(day),
           "date_day_type": "Weekday", "date_holiday": "No", "period_desc": period,
           "from_operator_id": frm or f, "to_operator_id": to or t, "trans_count": count}
    if kind == "B2R":
        row.update(to_mstn_id=dest, to_rail_station="ALPHA")
    else:
        row.update(to_route_alpha=dest, to_bus_route_desc="Shuttle" if dest is None else f"{dest}-Main",
                   to_bus_route_number=1)
    return row


@pytest.fixture()
def xfers(spark):
    return {
        "b2r": table(spark, "xfers_b2r", [xfer("B2R", "2019-10-02", "MSTN_001", "AM Peak", 20),
                                          xfer("B2R", "2019-10-02", "MSTN_001", "AM Peak", 999, frm=99)]),
        "r2b": table(spark, "xfers_r2b", [xfer("R2B", "2021-09-07", "A1", "AM Peak", 6),
                                          xfer("R2B", "2021-09-08", "A1", "PM Peak", 4)]),
        "b2b": table(spark, "xfers_b2b", [xfer("B2B", "2021-09-07", None, "AM Peak", 3)]),
    }


def test_rail_station_peak(rail, dim):
    got = rows_of(rail_station_peak(rail, dim), "period", "station", "id", "avg_boardings",
                  "avg_alightings")
    assert got == rows_of_list([
        ("AM Peak", "Alpha", "MSTN_001", 66.67, 33.33),
        ("PM Peak", "Alpha", "MSTN_001", 40.0, 80.0),
        ("AM Peak", "Ghost", None, 6.0, 2.0),
    ])


def test_rail_peak_offpeak(rail, dim):
    got = rows_of(rail_peak_offpeak(rail, dim), "peak", "station_route", "avg_boardings")
    assert got == rows_of_list([("Peak", "MSTN_001", 80.0), ("Off Peak", "MSTN_001", 30.0),
                                ("Peak", None, 6.0)])


def test_bus_stop_peak_as_written_and_corrected(bus, hours):
    written = rows_of(bus_stop_peak(bus, hours), "period", "avg_boardings")
    assert written == rows_of_list([("AM Peak", 7.0), ("AM Peak", 4.0), ("PM Peak", 30.0)])
    corrected = rows_of(bus_stop_peak(bus, hours, corrected=True), "period", "avg_boardings")
    assert corrected == rows_of_list([("AM Peak", 10.0), ("PM Peak", 30.0)])


def test_bus_route_peak_offpeak_and_union(bus, hours, rail, dim):
    got = rows_of(bus_route_peak_offpeak(bus, hours), "peak", "avg_boardings")
    assert got == rows_of_list([("Peak", 4.0), ("Peak", 10.0), ("Peak", 30.0), ("Peak", 10.0),
                                ("Peak", 1.0), ("Off Peak", 7.0)])
    bus_rows = combined_boardings(rail, dim, bus, hours).where("station_route = 'A1'")
    assert rows_of(bus_rows, "peak", "avg_boardings") == rows_of_list(
        [("Peak", 4.0), ("Peak", 10.0), ("Peak", 30.0), ("Peak", 1.0), ("Off Peak", 7.0)])


def test_transfer_share_as_written(rail, dim, bus, hours, xfers):
    got = rows_of(transfer_share(rail, dim, bus, hours, xfers), "tfr_type", "tfr_to",
                  "avg_transfers", "avg_boardings", "tfr_share")
    assert got == rows_of_list([
        ("B2R", "MSTN_001", 20.0, 80.0, 0.25),
        ("R2B", "A1", 5.0, 1.0, 5.0),
        ("R2B", "A1", 5.0, 4.0, 1.25),
        ("R2B", "A1", 5.0, 10.0, 0.5),
        ("R2B", "A1", 5.0, 30.0, 0.17),
        ("B2B", None, 3.0, None, None),
    ])


def test_transfer_share_corrected(rail, dim, bus, hours, xfers):
    share = transfer_share_corrected(rail, dim, bus, hours, xfers)
    got = rows_of(share, "tfr_type", "tfr_to", "avg_transfers", "avg_boardings", "tfr_share")
    assert got == rows_of_list([
        ("B2R", "MSTN_001", 20.0, 80.0, 0.25),
        ("R2B", "A1", 5.0, 25.0, 0.2),
        ("B2B", None, 3.0, None, None),
    ])


def test_transfer_totals_have_no_operator_test(xfers):
    got = rows_of(transfer_totals(xfers).where("tfr_type = 'B2R'"), "transfers")
    assert got == rows_of_list([(1019,)])


def test_zero_boardings_give_null_share_and_keep_row(spark, dim, hours, xfers):
    rail = table(spark, "rail_ridership", [rail_row("2019-10-02", "Alpha", "AM Peak", 0, 0, 5)])
    empty_bus = table(spark, "bus_movement", [])
    got = rows_of(transfer_share(rail, dim, empty_bus, hours, xfers).where("tfr_type = 'B2R'"),
                  "avg_boardings", "tfr_share")
    assert got == rows_of_list([(0.0, None)])


def test_share_trend_pools_each_year_and_rounds_half_up(spark):
    days_schema = ddl_schema("tfr_type string, mode string, tfr_to string, yearmo int,"
                             " peak string, dateday date, day_sum bigint")
    side_schema = ddl_schema("dest string, yearmo int, peak string, dateday date, day_sum bigint")
    transfers = spark.createDataFrame([
        ("B2R", "rail", "S1", 201910, "Peak", d("2019-10-02"), 10),
        ("B2R", "rail", "S1", 201910, "Peak", d("2019-10-03"), 20),
        ("B2R", "rail", "S1", 202109, "Peak", d("2021-09-07"), 30),
        ("B2R", "rail", "S1", 202110, "Peak", d("2021-10-05"), 10),
        ("R2B", "bus", "A1", 202109, "Off Peak", d("2021-09-08"), 1),
        ("B2B", "bus", "B7", 201910, "Peak", d("2019-10-02"), 1),
        ("B2B", "bus", "B7", 202110, "Peak", d("2021-10-04"), 2),
        ("B2B", "bus", "B7", 202010, "Peak", d("2020-10-06"), 50),   # not a study year
        ("B2B", "bus", "Z9", 202010, "Peak", d("2020-10-06"), 5),    # only outside the study
    ], days_schema)
    rail = spark.createDataFrame([
        ("S1", 201910, "Peak", d("2019-10-02"), 100),
        ("S1", 201910, "Peak", d("2019-10-03"), 200),
        ("S1", 201910, "Peak", d("2019-10-04"), 300),
        ("S1", 202109, "Peak", d("2021-09-07"), 100),
        ("S1", 202110, "Peak", d("2021-10-05"), 60),
        ("A1", 202109, "Off Peak", d("2021-09-08"), 1000),   # a station named like a route
    ], side_schema)
    bus = spark.createDataFrame([
        ("A1", 202109, "Off Peak", d("2021-09-08"), 3),
        ("A1", 202109, "Off Peak", d("2021-09-09"), 3),
        ("A1", 202110, "Off Peak", d("2021-10-04"), 3),
        ("B7", 201910, "Peak", d("2019-10-02"), 32),
    ], side_schema)
    got = rows_of(share_trend_from_days(transfers, rail, bus))
    assert got == rows_of_list([
        ("B2R", "S1", "Peak", 15.0, 20.0, 0.075, 0.25, 0.175),
        ("R2B", "A1", "Off Peak", None, 1.0, None, 0.3333, None),
        ("B2B", "B7", "Peak", 1.0, 2.0, 0.0313, None, None),
    ])


def test_boardings_trend_keeps_modes_apart_and_counts_null_days(spark):
    side_schema = ddl_schema("dest string, yearmo int, peak string, dateday date, day_sum bigint")
    rail = spark.createDataFrame([
        ("S1", 201910, "Peak", d("2019-10-02"), 100),
        ("S1", 201910, "Peak", d("2019-10-03"), 200),
        ("S1", 201910, "Peak", d("2019-10-04"), None),   # counted day, no boardings
        ("S1", 202109, "Peak", d("2021-09-07"), 50),
        ("S1", 202110, "Peak", d("2021-10-05"), 100),
        ("A1", 201910, "Peak", d("2019-10-02"), 10),     # a station named like a route
        ("Z9", 202010, "Peak", d("2020-10-06"), 10),     # not a study year
    ], side_schema)
    bus = spark.createDataFrame([
        ("A1", 202109, "Off Peak", d("2021-09-08"), 3),
        ("B7", 201910, "Peak", d("2019-10-02"), 3),
        ("B7", 202110, "Peak", d("2021-10-04"), 1),
    ], side_schema)
    got = rows_of(boardings_trend_from_days(rail, bus))
    assert got == rows_of_list([
        ("rail", "S1", "Peak", 100.0, 75.0, 0.75),
        ("rail", "A1", "Peak", 10.0, None, None),
        ("bus", "A1", "Off Peak", None, 3.0, None),
        ("bus", "B7", "Peak", 3.0, 1.0, 0.3333),
    ])


def test_boardings_trend_counts_a_day_once_under_two_month_labels(spark):
    side_schema = ddl_schema("dest string, yearmo int, peak string, dateday date, day_sum bigint")
    rail = spark.createDataFrame([
        ("S1", 201910, "Peak", d("2019-10-02"), 10),
        ("S1", 201911, "Peak", d("2019-10-02"), 20),   # the same day under another month label
        ("S1", 202110, "Peak", d("2021-10-05"), 15),
    ], side_schema)
    bus = spark.createDataFrame([], side_schema)
    got = rows_of(boardings_trend_from_days(rail, bus))
    assert got == rows_of_list([("rail", "S1", "Peak", 30.0, 15.0, 0.5)])


def test_stop_trend_keeps_regular_weekdays_of_the_window(spark, hours):
    rows = [
        bus_row("2019-10-02", 7, 4),
        bus_row("2019-10-03", 8, 6),
        bus_row("2021-09-07", 16, 3),
        bus_row("2021-09-08", 3, 7),                       # an hour with no period: Off Peak
        bus_row("2021-09-11", 7, 100, service="Saturday"),
        bus_row("2021-09-06", 7, 50, holiday="Yes"),
        {**bus_row("2019-10-02", 12, 9), "place_id": 8},
        {**bus_row("2019-10-01", 7, 100), "place_id": 8},  # before the 2019 window
    ]
    got = rows_of(stop_boardings_trend(table(spark, "bus_movement", rows), hours))
    assert got == rows_of_list([
        (7, "Peak", 5.0, 3.0, 0.6),
        (7, "Off Peak", None, 7.0, None),
        (8, "Off Peak", 9.0, None, None),
    ])
