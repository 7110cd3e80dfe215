"""Audits and coverage counts worked out by hand. Every row is made up for the test."""

from __future__ import annotations

from transitlens.plans.audits import (
    bus_feed_duplicates,
    calendar_consistency_audit,
    service_day_counts,
    source_reconciliation,
    stop_load_average,
)
from transitlens.plans.bus import stop_name_variants
from transitlens.plans.transfers import route_key_coverage

from helpers import d, rows_of, table
from test_reports_by_hand import bus_row, rail_row, rows_of_list, xfer


def tables(spark, rail=(), bus=(), b2r=(), r2b=(), b2b=()):
    return {"rail": table(spark, "rail_ridership", list(rail)), "bus": table(spark, "bus_movement", list(bus)),
            **{k: table(spark, f"xfers_{k}", list(v)) for k, v in (("b2r", b2r), ("r2b", r2b), ("b2b", b2b))}}


def test_service_days_count_once_per_month_and_source(spark):
    out = service_day_counts(tables(
        spark,
        rail=[rail_row("2019-10-02", s, p, 1, 0, 1) for s in "AB" for p in ("Midday", "AM Peak")]
        + [rail_row("2019-10-03", "A", None, 1, 0, 1), rail_row("2019-10-01", "A", "Midday", 1, 0, 1),
           rail_row("2021-10-20", "A", "Midday", 1, 0, 1), rail_row("2019-10-14", "A", "Midday", 1, 0, 1, holiday="Yes")],
        bus=[bus_row("2021-09-11", 7, 1, service="Saturday"), bus_row("2019-10-05", 7, 1, service="Saturday"),
             bus_row("2021-09-07", 7, 1)],
        r2b=[xfer("R2B", "2021-09-07", "A1", "AM Peak", 1), xfer("R2B", "2021-10-07", "A1", "AM Peak", 1)]))
    # As written, the bus window lets the Saturday of 2021 in, not that of 2019.
    assert rows_of(out, "source", "yearmo", "days") == rows_of_list(
        [("rail", 201910, 2), ("bus", 202109, 2), ("r2b", 202109, 1), ("r2b", 202110, 1)])


def test_route_keys_are_counted_in_the_averages(spark):
    out = route_key_coverage(tables(
        spark, b2r=[xfer("B2R", "2021-09-07", None, "AM Peak", 1)],
        r2b=[xfer("R2B", "2021-09-07", "A1", "AM Peak", 6), xfer("R2B", "2021-09-08", "A1", "AM Peak", 4),
             xfer("R2B", "2021-09-08", "A1", "Midday", 4), xfer("R2B", "2021-09-08", "B2", "Midday", 4),
             xfer("R2B", "2021-09-08", None, "Midday", 1)],
        b2b=[xfer("B2B", "2021-09-07", None, "AM Peak", 3), xfer("B2B", "2021-09-07", None, "Midday", 3)]))
    # Average rows: A1 in the peak and off it, B2 and one without a code; then two without.
    names = {r.tfr_type: tuple(r)[1:] for r in out.collect()}
    assert names == {"R2B": (1, 3, 2), "B2B": (2, 0, 0)}


def test_copies_and_reused_ids_are_told_apart(spark):
    one, two = bus_row("2021-09-07", 7, 1), bus_row("2021-09-07", 7, 1) | {"event_id": 2}
    rows = [one, one, one, two, two | {"ons": 5}, bus_row("2021-09-08", 7, 1), bus_row("2021-09-09", 7, 1) | {"event_id": 9}]
    assert rows_of(bus_feed_duplicates(table(spark, "bus_movement", rows))) == rows_of_list([(d("2021-09-07"), 5, 3, 2, 2)])


def test_sources_meet_by_day_and_route_nulls_included(spark):
    load = table(spark, "pax_load", [{"svc_date": d("2021-09-07"), "route_id_substr": r, "ons": n}
                                     for r, n in [("A1", 4), ("A1", 1), (None, 7), ("C", None)]])
    bus = table(spark, "bus_movement", [bus_row("2021-09-07", 7, 9), bus_row("2021-09-07", 7, 2) | {"route": None},
                                        bus_row("2021-09-08", 7, 3)])
    assert rows_of(source_reconciliation(load, bus)) == rows_of_list([
        (d("2021-09-07"), "A1", 5, 9, 4), (d("2021-09-07"), None, 7, 2, -5), (d("2021-09-07"), "C", None, None, None),
        (d("2021-09-08"), "A1", None, 3, None)])


def test_load_average_takes_the_scheduled_stop(spark):
    sched = table(spark, "sched_stops", [{"pattern_id": "A1_1", "route": "A1", "stop_sequence": 1, "reg_id": 7}] * 3)
    load = table(spark, "pax_load", [
        {"svc_date": d(day), "route_id": "A1_1", "route_id_substr": r, "stop_sequence": 1, "ons": n}
        for day, r, n in [("2021-09-07", "A1", 4), ("2021-09-07", "A1", 3), ("2021-09-08", "A1", None),
                          ("2021-09-01", "A1", 99), ("2021-09-07", "zz", 6)]])
    assert rows_of(stop_load_average(load, sched), "yearmo", "route_id_substr", "reg_id", "avg_ons") == rows_of_list(
        [(202109, "A1", 7, 3.5), (202109, "zz", None, 6.0)])


def test_variants_name_the_commonest_spelling(spark):
    rows = [{"place_id": i, "place_name": n} for i, n in [(1, "Elm"), (1, "ELM"), (1, "ELM"), (2, "b"), (2, "B"), (3, "x"), (3, "x")]]
    assert rows_of(stop_name_variants(table(spark, "bus_movement", rows)), "place_id", "names", "row_count", "main_name") == rows_of_list(
        [(1, 2, 3, "ELM"), (2, 2, 2, "B")])


def test_days_with_two_labels_are_found_across_and_within_sources(spark):
    out = calendar_consistency_audit(tables(
        spark, rail=[rail_row("2021-09-06", "A", "Midday", 1, 0, 1), rail_row("2021-09-07", "A", "Midday", 1, 0, 1)],
        bus=[bus_row("2021-09-06", 7, 1, holiday="Yes"), bus_row("2021-09-07", 7, 1),
             bus_row("2021-09-08", 7, 1), bus_row("2021-09-08", 7, 1, service="Saturday")]))
    assert rows_of(out) == rows_of_list([(d("2021-09-06"), 2, 2), (d("2021-09-08"), 2, 1)])
