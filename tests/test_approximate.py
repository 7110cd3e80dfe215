"""Approximate distinct counts against exact ones, and exact counts alongside them."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlens.plans.bus import approx_stops_per_route
from transitlens.plans.transfers import approx_route_key_coverage, transfer_tables
from transitlens.sources.readers import Sources


def share_within(rows, tolerance=0.05):
    good = sum(1 for approx, exact in rows if abs(approx - exact) <= tolerance * exact)
    return good / len(rows)


def test_stops_per_route_estimate(spark, data_root):
    bus = Sources(spark, str(data_root / "sf0.01")).bus
    exact = bus.groupBy("route", "date_year_month").agg(
        F.count(F.lit(1)).alias("exact_events"), F.count_distinct("place_id").alias("exact"))
    got = approx_stops_per_route(bus).join(exact, ["route", "date_year_month"], "inner")
    rows = got.select("approx_stops", "exact", "events", "exact_events").collect()
    assert rows and all(r.events == r.exact_events for r in rows)
    assert share_within([(r.approx_stops, r.exact) for r in rows]) >= 0.95


def test_route_key_coverage_estimate(spark, data_root):
    tables = transfer_tables(Sources(spark, str(data_root / "sf0.01")))
    rows = tables["r2b"].unionByName(tables["b2b"])
    exact = rows.groupBy("tfr_type", "yearmo").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("to_route_alpha").isNull()).alias("nulls"),
        F.count_distinct("to_route_alpha").alias("exact"))
    got = approx_route_key_coverage(tables).join(exact, ["tfr_type", "yearmo"]).collect()
    assert got and all(r.row_count == r.n and r.null_codes == r.nulls for r in got)
    assert all(r.approx_codes <= r.row_count for r in got)
    assert share_within([(r.approx_codes, r.exact) for r in got]) >= 0.95
