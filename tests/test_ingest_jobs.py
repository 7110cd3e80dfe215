"""Typed loads, exact-repeat removal, feed validation and quarantines."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from transitlens.plans import audits
from transitlens.plans.audits import run_validate_bus_movement, with_failed_checks
from transitlens.plans.bus import run_bus_events_with_period
from transitlens.plans.ingest import (
    run_clean_bus_movement,
    run_load_bus_movement,
    run_load_rail_ridership,
    run_load_transfers,
)
from transitlens.plans.stops import run_fill_event_routes
from transitlens.plans.transfers import run_transfers_missing_destination
from transitlens.sources.readers import Sources
from transitlens.sources.schemas import BUS_MOVEMENT
from transitlens.sources.writers import write_parquet

from helpers import rows_of


def test_bus_load_is_partitioned_typed_and_rerunnable(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    target = os.path.join(scratch, "bus")
    first = run_load_bus_movement(spark, small_dir, target)
    assert first.schema == BUS_MOVEMENT
    again = run_load_bus_movement(spark, small_dir, target)
    assert again.count() == bus.count()
    assert rows_of(again) == rows_of(bus)
    months = {p.name for p in Path(target).iterdir() if p.name.startswith("date_year_month=")}
    assert months == {f"date_year_month={r[0]}" for r in bus.select("date_year_month").distinct().collect()}


def files_by_month(table: str) -> list[int]:
    return [len(list(p.glob("*.parquet"))) for p in Path(table).glob("date_year_month=*")]


def test_a_month_of_the_bus_load_is_not_spread_over_the_tasks_that_read(spark, small_dir, scratch):
    Sources(spark, small_dir).bus.repartition(6).write.parquet(os.path.join(scratch, "bus_movement.parquet"))
    target = os.path.join(scratch, "bus")
    run_load_bus_movement(spark, scratch, target)
    assert set(files_by_month(target)) == {1}


def test_filled_events_are_not_spread_over_the_tasks_that_read(spark, small_dir, scratch):
    Sources(spark, small_dir).bus.repartition(6).write.parquet(os.path.join(scratch, "bus_movement.parquet"))
    os.symlink(os.path.join(small_dir, "sched_stops.parquet"), os.path.join(scratch, "sched_stops.parquet"))
    target = os.path.join(scratch, "filled")
    filled = run_fill_event_routes(spark, scratch, target)
    assert filled.count() == Sources(spark, small_dir).bus.count()
    assert set(files_by_month(target)) == {1}


def test_events_with_period_are_not_spread_over_the_tasks_that_read(spark, small_dir, scratch):
    Sources(spark, small_dir).bus.repartition(6).write.parquet(os.path.join(scratch, "bus_movement.parquet"))
    os.symlink(os.path.join(small_dir, "hour_period.parquet"), os.path.join(scratch, "hour_period.parquet"))
    rows = run_bus_events_with_period(spark, scratch)
    assert len(rows.inputFiles()) == rows.select("date_year_month").distinct().count()


def test_rail_load_keeps_every_row(spark, small_dir, scratch):
    rail = Sources(spark, small_dir).rail
    got = run_load_rail_ridership(spark, small_dir, os.path.join(scratch, "rail"))
    assert rows_of(got) == rows_of(rail)


def test_transfer_loads_count_rows_and_nulls(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    got = {r.kind: (r.row_count, r.null_count)
           for r in run_load_transfers(spark, small_dir, os.path.join(scratch, "x")).collect()}
    for kind in ("b2r", "r2b", "b2b"):
        t = src.transfers(kind)
        assert got[kind] == (t.count(), t.where(F.col("trans_count").isNull()).count())


def test_clean_table_has_one_row_per_event(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    target = os.path.join(scratch, "clean")
    run_clean_bus_movement(spark, small_dir, target)
    got = run_clean_bus_movement(spark, small_dir, target)
    assert got.count() == bus.select("event_id").distinct().count()
    assert got.count() == got.select("event_id").distinct().count()
    assert rows_of(got) == rows_of(bus.distinct())


def test_validation_splits_rows_and_counts_checks(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    out = os.path.join(scratch, "validated")
    summary = {r.check_name: r.failed_rows for r in
               run_validate_bus_movement(spark, small_dir, out).collect()}
    assert set(summary) == {"month_mismatch", "null_route", "null_counts", "negative_counts",
                            "null_sequence", "null_labels", "all_rows", "clean_rows"}
    written = spark.read.parquet(out)
    clean = written.where("status = 'clean'")
    quarantined = written.where("status = 'quarantine'")
    assert summary["all_rows"] == bus.count() == clean.count() + quarantined.count()
    assert summary["clean_rows"] == clean.count()
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0
    assert summary["null_route"] == with_failed_checks(bus).where(
        F.array_contains("failed_checks", "null_route")).count()


def test_validation_writes_without_sorting_by_status(spark, small_dir, scratch, monkeypatch):
    # A partitioned write sorts all rows of a task first; the split needs no order.
    written = []

    def write(df, path, partition_by=None):
        written.append((os.path.basename(path), partition_by))
        write_parquet(df, path, partition_by)

    monkeypatch.setattr(audits, "write_parquet", write)
    run_validate_bus_movement(spark, small_dir, os.path.join(scratch, "validated"))
    assert written == [("status=clean", None), ("status=quarantine", None)]


def test_missing_destination_quarantine(spark, small_dir):
    src = Sources(spark, small_dir)
    got = run_transfers_missing_destination(spark, small_dir)
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts.get("xfers_b2r", 0) == src.transfers("b2r").where("to_mstn_id IS NULL").count()
    assert counts.get("xfers_r2b", 0) == src.transfers("r2b").where("to_route_alpha IS NULL").count()
    assert counts.get("xfers_b2b", 0) == src.transfers("b2b").where("to_route_alpha IS NULL").count()
