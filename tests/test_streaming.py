"""Streaming jobs: results equal the batch reports after a stop and restart.

Feed files are written batch by batch into a landing folder; the job runs once
over the first batches and again, from its checkpoint, after the rest land.
The feed rows are made up for the test or taken from the smallest table set.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from transitlens.plans.bus import daily_route_boardings
from transitlens.plans.rail import rail_daily_station_totals
from transitlens.plans.share import transfer_share_corrected, transfer_share_trend
from transitlens.plans.transfers import transfer_tables, transfer_totals
from transitlens.plans.trends import boardings_trend
from transitlens.sources.readers import Sources
from transitlens.streaming import jobs
from transitlens.streaming.changelog import ChangeLog
from transitlens.sources.schemas import ddl_schema

from helpers import rows_of


def land(df, folder, groups, which):
    tagged = df.withColumn("_g", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()),
                                        F.lit(groups)))
    for g in which:
        tagged.where(F.col("_g") == g).drop("_g").write.mode("append").parquet(folder)


def test_change_log_keeps_latest_value_and_replays_idempotently(spark, scratch):
    schema = ddl_schema("k string, v bigint")
    log = ChangeLog(os.path.join(scratch, "log"), ["k"], schema)
    log.write_batch(spark.createDataFrame([("a", 1), (None, 5)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    log.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    assert rows_of(log.current(spark)) == rows_of(spark.createDataFrame([("a", 3), (None, 5)], schema))


def test_change_log_compacts_into_snapshots(spark, scratch):
    schema = ddl_schema("k string, v bigint")
    path = os.path.join(scratch, "log")
    log = ChangeLog(path, ["k"], schema, compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), (None, 7)],    # snapshot after this batch
        [("b", 3)],
        [("c", 1)],               # second snapshot
        [("a", 9)],               # read as snapshot plus one later batch
    ]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, schema), i)
    log.write_batch(spark.createDataFrame(batches[3], schema), 3)  # a replayed batch
    assert sorted(os.listdir(os.path.join(path, "snapshots"))) == [
        "_staging", "through_batch=1", "through_batch=3"]
    want = spark.createDataFrame([("a", 9), ("b", 3), ("c", 1), (None, 7)], schema)
    assert rows_of(log.current(spark)) == rows_of(want)
    snapshot = spark.read.parquet(os.path.join(path, "snapshots", "through_batch=3"))
    assert rows_of(snapshot) == rows_of(
        spark.createDataFrame([("a", 2), ("b", 3), ("c", 1), (None, 7)], schema))


def test_change_log_ignores_an_interrupted_snapshot(spark, scratch):
    schema = ddl_schema("k string, v bigint")
    path = os.path.join(scratch, "log")
    log = ChangeLog(path, ["k"], schema, compact_every=2)
    log.write_batch(spark.createDataFrame([("a", 1)], schema), 0)
    # A stop during a snapshot commit leaves only its staging folder behind.
    spark.createDataFrame([("a", 999)], schema).write.parquet(
        os.path.join(path, "snapshots", "_staging", "through_batch=1-left"))
    assert rows_of(log.current(spark)) == rows_of(spark.createDataFrame([("a", 1)], schema))
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    assert rows_of(log.current(spark)) == rows_of(spark.createDataFrame([("a", 2)], schema))


def test_additive_change_log_sums_batches_and_replays_idempotently(spark, scratch):
    schema = ddl_schema("k string, v bigint, w bigint")
    log = ChangeLog(os.path.join(scratch, "log"), ["k"], schema, compact_every=2, additive=True)
    batches = [
        [("a", 1, None), (None, 5, None)],
        [("a", 3, 2), ("b", None, 4)],    # snapshot after this batch
        [(None, 1, None), ("b", None, 1)],
    ]
    for i in (0, 0, 1, 1, 2, 2):  # each batch is replayed once
        log.write_batch(spark.createDataFrame(batches[i], schema), i)
    assert os.listdir(os.path.join(scratch, "log", "snapshots")).count("through_batch=1") == 1
    want = spark.createDataFrame([("a", 4, 2), (None, 6, None), ("b", None, 5)], schema)
    assert rows_of(log.current(spark)) == rows_of(want)


def test_daily_route_stream_equals_batch_with_late_rows(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    bus = src.bus
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    # Late loads: the second half of the groups holds rows of every service day.
    land(bus, feed, 4, [0, 1])
    jobs.stream_daily_route_boardings(spark, feed, src.hour_period, out, max_files_per_trigger=2)
    land(bus, feed, 4, [2, 3])
    got = jobs.stream_daily_route_boardings(spark, feed, src.hour_period, out,
                                            max_files_per_trigger=2)
    assert rows_of(got) == rows_of(daily_route_boardings(bus, src.hour_period))


def test_daily_route_stream_reads_through_snapshots(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    bus = src.bus
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    land(bus, feed, 5, [0, 1, 2])
    jobs.stream_daily_route_boardings(spark, feed, src.hour_period, out,
                                      max_files_per_trigger=1, compact_every=2)
    land(bus, feed, 5, [3, 4])
    got = jobs.stream_daily_route_boardings(spark, feed, src.hour_period, out,
                                            max_files_per_trigger=1, compact_every=2)
    snapshots = [n for n in os.listdir(os.path.join(out, "totals", "snapshots"))
                 if n.startswith("through_batch=")]
    assert len(snapshots) >= 2
    assert rows_of(got) == rows_of(daily_route_boardings(bus, src.hour_period))


def test_event_dedup_stream_drops_copies_across_batches(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    land(bus, feed, 3, [0, 1])
    jobs.stream_bus_event_dedup(spark, feed, out)
    # The whole table arrives again later: every row is now a copy of a seen event.
    land(bus, feed, 3, [2])
    land(bus, feed, 1, [0])
    got = jobs.stream_bus_event_dedup(spark, feed, out)
    assert got.count() == bus.select("event_id").distinct().count()
    assert rows_of(got) == rows_of(bus.distinct())


def test_event_dedup_compares_ids_once_and_writes_rows_once(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    reads = spark.sparkContext.accumulator(0)

    def counted(event_id):
        reads.add(1)
        return event_id

    sink = jobs._append_new_events(spark, os.path.join(scratch, "events"))
    sink(bus.where("event_id % 2 = 0"), 0)
    sink(bus.withColumn("event_id", F.udf(counted, "bigint").asNondeterministic()("event_id")), 1)
    assert reads.value == 2 * bus.count()
    stored = spark.read.parquet(os.path.join(scratch, "events")).select(*bus.columns)
    assert rows_of(stored) == rows_of(bus.distinct())


def test_event_dedup_reads_a_batch_once_for_ids_and_days_and_once_for_rows(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    reads = spark.sparkContext.accumulator(0)

    def counted(event_id):
        reads.add(1)
        return True

    sink = jobs._append_new_events(spark, os.path.join(scratch, "events"))
    sink(bus.where("event_id % 2 = 0"), 0)
    sink(bus.where(F.udf(counted, "boolean").asNondeterministic()("event_id")), 1)
    assert reads.value == 2 * bus.count()


def test_event_dedup_keeps_events_without_an_id_and_compares_those_without_a_day(
        spark, small_dir, scratch):
    # Made-up gaps: one event without an id, one without a day, one without either.
    one = Sources(spark, small_dir).bus.limit(1).localCheckpoint()
    no_id = one.withColumn("event_id", F.lit(None).cast("long"))
    no_day = one.withColumns({"event_id": F.lit(-1).cast("long"), "svc_date": F.lit(None).cast("date")})
    neither = no_id.withColumn("svc_date", F.lit(None).cast("date"))
    batch = one.unionByName(no_id).unionByName(no_day).unionByName(neither)
    table = os.path.join(scratch, "events")
    sink = jobs._append_new_events(spark, table)
    sink(batch.unionByName(batch), 0)
    sink(batch, 1)
    sink(no_day, 2)
    stored = spark.read.schema(jobs.EVENT_TABLE_SCHEMA).parquet(table)
    # An event without an id is new in every batch; copies within a batch merge.
    assert rows_of(stored.select(*one.columns)) == rows_of(
        batch.unionByName(no_id).unionByName(neither))


def test_event_dedup_hashes_and_never_sorts_for_it(spark, small_dir):
    plan = Sources(spark, small_dir).bus.distinct()._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_streams_leave_a_finished_table_also_after_a_restart(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    for part in (0, 1):
        land(src.rail, feed, 2, [part])
        jobs.stream_rail_station_counts(spark, feed, out)
    through = [int(n[8:]) for n in os.listdir(os.path.join(out, "table")) if n.startswith("through_")]
    finished = spark.read.parquet(os.path.join(out, "table", f"through_{max(through)}"))
    assert rows_of(finished) == rows_of(rail_daily_station_totals(src.rail).select(*finished.columns))


def test_rail_stream_keeps_no_state_and_counts_repeated_and_empty_rows(spark, small_dir, scratch):
    rail = Sources(spark, small_dir).rail.limit(200)
    # Made-up gaps: rows without a station, a period or any count, and each row twice.
    gaps = rail.limit(20).withColumns({c: F.lit(None).cast(rail.schema[c].dataType) for c in (
        "station", "period", "entry_cnt", "transfer_cnt")})
    rows = rail.unionByName(rail).unionByName(gaps).localCheckpoint()
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    for half in ([0, 1], [2]):
        land(rows, feed, 3, half)
        got = jobs.stream_rail_station_counts(spark, feed, out, max_files_per_trigger=1, compact_every=2)
    assert rows_of(got) == rows_of(rail_daily_station_totals(rows))
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))


def test_rail_stream_refuses_a_folder_with_running_totals(spark, small_dir, scratch):
    os.makedirs(os.path.join(scratch, "out", "_checkpoint", "state"))
    with pytest.raises(RuntimeError, match="new output folder"):
        jobs.stream_rail_station_counts(spark, scratch, os.path.join(scratch, "out"))


def test_rail_and_transfer_streams_equal_batch(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    rail_feed = os.path.join(scratch, "rail")
    land(src.rail, rail_feed, 3, [2])
    jobs.stream_rail_station_counts(spark, rail_feed, os.path.join(scratch, "rail_out"))
    land(src.rail, rail_feed, 3, [0, 1])
    got = jobs.stream_rail_station_counts(spark, rail_feed, os.path.join(scratch, "rail_out"))
    assert rows_of(got) == rows_of(rail_daily_station_totals(src.rail))

    root = os.path.join(scratch, "feeds")
    for name in ("xfers_b2r", "xfers_r2b", "xfers_b2b"):
        land(src.table(name), os.path.join(root, name), 2, [0, 1])
    got = jobs.stream_transfer_totals(spark, root, os.path.join(scratch, "totals_out"))
    assert rows_of(got) == rows_of(transfer_totals(transfer_tables(src)))


def test_transfer_share_stream_equals_corrected_report(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    root, out = os.path.join(scratch, "feeds"), os.path.join(scratch, "out")
    names = ("xfers_b2r", "xfers_r2b", "xfers_b2b", "rail_ridership", "bus_movement")
    for name in names:
        land(src.table(name), os.path.join(root, name), 2, [0])
    jobs.stream_transfer_share(spark, root, src.station_dim, src.hour_period, out)
    for name in names:
        land(src.table(name), os.path.join(root, name), 2, [1])
    got = jobs.stream_transfer_share(spark, root, src.station_dim, src.hour_period, out)
    expected = transfer_share_corrected(src.rail, src.station_dim, src.bus, src.hour_period,
                                        transfer_tables(src))
    assert rows_of(got) == rows_of(expected)
    tables = sorted(n for n in os.listdir(os.path.join(out, "share")) if n.startswith("through_"))
    assert len(tables) == 2
    # Nothing new landed: the run reads the share already committed.
    again = jobs.stream_transfer_share(spark, root, src.station_dim, src.hour_period, out)
    assert rows_of(again) == rows_of(expected)
    assert sorted(n for n in os.listdir(os.path.join(out, "share"))
                  if n.startswith("through_")) == tables
    # The trends come from the same parts: no part stream counts anything twice.
    trends = jobs.stream_trends(spark, root, src.station_dim, src.hour_period, out)
    args = (src.rail, src.station_dim, src.bus, src.hour_period)
    assert rows_of(trends["share_trend"]) == rows_of(
        transfer_share_trend(*args, transfer_tables(src)))
    assert rows_of(trends["boardings_trend"]) == rows_of(boardings_trend(*args))


def test_transfer_share_stream_keeps_no_state_and_counts_repeated_and_empty_rows(
        spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    root, out = os.path.join(scratch, "feeds"), os.path.join(scratch, "out")
    # Made-up gaps: some rows without a destination or a count, and each row twice.
    gaps = {"rail_ridership": ["entry_cnt", "period"], "bus_movement": ["route", "ons"],
            "xfers_b2r": ["to_mstn_id"], "xfers_r2b": ["to_route_alpha", "to_bus_route_desc"],
            "xfers_b2b": ["trans_count", "period_desc"]}
    for name, columns in gaps.items():
        table = src.table(name)
        empty = F.pmod(F.xxhash64(*table.columns), F.lit(5)) == 0
        rows = table.withColumns({c: F.when(~empty, F.col(c)) for c in columns})
        land(rows.unionByName(rows), os.path.join(root, name), 2, [0, 1])
    got = jobs.stream_transfer_share(spark, root, src.station_dim, src.hour_period, out,
                                     max_files_per_trigger=1)
    fed = {name: spark.read.parquet(os.path.join(root, name)) for name in gaps}
    assert rows_of(got) == rows_of(transfer_share_corrected(
        fed["rail_ridership"], src.station_dim, fed["bus_movement"], src.hour_period,
        {kind: fed[f"xfers_{kind}"] for kind in ("b2r", "r2b", "b2b")}))
    for part in ("transfer_days", "rail_days", "bus_days"):
        assert os.path.exists(os.path.join(out, f"_checkpoint_{part}", "offsets"))
        assert not os.path.exists(os.path.join(out, f"_checkpoint_{part}", "state"))


def test_event_sink_is_idempotent_and_handles_a_hot_group_of_copies(spark, small_dir, scratch):
    bus = Sources(spark, small_dir).bus
    one = bus.limit(1)
    # A made-up burst: one event delivered 500 times in one batch, beside the rest.
    burst = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_copy")
    batch = bus.unionByName(burst)
    table = os.path.join(scratch, "events")
    sink = jobs._append_new_events(spark, table)
    sink(batch, 0)
    sink(batch, 0)
    sink(one, 1)
    stored = spark.read.schema(jobs.EVENT_TABLE_SCHEMA).parquet(table)
    assert stored.count() == bus.select("event_id").distinct().count()
    assert stored.where("batch_id = 1").count() == 0
    new_event = one.withColumn("event_id", F.lit(-1).cast("long"))
    sink(new_event, 2)
    assert spark.read.schema(jobs.EVENT_TABLE_SCHEMA).parquet(table).where("batch_id = 2").count() == 1
