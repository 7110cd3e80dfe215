"""Physical plans and properties that hold whatever the data.

Plans: filters reach the Parquet scan, lookups are broadcast, no Python runs in
the reports and no report sorts. Properties: results survive repartitioning
and a session time-zone change, doubling every count doubles unrounded
averages, the corrected bus report equals the written one for 2019, and the
corrected share has one row per key, and the trends agree with the corrected share in
a year of one study month.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlens.plans.bus import bus_stop_peak
from transitlens.plans.rail import rail_peak_offpeak
from transitlens.plans.share import (
    run_transfer_share_corrected,
    transfer_share,
    transfer_share_corrected,
    transfer_share_trend,
)
from transitlens.plans.trends import boardings_trend
from transitlens.plans.transfers import transfer_tables
from transitlens.sources import readers
from transitlens.sources.readers import Sources

from helpers import rows_of


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bus_filter_reaches_the_scan_and_lookup_is_broadcast(spark, small_dir):
    src = Sources(spark, small_dir)
    text = formatted(bus_stop_peak(src.bus, src.hour_period))
    assert "PushedFilters: [Or(And(And(EqualTo(date_service_type,Weekday)" in text
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<svc_date:date" in text
    assert "event_id" not in text.split("ReadSchema: struct<svc_date")[1].split("\n")[0]
    # The peak test on the grouped period is pushed down into the lookup scan.
    assert "In(period_desc, [AM Peak,PM Peak])" in text


@pytest.mark.parametrize("stored_bytes_bound, row_bound, broadcast", [
    (readers.BROADCAST_STORED_BYTES, readers.BROADCAST_ROW_LIMIT, True),  # small on disk
    (0, readers.BROADCAST_ROW_LIMIT, True),                               # row count decides
    (0, 1, False),                                                        # beyond both bounds
])
def test_lookup_broadcast_follows_its_size_checks(spark, small_dir, monkeypatch,
                                                  stored_bytes_bound, row_bound, broadcast):
    monkeypatch.setattr(readers, "BROADCAST_STORED_BYTES", stored_bytes_bound)
    monkeypatch.setattr(readers, "BROADCAST_ROW_LIMIT", row_bound)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        src = Sources(spark, small_dir)
        text = formatted(rail_peak_offpeak(src.rail, src.station_dim))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin" in text) == broadcast
    assert ("SortMergeJoin" in text) != broadcast


def test_rail_month_filter_reaches_the_scan(spark, small_dir):
    src = Sources(spark, small_dir)
    text = formatted(rail_peak_offpeak(src.rail, src.station_dim))
    assert "In(yearmo, [201910,202109,202110])" in text


@pytest.mark.parametrize("report", [transfer_share, transfer_share_corrected])
def test_reports_have_no_python_and_no_sort(spark, small_dir, report):
    src = Sources(spark, small_dir)
    text = formatted(report(src.rail, src.station_dim, src.bus, src.hour_period,
                            transfer_tables(src)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "RangePartitioning", "Sort ["):
        assert marker not in text


def test_results_survive_repartition_and_time_zone(spark, small_dir):
    src = Sources(spark, small_dir)
    base = rows_of(transfer_share_corrected(src.rail, src.station_dim, src.bus, src.hour_period,
                                            transfer_tables(src)))
    tables = {k: v.repartition(5) for k, v in transfer_tables(src).items()}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        moved = rows_of(transfer_share_corrected(src.rail.repartition(3), src.station_dim,
                                                 src.bus.repartition(7), src.hour_period, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert moved == base


def test_doubling_counts_doubles_unrounded_averages(spark, small_dir):
    src = Sources(spark, small_dir)
    bus = src.bus
    doubled = bus.withColumns({"ons": F.col("ons") * 2, "offs": F.col("offs") * 2})
    keys = ["date_year_month", "period", "reg_id", "route_id", "route", "i_stop_sequence",
            "place_name"]
    base = bus_stop_peak(bus, src.hour_period, corrected=True)
    twice = bus_stop_peak(doubled, src.hour_period, corrected=True).select(
        *keys, (F.col("avg_boardings") / 2).alias("avg_boardings"),
        (F.col("avg_alightings") / 2).alias("avg_alightings"))
    assert rows_of(twice) == rows_of(base)


def test_corrected_bus_report_equals_written_one_for_2019(spark, small_dir):
    src = Sources(spark, small_dir)
    in_2019 = F.col("date_year_month") < 202000
    written = bus_stop_peak(src.bus, src.hour_period).where(in_2019)
    corrected = bus_stop_peak(src.bus, src.hour_period, corrected=True).where(in_2019)
    assert rows_of(written) == rows_of(corrected)


def test_corrected_share_has_one_row_per_key(spark, small_dir):
    share = run_transfer_share_corrected(spark, small_dir)
    keys = ["tfr_type", "tfr_to", "yearmo", "peak"]
    assert share.count() == share.select(*keys).distinct().count()


def test_trends_agree_with_the_corrected_share_in_a_one_month_year(spark, small_dir):
    src = Sources(spark, small_dir)
    args = (src.rail, src.station_dim, src.bus, src.hour_period)
    share = transfer_share_corrected(*args, transfer_tables(src)).where("yearmo = 201910")
    trend = transfer_share_trend(*args, transfer_tables(src)).where("base_avg_transfers is not null")
    same_key = [trend[k].eqNullSafe(share[k]) for k in ("tfr_type", "tfr_to", "peak")]
    joined = trend.join(share, same_key[0] & same_key[1] & same_key[2], "full_outer")
    assert joined.where("base_avg_transfers is null or avg_transfers is null").count() == 0
    assert joined.where("abs(base_avg_transfers - avg_transfers) > 1e-9").count() == 0
    boardings = boardings_trend(*args).where("base_avg_boardings is not null")
    matched = share.where("avg_boardings is not null").join(
        boardings, (F.col("tfr_to") == F.col("dest")) & (share.peak == boardings.peak)
        & (F.when(F.col("tfr_type") == "B2R", "rail").otherwise("bus") == F.col("mode")))
    assert matched.count() == share.where("avg_boardings is not null").count() > 0
    assert matched.where("abs(base_avg_boardings - avg_boardings) > 1e-9").count() == 0
