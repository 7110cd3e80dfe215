"""CSV delivery and reading, whole-table commits, month replacement and upserts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from transitlens.plans.bus import daily_route_boardings
from transitlens.plans.ingest import (
    build_report_tables,
    month_row_counts,
    replace_month,
    run_upserts,
    upsert_daily_route_totals,
)
from transitlens.sources.readers import Sources, read_csv
from transitlens.sources.schemas import STATION_GEO, STATION_NAMES
from transitlens.sources.writers import commit_table, committed, write_csv, write_parquet

from helpers import multiset, rows_of, table, ts

# Invented station lines in the coordinate file's layout: quoted strings with a
# comma and an apostrophe, bare numbers and a negative longitude.
GEO_LINES = [
    '"MSTN_ID","NAME","EGIS_ID","ALPHA_CD","X_COORD","Y_COORD","NAME_SHORT","STREET_ADDRESS","DISPLAY_NAME"',
    '"MSTN_001","SPRUCE GROVE",3400011,"SPVE",-81.0660718,40.34490419,"SPRUCE GROVE","5392 D\'KESTREL LN, EAST TARROW, XZ 18875","SPRUCE GROVE(A01)"',
    '"MSTN_002","OAK, ELM",3400012,"OKEL",-77.5,38.25,"OAK ELM","1 MAIN ST","OAK, ELM(B02)"',
]


def write_lines(folder: str, name: str, lines: list[str], ending: str) -> str:
    path = Path(folder) / name
    path.mkdir(parents=True)
    (path / "part.csv").write_bytes((ending.join(lines) + ending).encode())
    return str(path)


def test_crlf_and_lf_read_the_same(spark, scratch):
    crlf = read_csv(spark, write_lines(scratch, "crlf", GEO_LINES, "\r\n"), STATION_GEO)
    lf = read_csv(spark, write_lines(scratch, "lf", GEO_LINES, "\n"), STATION_GEO)
    rows = rows_of(crlf)
    assert rows == rows_of(lf)
    first = crlf.where("mstn_id = 'MSTN_001'").first()
    assert first.street_address == "5392 D'KESTREL LN, EAST TARROW, XZ 18875"
    assert first.x_coord == -81.0660718 and first.y_coord == 40.34490419


def test_csv_write_and_read_back(spark, scratch):
    src = read_csv(spark, write_lines(scratch, "in", GEO_LINES, "\r\n"), STATION_GEO)
    out = os.path.join(scratch, "out")
    write_csv(src.repartition(2), out, upper_header=True)
    text = "".join(p.read_text() for p in sorted(Path(out).glob("*.csv")))
    assert text.startswith("MSTN_ID,NAME,EGIS_ID,")
    assert '"OAK, ELM",3400012,' in text
    assert rows_of(read_csv(spark, out, STATION_GEO)) == rows_of(src)


def test_csv_keeps_nulls_and_quotes(spark, scratch):
    # Made-up names with an embedded quote, a missing value and an empty one.
    df = spark.createDataFrame([("MSTN_001", 'The "Hub"'), ("MSTN_002", None), ("MSTN_003", ""),
                                (None, "Alpha"), ("MSTN_004", "Two\nlines, \"both\" kept "),
                                ("MSTN_005", " Old\r\nfeed")], STATION_NAMES)
    out = os.path.join(scratch, "names")
    write_csv(df, out)
    assert rows_of(read_csv(spark, out, STATION_NAMES)) == rows_of(df)


def test_malformed_csv_fails(spark, scratch):
    bad = write_lines(scratch, "bad", GEO_LINES[:1] + ['"MSTN_009","ONLY TWO"'], "\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, STATION_GEO).collect()


def test_commit_table_refuses_to_overwrite(spark, scratch):
    df = spark.range(3)
    target = os.path.join(scratch, "t")
    commit_table(df, target)
    assert committed(spark, target)
    with pytest.raises(RuntimeError):
        commit_table(df, target)
    assert spark.read.parquet(target).count() == 3


def test_report_build_resumes(spark, small_dir, scratch):
    out = os.path.join(scratch, "reports")
    first = {r.report: r.row_count for r in build_report_tables(spark, small_dir, out).collect()}
    # A stop part way: one table was never committed. The rerun builds only it.
    partial = os.path.join(scratch, "partial")
    src_table = Path(out) / "rail_station_peak"
    write_parquet(spark.read.parquet(str(src_table)), os.path.join(partial, "rail_station_peak"))
    again = {r.report: r.row_count for r in build_report_tables(spark, small_dir, partial).collect()}
    assert again == first
    assert set(first) == {"rail_station_peak", "bus_stop_peak", "transfer_share", "transfer_totals"}


def test_report_build_completes_over_an_unmarked_leftover(spark, small_dir, scratch):
    first = {r.report: r.row_count for r in build_report_tables(spark, small_dir, scratch).collect()}
    marker = Path(scratch) / "transfer_totals" / "_SUCCESS"
    marker.rename(marker.parent / "_gone")  # as a copy that stopped half way leaves it
    again = {r.report: r.row_count for r in build_report_tables(spark, small_dir, scratch).collect()}
    assert again == first and marker.exists()


def test_an_empty_delivery_empties_its_month_alone(spark, small_dir, scratch):
    rail = Sources(spark, small_dir).rail
    target = os.path.join(scratch, "rail")
    write_parquet(rail, target, partition_by=["yearmo"])
    before = {r.yearmo: r.row_count for r in month_row_counts(spark, target).collect()}
    month = min(before)
    replace_month(rail.where("false"), target, month)
    after = {r.yearmo: r.row_count for r in month_row_counts(spark, target).collect()}
    assert after == {m: n for m, n in before.items() if m != month}


def test_replace_month_touches_one_month(spark, small_dir, scratch):
    rail = Sources(spark, small_dir).rail
    target = os.path.join(scratch, "rail")
    write_parquet(rail.unionByName(rail), target, partition_by=["yearmo"])
    before = {r.yearmo: r.row_count for r in month_row_counts(spark, target).collect()}
    month = min(before)
    replace_month(rail, target, month)
    replace_month(rail, target, month)
    after = {r.yearmo: r.row_count for r in month_row_counts(spark, target).collect()}
    expected = {r.yearmo: r["count"] for r in rail.groupBy("yearmo").count().collect()}
    assert after[month] == expected[month]
    assert {m: c for m, c in after.items() if m != month} == {
        m: c for m, c in before.items() if m != month}


def test_upserts_equal_batch_whatever_the_cutoffs(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    bus, hours = src.bus, src.hour_period
    expected = rows_of(daily_route_boardings(bus, hours).select(
        "date_year_month", "svc_date", "date_holiday", "date_service_type", "period", "route",
        "boardings"))
    cutoffs = [ts("2019-10-10 00:00:00"), ts("2019-11-20 00:00:00"), ts("2021-09-15 12:00:00"),
               ts("2022-01-01 00:00:00")]
    store = os.path.join(scratch, "totals")
    run_upserts(bus, hours, store, cutoffs[:2])
    # Restart: already committed cutoffs are skipped, the rest applied.
    got = run_upserts(bus, hours, store, cutoffs)
    assert rows_of(got) == expected
    # Rerunning the last batch leaves the table unchanged.
    upsert_daily_route_totals(bus, hours, store, cutoffs[-1], cutoffs[-2])
    assert rows_of(run_upserts(bus, hours, store, cutoffs)) == expected


def test_table_helper_types(spark):
    df = table(spark, "station_names", [{"id": "MSTN_001", "name_rr": "Alpha"}])
    assert multiset([("MSTN_001", "Alpha")]) == rows_of(df)
    assert df.select(F.col("id")).count() == 1
