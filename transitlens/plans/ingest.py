"""Ingest and maintenance jobs: typed loads, month replacement, daily upserts
and the whole reporting job.

Every write is idempotent: a rerun over the same input yields the same table.
Month and day replacements use dynamic partition overwrite, so only the
partitions a run touches are rewritten and the rest stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans.bus import DAILY_ROUTE_KEYS, daily_route_boardings, bus_stop_peak
from transitlens.plans.rail import rail_station_peak
from transitlens.plans.share import transfer_share
from transitlens.plans.transfers import transfer_tables, transfer_totals
from transitlens.sources.readers import Sources, broadcast_if_small, read_table
from transitlens.sources.schemas import (
    BUS_MOVEMENT,
    RAIL_RIDERSHIP,
    SCHEMAS,
    TRANSFER_TABLES,
    ddl_schema,
)
from transitlens.sources.writers import (
    commit_table,
    committed,
    new_output_folder,
    path_exists,
    write_parquet,
)


def _load(spark: SparkSession, source_path: str, name: str, target: str,
          partition_by: str, day: str) -> DataFrame:
    """Copy a source unchanged into a month-partitioned table.

    Rows are sorted by day within each file, so each Parquet row group covers a
    narrow range of days and later day filters skip most row groups from their
    min/max statistics.
    """
    write_parquet(read_table(spark, source_path, SCHEMAS[name]), target,
                  partition_by=[partition_by], sort_by=[day])
    return read_table(spark, target, SCHEMAS[name]).select(*SCHEMAS[name].fieldNames())


def load_bus_movement(spark: SparkSession, source_path: str, target: str) -> DataFrame:
    """Ingest stop events unchanged into a table partitioned by month; a rerun overwrites."""
    return _load(spark, source_path, "bus_movement", target, "date_year_month", "svc_date")


def load_rail_ridership(spark: SparkSession, source_path: str, target: str) -> DataFrame:
    """Ingest station counts unchanged into a table partitioned by month; a rerun overwrites."""
    return _load(spark, source_path, "rail_ridership", target, "yearmo", "dateday")


def clean_bus_movement(bus: DataFrame, target: str) -> DataFrame:
    """Write the feed with exact repeats removed, partitioned by month.

    Distinct over every column: copies merge in the map-side partial
    aggregate, so a row repeated many times costs one row of shuffle per task.
    """
    write_parquet(bus.distinct(), target, partition_by=["date_year_month"], sort_by=["svc_date"])
    spark = bus.sparkSession
    return read_table(spark, target, BUS_MOVEMENT).select(*BUS_MOVEMENT.fieldNames())


def replace_month(delivery: DataFrame, target: str, month: int,
                  month_col: str = "yearmo") -> None:
    """Replace one month of a month-partitioned table with a fresh delivery.

    Only that month's partition is written, so it is replaced whole, also by a
    delivery without rows, and every other month is untouched. Running it again
    with the same delivery changes nothing.
    """
    rows = delivery.where(F.col(month_col) == F.lit(month)).drop(month_col)
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{month_col}={month}")


def month_row_counts(spark: SparkSession, target: str, schema=RAIL_RIDERSHIP,
                     month_col: str = "yearmo") -> DataFrame:
    return read_table(spark, target, schema).groupBy(month_col).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# Daily route totals kept current by load batches -----------------------------

_PROGRESS_SCHEMA = ddl_schema("cutoff timestamp_ntz")


def _progress_path(store: str) -> str:
    return f"{store.rstrip('/')}/_progress"


def last_committed_cutoff(spark: SparkSession, store: str) -> dt.datetime | None:
    """The load cutoff of the last batch whose totals were committed to ``store``."""
    path = _progress_path(store)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(_PROGRESS_SCHEMA).json(path).agg(F.max("cutoff")).first()
    return row[0]


def upsert_daily_route_totals(bus: DataFrame, hour_period: DataFrame, store: str,
                              cutoff: dt.datetime,
                              previous_cutoff: dt.datetime | None = None) -> None:
    """Merge one load batch into stored daily route totals.

    The batch is the events with ``loaded_at`` in (previous cutoff, cutoff].
    The service days it touches are recomputed over every event loaded up to
    ``cutoff`` and replace those days' stored totals (dynamic overwrite of
    day partitions); all other days are left alone. Recomputing from the
    source makes a rerun of the same batch a no-op. The cutoff is recorded
    only after the totals are committed, so a restart resumes from the last
    committed batch.
    """
    spark = bus.sparkSession
    loaded = bus.where(F.col("loaded_at") <= F.lit(cutoff))
    batch = loaded
    if previous_cutoff is not None:
        batch = batch.where(F.col("loaded_at") > F.lit(previous_cutoff))
    touched = batch.select("svc_date").where(F.col("svc_date").isNotNull()).distinct()
    # The first and last touched day reach the Parquet scan as a range filter; the
    # semi join then keeps the touched days alone.
    first, last = touched.agg(F.min("svc_date"), F.max("svc_date")).first()
    recompute = loaded.where(F.col("svc_date").between(F.lit(first), F.lit(last))).join(
        broadcast_if_small(touched), "svc_date", "left_semi")
    totals = daily_route_boardings(recompute, hour_period).select(*DAILY_ROUTE_KEYS, "boardings")
    (totals.hint("rebalance", "svc_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("svc_date").parquet(f"{store.rstrip('/')}/totals"))
    (spark.createDataFrame([(cutoff,)], _PROGRESS_SCHEMA).coalesce(1).write.mode("append")
     .json(_progress_path(store)))


def stored_daily_route_totals(spark: SparkSession, store: str) -> DataFrame:
    schema = ddl_schema(
        "date_year_month int, date_holiday string, date_service_type string, period string,"
        " route string, boardings double, svc_date date"
    )
    return read_table(spark, f"{store.rstrip('/')}/totals", schema).select(
        *DAILY_ROUTE_KEYS, "boardings"
    )


def run_upserts(bus: DataFrame, hour_period: DataFrame, store: str,
                cutoffs: list[dt.datetime]) -> DataFrame:
    """Apply load batches at ``cutoffs`` in order, resuming after the last
    committed cutoff of ``store``, and return the stored totals."""
    spark = bus.sparkSession
    previous = last_committed_cutoff(spark, store)
    for cutoff in sorted(cutoffs):
        if previous is not None and cutoff <= previous:
            continue
        upsert_daily_route_totals(bus, hour_period, store, cutoff, previous)
        previous = cutoff
    return stored_daily_route_totals(spark, store)


# The whole reporting job -----------------------------------------------------

REPORTS = ("rail_station_peak", "bus_stop_peak", "transfer_share", "transfer_totals")


def report_frames(src: Sources) -> dict[str, DataFrame]:
    tables = transfer_tables(src)
    return {
        "rail_station_peak": rail_station_peak(src.rail, src.station_dim),
        "bus_stop_peak": bus_stop_peak(src.bus, src.hour_period),
        "transfer_share": transfer_share(src.rail, src.station_dim, src.bus, src.hour_period, tables),
        "transfer_totals": transfer_totals(tables),
    }


def build_report_tables(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Build the four reports and write each as its own table under ``output_dir``.

    Each table is committed whole (staged, then moved into place), so readers
    never see a partial table. A rerun after a stop skips the tables already
    committed and builds only the missing ones. Returns one row per report
    with the rows written.
    """
    frames = report_frames(Sources(spark, source_dir))
    counts = []
    for name in REPORTS:
        path = f"{output_dir.rstrip('/')}/{name}"
        if not committed(spark, path):
            commit_table(frames[name], path)
        written = spark.read.schema(frames[name].schema).parquet(path)
        counts.append(written.select(F.lit(name).alias("report"),
                                     F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# Jobs over a folder of source tables -----------------------------------------


def run_load_bus_movement(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    src = Sources(spark, source_dir)
    target = output_dir or new_output_folder(spark, "bus_movement")
    return load_bus_movement(spark, src.path("bus_movement"), target)


def run_load_rail_ridership(spark: SparkSession, source_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    src = Sources(spark, source_dir)
    target = output_dir or new_output_folder(spark, "rail_ridership")
    return load_rail_ridership(spark, src.path("rail_ridership"), target)


def run_load_transfers(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Ingest the three transfer tables, each with its own schema, partitioned by
    month; return row and null-count totals per kind from the written tables."""
    src = Sources(spark, source_dir)
    out = output_dir or new_output_folder(spark, "transfers")
    counts = None
    for kind, name in TRANSFER_TABLES.items():
        target = f"{out.rstrip('/')}/{name}"
        write_parquet(src.table(name), target, partition_by=["yearmo"])
        written = read_table(spark, target, SCHEMAS[name])
        part = written.select(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("trans_count").isNull()).alias("null_count"),
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_clean_bus_movement(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    target = output_dir or new_output_folder(spark, "clean_bus_movement")
    return clean_bus_movement(Sources(spark, source_dir).bus, target)


def run_upsert_daily_route_totals(spark: SparkSession, source_dir: str,
                                  output_dir: str | None = None,
                                  cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Merge the feed into stored daily route totals in load batches.

    Without explicit cutoffs, four batches split the load times at their
    quartiles, the last ending at the latest load.
    """
    src = Sources(spark, source_dir)
    bus = src.bus
    if cutoffs is None:
        edges = bus.select(
            F.percentile_approx("loaded_at", [0.25, 0.5, 0.75]).alias("q"),
            F.max("loaded_at").alias("last"),
        ).first()
        cutoffs = sorted(set(list(edges["q"]) + [edges["last"]]))
    store = output_dir or new_output_folder(spark, "daily_route_totals")
    return run_upserts(bus, src.hour_period, store, cutoffs)


def run_build_report_tables(spark: SparkSession, source_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    return build_report_tables(
        spark, source_dir, output_dir or new_output_folder(spark, "reports")
    )
