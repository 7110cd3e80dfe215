"""Bus reports: stop-event ons and offs per stop, route and service period.

``bus_movement`` is the largest table, one row per vehicle stop event. The
service day (``svc_date``) is carried apart from the event's wall-clock time:
events after midnight belong to the previous service day, so one is never
derived from the other. The clock hour selects a service period through the
``hour_period`` lookup; an hour without a row gets a null period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    StudyCalendar,
    bus_window,
    is_peak,
    regular_weekday,
)
from transitlens.functions.expressions import clock_hour, hh24, peak_class, ratio, rounded_ratio
from transitlens.operators.joins import with_period
from transitlens.operators.ordering import slice_by
from transitlens.sources.readers import Sources, read_table
from transitlens.sources.writers import new_output_folder, publish, write_parquet

STOP_KEYS = ["date_year_month", "date_holiday", "period", "place_id", "route_id", "route",
             "i_stop_sequence", "place_name"]
STOP_REPORT_COLUMNS = ["date_year_month", "period", "reg_id", "route_id", "route",
                       "i_stop_sequence", "place_name", "avg_boardings", "avg_alightings"]
DAILY_ROUTE_KEYS = ["date_year_month", "svc_date", "date_holiday", "date_service_type",
                    "period", "route"]


def in_bus_window(bus: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR, *,
                  corrected: bool = False) -> DataFrame:
    """Bus events of the study window (see ``bus_window`` for the two forms)."""
    return bus.where(
        bus_window("svc_date", "date_service_type", "date_holiday", cal, corrected=corrected)
    )


def in_window_months(bus: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows labelled with a month of the bus study window.

    For tables partitioned by month whose labels are known to match the service
    days, such as the clean rows of ``validate_bus_movement``: only the window's
    partitions are then opened. Raw feeds are filtered by day alone, because their
    labels may be wrong.
    """
    months = [y * 100 + m for first, last in cal.bus_ranges
              for y in range(first.year, last.year + 1) for m in range(1, 13)
              if (first.year, first.month) <= (y, m) <= (last.year, last.month)]
    return bus.where(F.col("date_year_month").isin(sorted(set(months))))


def bus_events_with_period(bus: DataFrame, hour_period: DataFrame,
                           cal: StudyCalendar = DEFAULT_CALENDAR, *,
                           corrected: bool = False) -> DataFrame:
    """Study-window events with stop id, two-digit clock hour and service period."""
    rows = with_period(in_bus_window(bus, cal, corrected=corrected), hour_period)
    return rows.select(
        "svc_date", "date_year_month", "date_holiday", "date_service_type",
        hh24("i_event_time").alias("hh24"), "period", F.col("place_id").alias("reg_id"),
        "route_id", "route", "i_stop_sequence", "place_name", "ons", "offs",
    )


def _stop_averages(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("ons").alias("_ons"),
        F.sum("offs").alias("_offs"),
        F.count_distinct("svc_date").alias("day_count"),
    ).withColumns({
        "avg_boardings": ratio("_ons", "day_count"),
        "avg_alightings": ratio("_offs", "day_count"),
        "reg_id": F.col("place_id"),
    })


def stop_period_averages(bus: DataFrame, hour_period: DataFrame,
                         cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average regular-weekday AM and PM Peak ons and offs per stop and month, over
    all events of the stop whatever their route, sequence or name: a period's
    totals over the days on which the stop has events in it."""
    rows = with_period(in_bus_window(bus, cal, corrected=True), hour_period).where(is_peak("period"))
    return _stop_averages(rows, ["date_year_month", "period", "place_id"]).select(
        "date_year_month", "period", "reg_id", "avg_boardings", "avg_alightings")


def bus_stop_all_periods(bus: DataFrame, hour_period: DataFrame,
                         cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average ons and offs per stop, pattern, sequence and every service period,
    over the study window as the report is written."""
    rows = with_period(in_bus_window(bus, cal), hour_period)
    return _stop_averages(rows, STOP_KEYS).select(
        "date_year_month", "date_holiday", "period", "reg_id", "route_id", "route",
        "i_stop_sequence", "place_name", "avg_boardings", "avg_alightings", "day_count",
    )


def bus_stop_peak(bus: DataFrame, hour_period: DataFrame,
                  cal: StudyCalendar = DEFAULT_CALENDAR, *, corrected: bool = False) -> DataFrame:
    """Average AM and PM Peak ons and offs per stop, pattern and stop sequence.

    As written (``corrected=False``) the window lets 2021 weekends and
    holidays in, and the holiday flag is a hidden grouping key, so two rows can
    share every visible column. ``corrected=True`` keeps regular weekdays of
    every range and groups by the visible keys only. The peak test on the
    grouped period is pushed below the aggregate by Catalyst.
    """
    rows = with_period(in_bus_window(bus, cal, corrected=corrected), hour_period)
    keys = [k for k in STOP_KEYS if not (corrected and k == "date_holiday")]
    return _stop_averages(rows, keys).where(is_peak("period")).select(*STOP_REPORT_COLUMNS)


def daily_route_boardings(bus: DataFrame, hour_period: DataFrame,
                          cal: StudyCalendar = DEFAULT_CALENDAR, *,
                          corrected: bool = False) -> DataFrame:
    """Boardings per route, service day, day attributes and service period."""
    rows = with_period(in_bus_window(bus, cal, corrected=corrected), hour_period)
    return rows.groupBy(*DAILY_ROUTE_KEYS).agg(
        F.sum("ons").cast("double").alias("boardings")
    )


def bus_route_peak_offpeak_parts(bus: DataFrame, hour_period: DataFrame,
                                 cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Daily route totals relabelled Peak or Off Peak, not re-aggregated.

    Each row is one day's total for one period, so its "average" has a divisor
    of one day; ``_sum`` and ``_days`` carry those exact parts.
    """
    rows = with_period(in_bus_window(bus, cal), hour_period)
    daily = rows.groupBy(*DAILY_ROUTE_KEYS).agg(F.sum("ons").alias("_sum"))
    return daily.select(
        F.col("date_year_month").alias("yearmo"),
        peak_class("period").alias("peak"),
        F.col("route").alias("station_route"),
        F.col("_sum").cast("double").alias("avg_boardings"),
        "_sum",
        F.lit(1).cast("long").alias("_days"),
    )


def bus_route_peak_offpeak(bus: DataFrame, hour_period: DataFrame,
                           cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return bus_route_peak_offpeak_parts(bus, hour_period, cal).drop("_sum", "_days")


def unmapped_event_hours(bus: DataFrame, hour_period: DataFrame,
                         cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Study-window events whose clock hour has no service period, per month and hour.

    Events are reduced to (month, hour) totals before the anti join.
    """
    per_hour = in_bus_window(bus, cal).groupBy(
        "date_year_month", clock_hour("i_event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("ons").alias("ons"))
    hours = hour_period.select("period_hour")
    return per_hour.join(hours, F.col("hour") == F.col("period_hour"), "left_anti")


def hour_of_day_profile(bus: DataFrame, hour_period: DataFrame,
                        cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Events and ons by two-digit clock hour over the corrected window,
    with the period each hour maps to."""
    per_hour = in_bus_window(bus, cal, corrected=True).groupBy(
        clock_hour("i_event_time").alias("_hour")
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("ons").alias("ons"))
    hours = hour_period.select(F.col("period_hour"), F.col("period_desc").alias("period"))
    joined = per_hour.join(hours, F.col("_hour") == F.col("period_hour"), "left")
    return joined.select(
        F.lpad(F.col("_hour").cast("string"), 2, "0").alias("hh24"), "period", "events", "ons"
    )


def bus_window_days(bus: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Service days the window keeps as written, flagging non-regular ones."""
    agg = in_bus_window(bus, cal).groupBy("svc_date", "date_service_type", "date_holiday").agg(
        F.count(F.lit(1)).alias("events"), F.sum("ons").alias("boardings")
    )
    return agg.withColumn(
        "regular",
        F.coalesce(regular_weekday("date_service_type", "date_holiday", cal), F.lit(False)),
    )


def busiest_stops_top_k(bus: DataFrame, hour_period: DataFrame, k: int = 10,
                        cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The k busiest stops per month by average regular-weekday peak boardings.

    Ranks with ties (SQL ``RANK``), so ties at the boundary are all kept; totals
    count as equal up to nine places, as sums of fractions differ beyond. The
    window partitions by month over one row per stop, whose count is bounded by
    the stop network, not by the event volume.
    """
    report = bus_stop_peak(bus, hour_period, cal, corrected=True)
    per_stop = report.groupBy("date_year_month", "reg_id").agg(
        F.sum("avg_boardings").alias("peak_boardings")
    ).where(F.col("peak_boardings").isNotNull())
    w = Window.partitionBy("date_year_month").orderBy(
        F.round("peak_boardings", 9).desc())
    return per_stop.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def route_load_profile(bus: DataFrame, hour_period: DataFrame,
                       cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average passengers aboard along each route pattern in the weekday peaks.

    The load on leaving a stop is what has boarded less what has alighted up to
    it, all trips of a day together. Sequences are reduced to totals before the
    running sum, so a pattern's window holds one row per stop. ``fullest`` marks
    the stops after which the load is largest, compared as exact totals.
    """
    pattern = ["date_year_month", "period", "route_id"]
    rows = with_period(in_bus_window(bus, cal, corrected=True), hour_period).where(
        is_peak("period") & F.col("route_id").isNotNull() & F.col("i_stop_sequence").isNotNull())
    days = rows.groupBy(*pattern).agg(F.count_distinct("svc_date").alias("days"))
    stops = rows.groupBy(*pattern, "i_stop_sequence").agg(
        F.coalesce(F.sum("ons"), F.lit(0)).alias("ons"), F.coalesce(F.sum("offs"), F.lit(0)).alias("offs"),
        F.mode("place_id", True).alias("reg_id"))
    along = Window.partitionBy(*pattern).orderBy("i_stop_sequence").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    loads = stops.withColumn("load", F.sum(F.col("ons") - F.col("offs")).over(along))
    most = F.max("load").over(Window.partitionBy(*pattern))
    return loads.withColumn("fullest", F.col("load") == most).join(days, pattern).select(
        *pattern, "i_stop_sequence", "reg_id", ratio("ons", "days").alias("avg_boardings"),
        ratio("offs", "days").alias("avg_alightings"), ratio("load", "days").alias("avg_load"), "fullest")


def run_route_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return route_load_profile(src.bus, src.hour_period)


def route_null_days(bus: DataFrame) -> DataFrame:
    """Per service day, events missing a route code, to justify excluded days."""
    agg = bus.groupBy("svc_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("route").isNull()).alias("null_route"),
        F.count_if(F.col("route_id").isNull()).alias("null_route_id"),
    )
    return agg.withColumn("share", rounded_ratio("null_route", "events", 4))


def late_loaded_events(bus: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per service day, events loaded later than the day's start plus two days."""
    limit = F.date_add(F.col("svc_date"), late_after_days).cast("timestamp_ntz")
    return bus.groupBy("svc_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("loaded_at") > limit).alias("late_events"),
        F.max("loaded_at").alias("last_load"),
    )


def approx_stops_per_route(bus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events (exact) and distinct stops (HyperLogLog++ estimate) per route and month."""
    return bus.groupBy("route", "date_year_month").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("place_id", rsd).alias("approx_stops"),
    )


def stop_name_variants(bus: DataFrame) -> DataFrame:
    """Stops seen under more than one exact name spelling.

    Reduced to one row per (stop, name) first; the main name is the most
    frequent, ties going to the smallest name in code-point order.
    """
    per_name = bus.groupBy("place_id", "place_name").agg(F.count(F.lit(1)).alias("_n"))
    named = F.col("place_name").isNotNull()
    agg = per_name.groupBy("place_id").agg(
        F.count("place_name").alias("names"),
        F.sum("_n").alias("row_count"),
        F.min_by(
            "place_name", F.when(named, F.struct((-F.col("_n")).alias("n"), F.col("place_name")))
        ).alias("main_name"),
    )
    return agg.where(F.col("names") >= 2)


def stops_without_coordinates(bus: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """Stops seen in events that have no coordinates, with the ridership a map misses."""
    per_stop = bus.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("ons").alias("boardings"),
        F.count_distinct("place_name").alias("names"),
    )
    geo = stop_geo.select("reg_id")
    return per_stop.join(geo, F.col("place_id") == F.col("reg_id"), "left_anti")


# Jobs over a folder of source tables -----------------------------------------


def run_bus_stop_peak(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """The stop report as written, written as a table and returned as written."""
    src = Sources(spark, source_dir)
    report = bus_stop_peak(src.bus, src.hour_period)
    return publish(report, output_dir or new_output_folder(spark, "bus_stop_peak"))


def run_bus_stop_peak_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bus_stop_peak(src.bus, src.hour_period, corrected=True)


def run_bus_stop_all_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bus_stop_all_periods(src.bus, src.hour_period)


def run_daily_route_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return daily_route_boardings(src.bus, src.hour_period)


def run_bus_route_peak_offpeak(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bus_route_peak_offpeak(src.bus, src.hour_period)


def run_unmapped_event_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return unmapped_event_hours(src.bus, src.hour_period)


def run_hour_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return hour_of_day_profile(src.bus, src.hour_period)


def run_bus_window_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return bus_window_days(Sources(spark, source_dir).bus)


def run_busiest_stops_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    src = Sources(spark, source_dir)
    return busiest_stops_top_k(src.bus, src.hour_period, k)


def run_route_null_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_null_days(Sources(spark, source_dir).bus)


def run_late_loaded_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_loaded_events(Sources(spark, source_dir).bus)


def run_approx_stops_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_stops_per_route(Sources(spark, source_dir).bus)


def run_stop_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_name_variants(Sources(spark, source_dir).bus)


def run_stops_without_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return stops_without_coordinates(src.bus, src.lookup("stop_geo"))


def run_slice_bus_day(spark: SparkSession, source_dir: str, day: str = "2019-10-01") -> DataFrame:
    """Every event of one service day, after-midnight events included."""
    return slice_by(Sources(spark, source_dir).bus, "svc_date", dt.date.fromisoformat(day))


def run_bus_events_with_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study-window events with their period, written partitioned by month
    for reuse and read back from the written table."""
    src = Sources(spark, source_dir)
    rows = bus_events_with_period(src.bus, src.hour_period)
    path = new_output_folder(spark, "bus_events_with_period")
    write_parquet(rows, path, partition_by=["date_year_month"], sort_by=["svc_date"])
    return read_table(spark, path, rows.schema).select(*rows.columns)
