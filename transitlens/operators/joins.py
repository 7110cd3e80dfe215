"""Lookup joins that attach ids, periods, coordinates and schedule stops.

Each is a left outer equi-join on exact values: a miss gives nulls, a null key
never matches, and a lookup with k matching rows repeats the fact row k times,
as SQL does. The lookup side is broadcast only when its size check passes (see
``transitlens.sources.readers.broadcast_if_small``); otherwise Spark shuffles both
sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.expressions import clock_hour
from transitlens.sources.readers import broadcast_if_small


def with_station_id(
    rail: DataFrame, station_dim: DataFrame, station_col: str = "station", id_col: str = "id"
) -> DataFrame:
    """Attach the station id whose lookup name equals the feed's station name exactly."""
    dim = station_dim.select(F.col("name_od").alias("_name_od"), F.col("id").alias(id_col))
    return rail.join(dim, F.col(station_col) == F.col("_name_od"), "left").drop("_name_od")


def with_period(
    bus: DataFrame,
    hour_period: DataFrame,
    ts_col: str = "i_event_time",
    period_col: str = "period",
) -> DataFrame:
    """Attach the service period of each event's clock hour; an unmapped hour gives null."""
    hours = hour_period.select(
        F.col("period_hour").alias("_period_hour"), F.col("period_desc").alias(period_col)
    )
    return bus.join(hours, clock_hour(ts_col) == F.col("_period_hour"), "left").drop(
        "_period_hour"
    )


def with_station_geo(
    report: DataFrame, directory: DataFrame, id_col: str = "id", columns=None
) -> DataFrame:
    """Attach station names and coordinates by exact station id."""
    columns = columns or ["name_rr", "display_name", "x_coord", "y_coord"]
    geo = directory.select(F.col("id").alias("_geo_id"), *columns)
    return report.join(geo, F.col(id_col) == F.col("_geo_id"), "left").drop("_geo_id")


def with_stop_geo(report: DataFrame, stop_geo: DataFrame, stop_col: str = "reg_id") -> DataFrame:
    """Attach stop coordinates by stop id."""
    geo = stop_geo.select(
        F.col("reg_id").alias("_geo_reg_id"), F.col("x_coord"), F.col("y_coord")
    )
    return report.join(geo, F.col(stop_col) == F.col("_geo_reg_id"), "left").drop(
        "_geo_reg_id"
    )


def distinct_schedule_stops(sched: DataFrame) -> DataFrame:
    """The schedule reduced to distinct (pattern, route, sequence, stop) keys.

    The schedule holds one row per trip and stop; deduplicating first keeps the
    later join from multiplying load rows by the number of trips.
    """
    return sched.select("pattern_id", "route", "stop_sequence", "reg_id").distinct()


def with_scheduled_stop(load: DataFrame, sched: DataFrame) -> DataFrame:
    """Find each passenger-load row's stop id from the schedule.

    Matches route_id to pattern_id, route_id_substr to route and the stop
    sequence. A row without a match keeps a null stop id; a row whose keys
    map to k stops appears k times.
    """
    keys = broadcast_if_small(distinct_schedule_stops(sched)).select(
        F.col("pattern_id").alias("_pattern_id"),
        F.col("route").alias("_route"),
        F.col("stop_sequence").alias("_stop_sequence"),
        "reg_id",
    )
    cond = (
        (F.col("route_id") == F.col("_pattern_id"))
        & (F.col("route_id_substr") == F.col("_route"))
        & (F.col("stop_sequence") == F.col("_stop_sequence"))
    )
    return load.join(keys, cond, "left").drop("_pattern_id", "_route", "_stop_sequence")
