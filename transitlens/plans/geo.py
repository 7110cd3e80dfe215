"""Geography: station and stop coordinates attached to reports, and CSV exports.

``x_coord`` is longitude and ``y_coord`` latitude. Stations are joined by id,
never by name: the two station lookups spell many names differently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import is_peak
from transitlens.functions.expressions import rounded_ratio
from transitlens.operators.joins import with_station_geo, with_station_id, with_stop_geo
from transitlens.plans.bus import bus_stop_peak, stop_period_averages
from transitlens.plans.rail import rail_boardings, rail_station_peak, rail_study_rows
from transitlens.plans.share import SHARE_KEYS, station_transfer_share
from transitlens.plans.trends import station_boardings_trend, stop_boardings_trend
from transitlens.sources.readers import Sources, broadcast_if_small, read_csv
from transitlens.sources.schemas import STATION_GEO, STATION_NAMES
from transitlens.sources.writers import new_output_folder, write_csv

GEO_COLUMNS = ["name_rr", "display_name", "x_coord", "y_coord"]


def station_directory(station_geo: DataFrame, station_names: DataFrame) -> DataFrame:
    """One row per station with its id, names from both lookups and coordinates.

    ``names_differ`` compares the upper-cased mixed-case name with the
    coordinate file's name, without trimming; null when there is no name row.
    """
    names = station_names.select(F.col("id").alias("_names_id"), "name_rr")
    joined = station_geo.join(names, F.col("mstn_id") == F.col("_names_id"), "left")
    return joined.select(
        F.col("mstn_id").alias("id"), "name", "name_rr", "name_short", "display_name",
        "alpha_cd", "x_coord", "y_coord",
        (F.upper(F.col("name_rr")) != F.col("name")).alias("names_differ"),
    )


def rail_station_peak_geo(report: DataFrame, directory: DataFrame) -> DataFrame:
    """The station report with station names and coordinates for mapping."""
    return with_station_geo(report, broadcast_if_small(directory), "id", GEO_COLUMNS)


def bus_stop_peak_geo(report: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """The stop report with stop coordinates for mapping."""
    return with_stop_geo(report, stop_geo, "reg_id")


def transfer_share_station_geo(share: DataFrame, directory: DataFrame) -> DataFrame:
    """Bus-to-rail rows of the corrected share with station names and coordinates."""
    b2r = share.where(F.col("tfr_type") == "B2R").drop("tfr_type")
    return with_station_geo(b2r, broadcast_if_small(directory), "tfr_to", GEO_COLUMNS)


def _directory(src: Sources) -> DataFrame:
    return station_directory(src.lookup("station_geo"), src.lookup("station_names"))


def _deliver_csv(spark: SparkSession, df: DataFrame, name: str,
                 output_dir: str | None) -> DataFrame:
    path = output_dir or new_output_folder(spark, name)
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


# Jobs over a folder of source tables -----------------------------------------


def run_station_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _directory(Sources(spark, source_dir))


def run_rail_station_peak_geo(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Deliver the mapped station report as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    report = rail_station_peak_geo(rail_station_peak(src.rail, src.station_dim), _directory(src))
    return _deliver_csv(spark, report, "rail_station_peak_geo", output_dir)


def run_bus_stop_peak_geo(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Deliver the mapped stop report as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    report = bus_stop_peak_geo(bus_stop_peak(src.bus, src.hour_period), src.lookup("stop_geo"))
    return _deliver_csv(spark, report, "bus_stop_peak_geo", output_dir)


def run_transfer_share_station_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    share = station_transfer_share(src.rail, src.station_dim, src.transfers("b2r"))
    return transfer_share_station_geo(share, _directory(src)).select(
        *[k for k in SHARE_KEYS if k != "tfr_type"], "avg_transfers", "avg_boardings",
        "tfr_share", *GEO_COLUMNS,
    )


def run_station_geo_csv_roundtrip(spark: SparkSession, source_dir: str,
                                  output_dir: str | None = None) -> DataFrame:
    """Export station coordinates and addresses as quoted CSV with an upper-case
    header, then read them back with the declared schema, failing on any
    malformed line."""
    path = output_dir or new_output_folder(spark, "station_geo_csv")
    write_csv(Sources(spark, source_dir).table("station_geo"), path, upper_header=True)
    return read_csv(spark, path, STATION_GEO)


def run_station_names_csv_roundtrip(spark: SparkSession, source_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Export the id-to-name list as CSV (header ID, NAME_RR) and read it back."""
    path = output_dir or new_output_folder(spark, "station_names_csv")
    write_csv(Sources(spark, source_dir).table("station_names"), path, upper_header=True)
    return read_csv(spark, path, STATION_NAMES)


# Map layers: one row per stop or station and month, AM and PM side by side ---


def _am_pm(col: str, period_col: str = "period") -> list:
    return [
        F.sum(F.when(F.col(period_col) == "AM Peak", F.col(col))).alias(f"am_peak_{col[4:]}"),
        F.sum(F.when(F.col(period_col) == "PM Peak", F.col(col))).alias(f"pm_peak_{col[4:]}"),
    ]


def stop_peak_map(bus: DataFrame, hour_period: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """Average regular-weekday AM and PM Peak ons and offs per stop and month, with
    the stop's coordinates (null when it has none)."""
    per_stop = stop_period_averages(bus, hour_period).groupBy("date_year_month", "reg_id").agg(
        *_am_pm("avg_boardings"), *_am_pm("avg_alightings"))
    return with_stop_geo(per_stop, stop_geo, "reg_id")


EARTH_RADIUS_M = 6_371_000
WALKING_DISTANCE_M = 400


def stops_near_stations(station_geo: DataFrame, stop_geo: DataFrame,
                        metres: float = WALKING_DISTANCE_M) -> DataFrame:
    """Stations and the stops within walking distance, by great circle.

    Both are sorted into bands of latitude as wide as the distance, and a station
    meets only the stops of its own band and the two beside it.
    """
    degrees = math.degrees(metres / EARTH_RADIUS_M)
    stations = station_geo.select(
        "mstn_id", F.radians("x_coord").alias("_x1"), F.radians("y_coord").alias("_y1"),
        F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                              lambda i: F.floor(F.col("y_coord") / degrees) + i)).alias("_band"))
    stops = stop_geo.select(
        "reg_id", F.radians("x_coord").alias("_x2"), F.radians("y_coord").alias("_y2"),
        F.floor(F.col("y_coord") / degrees).alias("_band"))
    half = F.pow(F.sin((F.col("_y2") - F.col("_y1")) / 2), 2) + F.cos("_y1") * F.cos("_y2") * F.pow(
        F.sin((F.col("_x2") - F.col("_x1")) / 2), 2)
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(half))
    return stations.join(stops, "_band").select("mstn_id", "reg_id", distance.alias("distance_m")).where(
        F.col("distance_m") <= metres)


def run_station_feeder_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bus stops within walking distance of each rail station, with their average
    weekday peak boardings per month."""
    src = Sources(spark, source_dir)
    near = stops_near_stations(src.table("station_geo"), src.table("stop_geo"))
    boardings = stop_period_averages(src.bus, src.hour_period).drop("avg_alightings")
    return boardings.join(broadcast_if_small(near), "reg_id").select(
        "mstn_id", "reg_id", "date_year_month", "period", "distance_m", "avg_boardings")


def station_peak_map(rail: DataFrame, station_dim: DataFrame, directory: DataFrame) -> DataFrame:
    """Average regular-weekday AM and PM Peak boardings and alightings per station
    id and month over every name that maps to the id, rounded half up to two
    places, with the station's names and coordinates."""
    rows = with_station_id(rail_study_rows(rail.where(is_peak("period"))), station_dim).where(
        F.col("id").isNotNull())
    per_period = rows.groupBy("yearmo", "id", "period").agg(
        F.sum(rail_boardings()).alias("_b"), F.sum("exit_cnt").alias("_a"),
        F.count_distinct("dateday").alias("_d"),
    ).select("yearmo", "id", "period",
             rounded_ratio("_b", "_d").alias("avg_boardings"),
             rounded_ratio("_a", "_d").alias("avg_alightings"))
    per_station = per_period.groupBy("yearmo", "id").agg(
        *_am_pm("avg_boardings"), *_am_pm("avg_alightings"))
    return with_station_geo(per_station, broadcast_if_small(directory), "id", GEO_COLUMNS)


def run_stop_peak_map(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Deliver the stop map layer as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    layer = stop_peak_map(src.bus, src.hour_period, src.lookup("stop_geo"))
    return _deliver_csv(spark, layer, "stop_peak_map", output_dir)


def run_station_peak_map(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Deliver the station map layer as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    layer = station_peak_map(src.rail, src.station_dim, _directory(src))
    return _deliver_csv(spark, layer, "station_peak_map", output_dir)


def station_recovery_map(rail: DataFrame, station_dim: DataFrame,
                         directory: DataFrame) -> DataFrame:
    """Per station id and peak class, average regular-weekday boardings in 2019
    and 2021 and their ratio, with the station's names and coordinates."""
    trend = station_boardings_trend(rail, station_dim)
    layer = trend.select(F.col("dest").alias("id"), "peak", "base_avg_boardings",
                         "compare_avg_boardings", "recovery")
    return with_station_geo(layer, broadcast_if_small(directory), "id", GEO_COLUMNS)


def run_station_recovery_map(spark: SparkSession, source_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Deliver the station recovery layer as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    layer = station_recovery_map(src.rail, src.station_dim, _directory(src))
    return _deliver_csv(spark, layer, "station_recovery_map", output_dir)


def stop_recovery_map(bus: DataFrame, hour_period: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """Per stop id and peak class, average regular-weekday ons in 2019 and 2021
    and their ratio, with the stop's coordinates (null when it has none)."""
    return with_stop_geo(stop_boardings_trend(bus, hour_period), stop_geo, "reg_id")


def run_stop_recovery_map(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Deliver the stop recovery layer as CSV with a header; return it read back."""
    src = Sources(spark, source_dir)
    layer = stop_recovery_map(src.bus, src.hour_period, src.lookup("stop_geo"))
    return _deliver_csv(spark, layer, "stop_recovery_map", output_dir)
