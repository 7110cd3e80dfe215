"""Bus stops: what is known of each, how often buses come, and the nearest station."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar, is_peak
from transitlens.functions.expressions import ratio
from transitlens.operators.joins import with_period
from transitlens.plans.bus import in_bus_window
from transitlens.plans.geo import EARTH_RADIUS_M
from transitlens.sources.readers import Sources, broadcast_if_small
from transitlens.sources.writers import new_output_folder, publish

# Cells in which the nearest station is sought: the finest are so many metres wide, and
# each level is four times as wide as the one before, up to the whole globe.
FINEST_CELL_M = 500
CELL_WIDTHS = [FINEST_CELL_M * 4**k for k in range(
    math.ceil(math.log(2 * EARTH_RADIUS_M / FINEST_CELL_M, 4)) + 1)]


def stop_directory(bus: DataFrame, sched: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """One row per stop found in the events, the schedule or the coordinates.

    Its name is the spelling on most of its events (on a tie the smallest), its routes
    those of events and schedule. Events are counted per stop, name and route before
    the three sources are put together.
    """
    events = bus.groupBy(F.col("place_id").alias("reg_id"), F.col("place_name").alias("name"), "route").agg(
        F.count("*").alias("events"), F.min("svc_date").alias("first_day"), F.max("svc_date").alias("last_day"))
    scheduled = sched.select("reg_id", "route").distinct().withColumn("scheduled", F.lit(True))
    parts = events.unionByName(scheduled, True).unionByName(
        stop_geo.select("reg_id", "x_coord", "y_coord"), True)
    names = parts.groupBy("reg_id", "name").agg(
        F.sum("events").alias("events"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.collect_set("route").alias("routes"), F.max("scheduled").alias("scheduled"),
        F.max("x_coord").alias("x_coord"), F.max("y_coord").alias("y_coord"))
    usual = F.when(F.col("name").isNotNull(), F.struct((-F.col("events")).alias("n"), "name"))
    return names.groupBy("reg_id").agg(
        F.min(usual)["name"].alias("name"), F.max("x_coord").alias("x_coord"), F.max("y_coord").alias("y_coord"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("routes")))).alias("routes"),
        F.coalesce(F.max("scheduled"), F.lit(False)).alias("scheduled"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def bus_stop_headways(bus: DataFrame, hour_period: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """How often buses of a route come to a stop in the weekday peaks, and how long riders
    who arrive at random wait, in minutes.

    A gap lies between two events that follow each other within a service day and
    period. Copies of an event share its time and id, so they stand side by side in
    that order and are passed over without a shuffle of their own. Riders are more
    likely to arrive in a long gap: their mean wait is the sum of squared gaps over
    twice the sum of gaps. Without a gap, times are null.
    """
    day = ["place_id", "route", "svc_date", "period"]
    rows = with_period(in_bus_window(bus, cal, corrected=True), hour_period).where(
        is_peak("period") & F.col("route").isNotNull()).select("date_year_month", *day, "event_id", "i_event_time")
    along = Window.partitionBy(*day).orderBy("i_event_time", "event_id")
    passed = rows.withColumns({"_id": F.lag("event_id").over(along), "_time": F.lag("i_event_time").over(along)})
    seconds = (F.col("i_event_time") - F.col("_time")).cast("interval second").cast("decimal(18,6)")
    minutes = (seconds * 1_000_000).cast("long") / 60e6
    gaps = passed.where(~F.col("event_id").eqNullSafe(F.col("_id"))).withColumn("gap", minutes)
    return gaps.groupBy("date_year_month", "period", F.col("place_id").alias("reg_id"), "route").agg(
        F.count("*").alias("visits"), F.avg("gap").alias("avg_headway"), F.max("gap").alias("longest_gap"),
        ratio(F.sum(F.col("gap") * F.col("gap")), 2 * F.sum("gap")).alias("avg_wait"))


def in_space(df: DataFrame, key: str) -> DataFrame:
    """``key`` and the place as metres from the earth's centre, so that no meridian or
    pole needs care."""
    lon, lat = F.radians("x_coord"), F.radians("y_coord")
    return df.select(key, (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
                     (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
                     (EARTH_RADIUS_M * F.sin(lat)).alias("z"))


def _chord() -> Column:
    """The straight line between the places (x, y, z) and (sx, sy, sz)."""
    return F.sqrt(sum(((F.col(c) - F.col(f"s{c}")) ** 2 for c in "xyz"), F.lit(0.0)))


def arc_metres(chord: Column | None = None) -> Column:
    """The great-circle distance for a straight line through the earth."""
    chord = _chord() if chord is None else chord
    return 2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))


def _cell(level: Column, *beside: Column) -> Column:
    """The cell of that level in which a place lies, moved by so many cells each way."""
    width = F.element_at(F.array(*map(F.lit, CELL_WIDTHS)), level + 1)
    places = [F.floor(F.col(c) / width) for c in "xyz"]
    return F.struct(level.alias("level"), *[(p + b).alias(c) for c, p, b in zip(
        "xyz", places, beside or [F.lit(0)] * 3)]).alias("cell")


def stop_nearest_station(stop_geo: DataFrame, station_geo: DataFrame) -> DataFrame:
    """The nearest station of every stop, by great circle and however far.

    Stations are listed in the cells around them at every level. One station from each
    cell of a stop bounds the distance to the nearest; the cells of the level as wide
    as that bound then hold every station that can be nearer. Equally near stations
    go by their id. Without any station no stop has one.
    """
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    near = in_space(station_geo, "mstn_id").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(CELL_WIDTHS) - 1))))
    for c in "xyz":
        near = near.withColumn(f"beside_{c}", F.explode(steps))
    listed = near.select("mstn_id", *[F.col(c).alias(f"s{c}") for c in "xyz"],
                         _cell(F.col("level"), *[F.col(f"beside_{c}") for c in "xyz"]))
    one = listed.groupBy("cell").agg(F.min(F.struct("sx", "sy", "sz")).alias("s")).select("cell", "s.*")

    stops = in_space(stop_geo, "reg_id")
    level = F.explode(F.sequence(F.lit(0), F.lit(len(CELL_WIDTHS) - 1)))
    bounded = stops.withColumn("level", level).withColumn("cell", _cell(F.col("level"))).join(
        broadcast_if_small(one), "cell").groupBy("reg_id", "x", "y", "z").agg(F.min(_chord()).alias("bound"))
    wide = sum([F.when(F.col("bound") > w, 1).otherwise(0) for w in CELL_WIDTHS], F.lit(0))
    nearest = bounded.withColumn("level", F.least(wide, F.lit(len(CELL_WIDTHS) - 1))).withColumn(
        "cell", _cell(F.col("level"))).join(broadcast_if_small(listed), "cell").groupBy("reg_id").agg(
        F.min(F.struct(_chord().alias("chord"), "mstn_id")).alias("s"))
    return nearest.select("reg_id", "s.mstn_id", arc_metres(F.col("s.chord")).alias("distance_m"))


def fill_event_routes(bus: DataFrame, sched: DataFrame) -> DataFrame:
    """Every event, with the route and pattern that the schedule has at its stop and
    sequence where the feed has none, and ``route_source``.

    A code is filled only if the schedule allows exactly one. Candidates must carry the
    other code where the event has it; an event without a sequence may be at any. The
    schedule is summed up once for each set of fields that an event can bring.
    """
    trips = sched.select("reg_id", "stop_sequence", "route", "pattern_id", F.col("route").alias("_route"),
                         F.col("pattern_id").alias("_pattern")).distinct()
    stop, at = ["reg_id"], ["reg_id", "stop_sequence"]
    found = trips.groupingSets(
        [keys + given for keys in (stop, at) for given in ([], ["route"], ["pattern_id"])],
        "reg_id", "stop_sequence", "route", "pattern_id",
    ).agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"only{c}") for c in ("_route", "_pattern")]).select(
        F.col("reg_id").alias("_stop"), F.col("stop_sequence").alias("_sequence"), F.col("route").alias("_given_route"),
        F.col("pattern_id").alias("_given_pattern"), "only_route", "only_pattern")
    joined = bus.join(
        broadcast_if_small(found),
        (F.col("place_id") == F.col("_stop")) & F.col("i_stop_sequence").eqNullSafe(F.col("_sequence"))
        & F.col("route").eqNullSafe(F.col("_given_route")) & F.col("route_id").eqNullSafe(F.col("_given_pattern")), "left")
    source = F.when(F.col("route").isNotNull(), "given").when(F.col("only_route").isNotNull(), "schedule").otherwise("none")
    filled = {"route": F.coalesce("route", "only_route"), "route_id": F.coalesce("route_id", "only_pattern")}
    return joined.select(*[filled[c].alias(c) if c in filled else c for c in bus.columns], source.alias("route_source"))


# Jobs over a folder of source tables -----------------------------------------


def run_stop_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return stop_directory(src.bus, src.table("sched_stops"), src.table("stop_geo"))


def run_bus_stop_headways(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return bus_stop_headways(src.bus, src.hour_period)


def run_stop_nearest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return stop_nearest_station(src.table("stop_geo"), src.table("station_geo"))


def run_fill_event_routes(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The filled events, written as a table by month and returned as written."""
    src = Sources(spark, source_dir)
    filled = fill_event_routes(src.bus, src.table("sched_stops"))
    return publish(filled, output_dir or new_output_folder(spark, "fill_event_routes"),
                   ["date_year_month"], ["svc_date"])
