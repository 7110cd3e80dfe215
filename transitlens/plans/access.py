"""The job-access study: its origin nodes, chosen among the busiest stations and stops,
and how much of the network each node reaches in half an hour."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar, is_peak
from transitlens.functions.expressions import ratio
from transitlens.operators.joins import with_period, with_station_id
from transitlens.plans.bus import in_bus_window
from transitlens.plans.geo import WALKING_DISTANCE_M
from transitlens.plans.rail import rail_boardings, rail_study_rows
from transitlens.plans.stops import arc_metres, in_space
from transitlens.sources.readers import Sources, broadcast_if_small

ACCESS_MINUTES = 30
ACCESS_PERIOD = "AM Peak"
# Metres a minute on foot, by bus and by train, and the minutes that boarding takes.
WALK_SPEED, BUS_SPEED, RAIL_SPEED = 80, 250, 600
BOARDING_MINUTES = 5


def near_pairs(places: DataFrame, metres: float) -> DataFrame:
    """``node``, ``near`` and ``metres`` for every two ``places`` (node, x, y, z) that lie
    so near by great circle, in both directions and each place with itself.

    Places are sorted into cubes as wide as the distance and meet those of the cubes
    around them."""
    def cell(beside: tuple[int, ...]) -> Column:
        return F.struct(*[F.floor(F.col(c) / metres) + b for c, b in zip("xyz", beside)])

    around = F.array(*map(cell, itertools.product((-1, 0, 1), repeat=3)))
    others = places.select(F.col("node").alias("near"), *[F.col(c).alias(f"s{c}") for c in "xyz"],
                           F.explode(around).alias("cell"))
    return places.withColumn("cell", cell((0, 0, 0))).join(others, "cell").select(
        "node", "near", arc_metres().alias("metres")).where(F.col("metres") <= metres)


def peak_nodes(rail: DataFrame, station_dim: DataFrame, station_geo: DataFrame, bus: DataFrame, hour_period: DataFrame,
               stop_geo: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Stations and stops with coordinates and boardings in the weekday peaks: ``mode``,
    ``node``, their place, and ``boardings`` an average day, all study months together."""
    stations = with_station_id(rail_study_rows(rail.where(is_peak("period")), cal), station_dim).groupBy(
        F.col("id").alias("node")).agg(ratio(F.sum(rail_boardings()), F.count_distinct("dateday")).alias("boardings"))
    stops = with_period(in_bus_window(bus, cal, corrected=True), hour_period).where(is_peak("period")).groupBy(
        F.col("place_id").alias("node")).agg(ratio(F.sum("ons"), F.count_distinct("svc_date")).alias("boardings"))
    rail_nodes = in_space(station_geo, "mstn_id").withColumnRenamed("mstn_id", "node").join(stations, "node")
    bus_nodes = in_space(stop_geo, "reg_id").withColumnRenamed("reg_id", "node").join(stops, "node").withColumn(
        "node", F.col("node").cast("string"))
    return rail_nodes.withColumn("mode", F.lit("rail")).unionByName(
        bus_nodes.withColumn("mode", F.lit("bus"))).where("boardings > 0")


def access_origin_nodes(nodes: DataFrame, metres: float = WALKING_DISTANCE_M) -> DataFrame:
    """Every node with its origin: itself, unless a busier origin lies within ``metres``.

    Nodes count by boardings, ties by mode and name. Each round makes origins of all
    nodes that no undecided busier node is near, and settles the nodes near them, which
    gives the same choice as going down the whole ranking one by one.
    """
    rank = F.struct((-F.col("boardings")).alias("less"), "mode", "node")
    ranked = nodes.select(rank.alias("rank"), "x", "y", "z").checkpoint()

    near = near_pairs(ranked.withColumnRenamed("rank", "node"), metres).where("near < node").select(
        F.col("node").alias("rank"), F.col("near").alias("busier")).checkpoint()

    origins = ranked.select("rank").join(near, "rank", "left_anti").checkpoint()
    new, open_pairs = origins, near
    while not open_pairs.isEmpty():
        settled = open_pairs.join(new.select(F.col("rank").alias("busier")), "busier", "left_semi").select(
            "rank").distinct().checkpoint()
        waiting = open_pairs.join(settled, "rank", "left_anti")
        left = waiting.join(settled.select(F.col("rank").alias("busier")), "busier", "left_anti").checkpoint()
        new = waiting.select("rank").distinct().join(left, "rank", "left_anti").checkpoint()
        origins, open_pairs = origins.unionByName(new), left
    served = near.join(origins.select(F.col("rank").alias("busier")), "busier").groupBy("rank").agg(
        F.min("busier").alias("origin"))
    return ranked.join(served, "rank", "left").withColumn("origin", F.coalesce("origin", "rank")).select(
        "rank.mode", "rank.node", (-F.col("rank.less")).alias("boardings"),
        F.col("origin.mode").alias("origin_mode"), F.col("origin.node").alias("origin_node"))


def run_access_origin_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return access_origin_nodes(peak_nodes(src.rail, src.station_dim, src.table("station_geo"), src.bus,
                                          src.hour_period, src.table("stop_geo")))


def network_nodes(station_geo: DataFrame, stop_geo: DataFrame) -> DataFrame:
    """Every station and stop with its place and a number of its own, ``id``."""
    stations = in_space(station_geo, "mstn_id").withColumnRenamed("mstn_id", "node").withColumn("mode", F.lit("rail"))
    stops = in_space(stop_geo.withColumn("reg_id", F.col("reg_id").cast("string")), "reg_id").withColumnRenamed(
        "reg_id", "node").withColumn("mode", F.lit("bus"))
    return stations.unionByName(stops).dropDuplicates(["mode", "node"]).withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()


def network_moves(nodes: DataFrame, sched: DataFrame, station_lines: DataFrame,
                  limit: float = ACCESS_MINUTES) -> DataFrame:
    """``id``, ``to`` and ``minutes`` of the quickest single move between two nodes: on
    foot, by a bus that serves both in this order, or by a train of a line they share.
    Moves that take longer than ``limit`` are left out."""
    places = nodes.select(F.col("id").alias("node"), "x", "y", "z")
    walks = near_pairs(places, WALKING_DISTANCE_M).select(
        F.col("node").alias("id"), F.col("near").alias("to"), (F.col("metres") / WALK_SPEED).alias("minutes"))

    def rides(served: DataFrame, mode: str, way: str, speed: float) -> DataFrame:
        """Rides along each ``way``, which serves a node from its ``first`` to its ``last`` call."""
        calls = served.join(nodes.where(F.col("mode") == mode), "node").select(way, "id", "first", "last", "x", "y", "z")
        ahead = calls.select(way, F.col("id").alias("to"), F.col("last").alias("call"),
                             *[F.col(c).alias(f"s{c}") for c in "xyz"])
        return calls.join(ahead, way).where("first < call and id != to").select(
            "id", "to", (BOARDING_MINUTES + arc_metres() / speed).alias("minutes"))

    buses = sched.groupBy("pattern_id", F.col("reg_id").cast("string").alias("node")).agg(
        F.min("stop_sequence").alias("first"), F.max("stop_sequence").alias("last"))
    trains = station_lines.select("line", F.col("mstn_id").alias("node")).distinct().withColumns(
        {"first": F.lit(0), "last": F.lit(1)})  # trains run both ways
    moves = walks.unionByName(rides(buses, "bus", "pattern_id", BUS_SPEED)).unionByName(
        rides(trains, "rail", "line", RAIL_SPEED))
    return moves.where((F.col("minutes") <= limit) & (F.col("id") != F.col("to"))).groupBy("id", "to").agg(
        F.min("minutes").alias("minutes")).checkpoint()


def reached_nodes(nodes: DataFrame, moves: DataFrame, limit: float = ACCESS_MINUTES) -> DataFrame:
    """``origin``, ``id`` and ``minutes`` for every node within ``limit`` of an origin.

    Each round makes one more move, but only from where the round before found a
    quicker way. Every pair of nodes keeps its quickest time and the round that found
    it, so a slower path ends where it meets a quicker one.
    """
    known = nodes.select(F.col("id").alias("origin"), "id", F.lit(0.0).alias("minutes"), F.lit(0).alias("round"))
    steps = broadcast_if_small(moves.select("id", "to", F.col("minutes").alias("more")))
    latest, number = known, 0
    while not latest.isEmpty():
        number += 1
        further = latest.join(steps, "id").select(
            "origin", F.col("to").alias("id"), (F.col("minutes") + F.col("more")).alias("minutes"),
            F.lit(number).alias("round")).where(F.col("minutes") <= limit)
        known = known.unionByName(further).groupBy("origin", "id").agg(
            F.min(F.struct("minutes", "round")).alias("best")).select("origin", "id", "best.*").checkpoint()
        latest = known.where(F.col("round") == number)
    return known.drop("round")


def morning_arrivals(rail: DataFrame, station_dim: DataFrame, bus: DataFrame, hour_period: DataFrame,
                     cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average alightings a day in the AM Peak by month, for stations and stops."""
    stations = with_station_id(rail_study_rows(rail.where(F.col("period") == ACCESS_PERIOD), cal), station_dim).groupBy(
        F.lit("rail").alias("mode"), F.col("id").alias("node"), "yearmo").agg(
        ratio(F.sum("exit_cnt"), F.count_distinct("dateday")).alias("arrivals"))
    stops = with_period(in_bus_window(bus, cal, corrected=True), hour_period).where(
        F.col("period") == ACCESS_PERIOD).groupBy(
        F.lit("bus").alias("mode"), F.col("place_id").cast("string").alias("node"),
        F.col("date_year_month").alias("yearmo")).agg(
        ratio(F.sum("offs"), F.count_distinct("svc_date")).alias("arrivals"))
    return stations.unionByName(stops)


def access_within_minutes(nodes: DataFrame, moves: DataFrame, arrivals: DataFrame, limit: float = ACCESS_MINUTES,
                          cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per node and study month: how many ``stations`` and ``stops`` it reaches
    within ``limit`` minutes, itself included, and the ``arrivals`` of an average morning
    at all of them. Nodes without counts in a month add none."""
    monthly = nodes.select("id", "mode", "node", F.explode(F.array(*map(F.lit, cal.months))).alias("yearmo")).join(
        arrivals, ["mode", "node", "yearmo"], "left").groupBy("id", "mode").agg(
        *[F.sum(F.when(F.col("yearmo") == m, F.col("arrivals"))).alias(f"in_{m}") for m in cal.months])
    totals = reached_nodes(nodes, moves, limit).join(monthly, "id").groupBy(F.col("origin").alias("id")).agg(
        F.count_if(F.col("mode") == "rail").alias("stations"), F.count_if(F.col("mode") == "bus").alias("stops"),
        *[F.coalesce(F.sum(f"in_{m}"), F.lit(0.0)).alias(f"in_{m}") for m in cal.months])
    by_month = F.explode(F.array(*[F.struct(F.lit(m).alias("yearmo"), F.col(f"in_{m}").alias("arrivals"))
                                   for m in cal.months])).alias("month")
    return nodes.select("id", "mode", "node").join(totals, "id").select(
        "mode", "node", "stations", "stops", by_month).select(
        "mode", "node", "month.yearmo", "stations", "stops", "month.arrivals")


def run_access_within_30_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    nodes = network_nodes(src.table("station_geo"), src.table("stop_geo"))
    moves = network_moves(nodes, src.table("sched_stops"), src.table("station_lines"))
    return access_within_minutes(nodes, moves, morning_arrivals(src.rail, src.station_dim, src.bus, src.hour_period))
