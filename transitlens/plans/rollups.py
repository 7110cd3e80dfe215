"""Bus boardings with every subtotal, and stops counted over any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar
from transitlens.operators.joins import with_period
from transitlens.plans.bus import in_bus_window
from transitlens.sources.readers import Sources
from transitlens.sources.writers import new_output_folder, publish

CUBE = ["date_year_month", "period", "route", "place_id"]
# The binary logarithm of a sketch's size. The standard error of a count is about 0.8
# over the root of that size, 1.3%; three times that bounds nearly all counts.
SKETCH_BITS = 12
COUNT_ERROR = 3 * 0.8 / 2 ** (SKETCH_BITS / 2)


def boardings_cube(bus: DataFrame, hour_period: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Regular-weekday boardings by month, period, route and stop, and for every subset
    of these the totals over the others.

    ``grouped_by`` names the columns that a row is about; the others are null in it. A
    null in a named column is the total of events that lack it. Events are added up
    once to the finest level, and all subtotals come from those sums.
    """
    finest = with_period(in_bus_window(bus, cal, corrected=True), hour_period).groupBy(*CUBE).agg(
        F.sum("ons").alias("ons"), F.count("*").alias("events"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return finest.cube(*CUBE).agg(
        named.alias("grouped_by"), F.sum("ons").alias("boardings"), F.sum("events").alias("events")).select(
        "grouped_by", *CUBE, "boardings", "events")


def daily_stop_sketches(bus: DataFrame) -> DataFrame:
    """One sketch of the stops served per route and service day, small enough to keep for
    every day; those of new days are added as the days are loaded."""
    return bus.where("route is not null").groupBy("route", "svc_date").agg(
        F.hll_sketch_agg("place_id", F.lit(SKETCH_BITS)).alias("stops"))


def stops_served(sketches: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many distinct stops each route served from the first to the last day of
    each span, both included, merged from daily sketches without reading an event."""
    listed = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in spans])
    return sketches.withColumn("span", F.explode(listed)).where("svc_date between span.first_day and span.last_day").groupBy(
        "route", "span.first_day", "span.last_day").agg(
        F.count("*").alias("service_days"), F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("approx_stops"))


def run_boardings_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return boardings_cube(src.bus, src.hour_period)


def run_stops_served(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stops per route in each of the study's date ranges, from sketches stored by day."""
    sketches = publish(daily_stop_sketches(Sources(spark, source_dir).bus),
                       output_dir or new_output_folder(spark, "stop_sketches"))
    return stops_served(sketches, list(DEFAULT_CALENDAR.bus_ranges))
