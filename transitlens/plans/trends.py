"""Ridership recovery: each station's and route's boardings in two study years.

The study compares October 2019 with September and October 2021. This report
gives, per mode, destination (station id or route code) and peak class, the
average regular-weekday boardings of each year and their ratio, from the same
daily parts as the corrected transfer share, so both reports count the same
days and boardings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar, regular_weekday
from transitlens.functions.expressions import peak_class, ratio, rounded_ratio
from transitlens.operators.joins import with_period
from transitlens.plans.bus import in_bus_window
from transitlens.plans.rail import rail_boardings
from transitlens.plans.share import (
    TREND_PLACES,
    corrected_bus_days,
    corrected_rail_days,
    in_year,
    study_year_totals,
)
from transitlens.sources.readers import Sources


def _yearly(days: DataFrame, mode: str, years: list[int]) -> DataFrame:
    return study_year_totals(days, ["dest", "peak"], years).withColumn("mode", F.lit(mode))


def _compare_years(yearly: DataFrame, base_year: int, compare_year: int) -> DataFrame:
    wide = yearly.groupBy("mode", "dest", "peak").agg(
        in_year("total", base_year).alias("_b_sum"), in_year("days", base_year).alias("_b_days"),
        in_year("total", compare_year).alias("_c_sum"),
        in_year("days", compare_year).alias("_c_days"),
    )
    return wide.select(
        "mode", "dest", "peak",
        ratio("_b_sum", "_b_days").alias("base_avg_boardings"),
        ratio("_c_sum", "_c_days").alias("compare_avg_boardings"),
        rounded_ratio(F.col("_c_sum") * F.col("_b_days"), F.col("_c_days") * F.col("_b_sum"),
                      TREND_PLACES).alias("recovery"),
    )


def boardings_trend_from_days(rail_days: DataFrame, bus_days: DataFrame,
                              base_year: int = 2019, compare_year: int = 2021) -> DataFrame:
    """Average daily boardings per destination and peak class in two years.

    A year's average is its total over its days with a row, the study months
    of a year pooled. ``recovery`` is the compare-year average over the
    base-year average, rounded half up to four places with one exact integer
    division; it is null unless both years have boardings. One row per mode,
    destination and peak class with boardings in either year.
    """
    years = [base_year, compare_year]
    yearly = _yearly(rail_days, "rail", years).unionByName(_yearly(bus_days, "bus", years))
    return _compare_years(yearly, base_year, compare_year)


def station_boardings_trend(rail: DataFrame, station_dim: DataFrame,
                            cal: StudyCalendar = DEFAULT_CALENDAR, base_year: int = 2019,
                            compare_year: int = 2021) -> DataFrame:
    """The rail rows of ``boardings_trend``, read from the station counts alone."""
    days = corrected_rail_days(rail, station_dim, cal)
    return _compare_years(_yearly(days, "rail", [base_year, compare_year]),
                          base_year, compare_year)


def boardings_trend(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                    hour_period: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR,
                    base_year: int = 2019, compare_year: int = 2021) -> DataFrame:
    return boardings_trend_from_days(
        corrected_rail_days(rail, station_dim, cal),
        corrected_bus_days(bus, hour_period, cal),
        base_year, compare_year,
    )


def stop_boardings_trend(bus: DataFrame, hour_period: DataFrame,
                         cal: StudyCalendar = DEFAULT_CALENDAR, base_year: int = 2019,
                         compare_year: int = 2021) -> DataFrame:
    """Per bus stop and peak class, average regular-weekday ons in two years and
    their ratio, as ``boardings_trend`` does for routes.

    Ons are first totalled per stop, month, peak class and service day (a
    map-side combined aggregate, so a busy stop is split by day before any
    shuffle of its rows), then pooled by year.
    """
    rows = with_period(in_bus_window(bus, cal, corrected=True), hour_period)
    days = rows.groupBy(
        F.col("place_id").alias("dest"), F.col("date_year_month").alias("yearmo"),
        peak_class("period").alias("peak"), F.col("svc_date").alias("dateday"),
    ).agg(F.sum("ons").alias("day_sum"))
    trend = _compare_years(_yearly(days, "bus", [base_year, compare_year]),
                           base_year, compare_year)
    return trend.select(F.col("dest").alias("reg_id"), "peak", "base_avg_boardings",
                        "compare_avg_boardings", "recovery")


def weekday_ridership_index(rail: DataFrame, bus: DataFrame) -> DataFrame:
    """Each regular weekday's boardings against the median day of its month, rail and
    bus apart, to find days that a study should leave out. Covers every date of
    the feeds; days are totalled before the median."""
    sides = [
        rail.where(regular_weekday("servicetype", "holiday")).select(
            F.lit("rail").alias("mode"), F.col("dateday").alias("service_day"), rail_boardings().alias("n")),
        bus.where(regular_weekday("date_service_type", "date_holiday")).select(
            F.lit("bus").alias("mode"), F.col("svc_date").alias("service_day"), F.col("ons").alias("n")),
    ]
    days = sides[0].unionByName(sides[1]).where(F.col("service_day").isNotNull()).groupBy(
        "mode", "service_day").agg(F.sum("n").alias("boardings")).withColumn(
        "month", F.trunc("service_day", "month"))
    medians = days.groupBy("mode", "month").agg(F.median("boardings").alias("month_median"))
    return days.join(medians, ["mode", "month"]).select(
        "mode", "service_day", "boardings", "month_median", ratio("boardings", "month_median").alias("ratio"))


def run_weekday_ridership_index(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return weekday_ridership_index(src.rail, src.bus)


def run_boardings_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's and route's weekday boardings in 2019 and 2021, and their ratio."""
    src = Sources(spark, source_dir)
    return boardings_trend(src.rail, src.station_dim, src.bus, src.hour_period)
