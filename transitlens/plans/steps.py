"""The building blocks of the reports, each run on its own over whole tables.

Scans with declared schemas, single filters, lookup joins, key conversions and
string pieces, kept as separate jobs so one step can be inspected or checked
in isolation. Each reads the given tables and returns every row the step
produces; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    in_months,
    is_peak,
    not_on,
    outside,
    regular_weekday,
)
from transitlens.functions.expressions import (
    as_key,
    hh24,
    peak_class,
    position_of,
    slice_text,
    text_length,
)
from transitlens.operators.joins import with_period, with_station_id
from transitlens.plans.bus import in_bus_window
from transitlens.plans.rail import rail_boardings
from transitlens.plans.transfers import DESTINATION, operator_pair, transfer_tables
from transitlens.sources.readers import Sources
from transitlens.sources.schemas import TRANSFER_COMMON_COLUMNS


def all_transfers(tables: dict[str, DataFrame]) -> DataFrame:
    """The three transfer tables as one, each row labelled with its kind and its
    destination code, name and route number (null for bus to rail)."""
    parts = []
    for kind in ("b2r", "r2b", "b2b"):
        code, name = DESTINATION[kind]
        number = F.col("to_bus_route_number") if kind != "b2r" else F.lit(None).cast("int")
        parts.append(tables[kind].select(
            F.lit(kind).alias("kind"), *TRANSFER_COMMON_COLUMNS,
            F.col(code).alias("dest_code"), F.col(name).alias("dest_name"),
            number.alias("dest_number"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stop_events(bus: DataFrame) -> DataFrame:
    """Stop events projected for the stop reports: clock hour as two-digit text,
    stop id under its report name."""
    return bus.select(
        "svc_date", "date_year_month", "date_holiday", "date_service_type",
        hh24("i_event_time").alias("hh24"), F.col("place_id").alias("reg_id"), "route_id",
        "route", "i_stop_sequence", "place_name", "ons", "offs",
    )


def destination_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, present and distinct destination codes of each transfer table."""
    return all_transfers(tables).groupBy("kind").agg(
        F.count_if(F.col("dest_code").isNull()).alias("null_keys"),
        F.count("dest_code").alias("non_null_keys"),
        F.count_distinct("dest_code").alias("distinct_keys"),
    )


def period_classes(rail: DataFrame, tables: dict[str, DataFrame],
                   hour_period: DataFrame) -> DataFrame:
    """Every period label found in the counts, transfers and hour lookup, with
    the Peak or Off Peak class it maps to. Labels are deduplicated per source
    before they are combined."""
    labels = [rail.select(F.col("period").alias("period")).distinct(),
              hour_period.select(F.col("period_desc").alias("period")).distinct()]
    labels += [t.select(F.col("period_desc").alias("period")).distinct() for t in tables.values()]
    combined = labels[0]
    for df in labels[1:]:
        combined = combined.unionByName(df)
    return combined.distinct().withColumn("peak", peak_class("period"))


def route_number_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct bus route number of the bus-bound tables with its text key."""
    numbers = tables["r2b"].select("to_bus_route_number").unionByName(
        tables["b2b"].select("to_bus_route_number")).distinct()
    return numbers.withColumn("route_key", as_key("to_bus_route_number"))


def description_pieces(tables: dict[str, DataFrame]) -> DataFrame:
    """Positions and pieces of each distinct route description: where the first
    '-', ':' and space fall (0 when absent), its length, and the text before the
    first '-' (null when that piece would be empty or there is no '-')."""
    desc = tables["r2b"].select("to_bus_route_desc").unionByName(
        tables["b2b"].select("to_bus_route_desc")).distinct()
    d = F.col("to_bus_route_desc")
    return desc.select(
        d,
        position_of(d, "-").alias("dash_at"),
        position_of(d, ":").alias("colon_at"),
        position_of(d, " ").alias("space_at"),
        text_length(d).alias("length"),
        slice_text(d, 1, position_of(d, "-") - 1).alias("before_dash"),
    )


# Jobs over a folder of source tables -----------------------------------------


def run_scan_rail_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).rail


def run_scan_bus_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).bus


def run_scan_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_transfers(transfer_tables(Sources(spark, source_dir)))


def run_scan_station_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).table("station_dim")


def run_scan_hour_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hour lookup with its period under the name the reports use."""
    return Sources(spark, source_dir).table("hour_period").select(
        "period_hour", F.col("period_desc").alias("period"))


def run_project_stop_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stop_events(Sources(spark, source_dir).bus)


def run_filter_regular_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail count rows of regular weekdays (day type 'Weekday', holiday 'No')."""
    return Sources(spark, source_dir).rail.where(regular_weekday("servicetype", "holiday"))


def run_filter_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail count rows of the study months."""
    return Sources(spark, source_dir).rail.where(in_months("yearmo"))


def run_filter_peak_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail count rows of the AM and PM Peak periods."""
    return Sources(spark, source_dir).rail.where(is_peak("period"))


def run_exclude_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail count rows not on an excluded single day; null days drop too."""
    return Sources(spark, source_dir).rail.where(
        not_on("dateday", DEFAULT_CALENDAR.excluded_dates))


def run_exclude_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail count rows outside the excluded ranges; null days drop too."""
    return Sources(spark, source_dir).rail.where(
        outside("dateday", DEFAULT_CALENDAR.excluded_ranges))


def run_include_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bus events of the study window as the bus reports are written."""
    return in_bus_window(Sources(spark, source_dir).bus)


def run_filter_operator_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer rows carrying the operator pair their kind expects."""
    tables = transfer_tables(Sources(spark, source_dir))
    kept = {k: t.where(operator_pair(k)) for k, t in tables.items()}
    return all_transfers(kept)


def run_join_station_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rail count row with the station id its exact name maps to."""
    src = Sources(spark, source_dir)
    return with_station_id(src.rail, src.station_dim)


def run_join_hour_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stop event with the service period of its clock hour."""
    src = Sources(spark, source_dir)
    return with_period(src.bus, src.hour_period)


def run_agg_rail_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boardings (entries plus transfers, added row by row) per month and station."""
    return Sources(spark, source_dir).rail.groupBy("yearmo", "station").agg(
        F.sum(rail_boardings()).alias("boardings"))


def run_destination_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return destination_key_counts(transfer_tables(Sources(spark, source_dir)))


def run_period_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return period_classes(src.rail, transfer_tables(src), src.table("hour_period"))


def run_route_number_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_number_text(transfer_tables(Sources(spark, source_dir)))


def run_description_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    return description_pieces(transfer_tables(Sources(spark, source_dir)))
