"""Rail station reports: boardings and alightings per station and period.

Rail counts arrive pre-aggregated by day, period and station, often as several
partial rows for the same key. Boardings are entries plus entries by transfer,
added row by row, so a row missing either count adds nothing while its day
still counts towards the average's divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    StudyCalendar,
    as_date,
    is_peak,
    study_weekdays,
)
from transitlens.functions.expressions import peak_class, ratio, rounded_ratio
from transitlens.operators.joins import with_station_id
from transitlens.operators.ordering import ordered, slice_by
from transitlens.sources.readers import Sources
from transitlens.sources.writers import new_output_folder, publish

STATION_REPORT_KEYS = ["yearmo", "servicetype", "period", "station", "id"]


def rail_boardings():
    """Entries plus transfers of one row; null when either is null."""
    return F.col("entry_cnt") + F.col("transfer_cnt")


def rail_study_rows(rail: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Regular weekdays of the study months, bad days cut, every period kept."""
    return rail.where(study_weekdays("yearmo", "dateday", "servicetype", "holiday", cal))


def rail_station_all_periods(
    rail: DataFrame, station_dim: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Average weekday boardings and alightings per station, month and period,
    rounded half up to two places."""
    rows = with_station_id(rail_study_rows(rail, cal), station_dim)
    agg = rows.groupBy(*STATION_REPORT_KEYS).agg(
        F.sum(rail_boardings()).alias("_boardings"),
        F.sum("exit_cnt").alias("_alightings"),
        F.count_distinct("dateday").alias("_days"),
    )
    return agg.select(
        *STATION_REPORT_KEYS,
        rounded_ratio("_boardings", "_days").alias("avg_boardings"),
        rounded_ratio("_alightings", "_days").alias("avg_alightings"),
    )


def rail_station_peak(
    rail: DataFrame, station_dim: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """The station report for the AM and PM Peak periods only.

    The period test is applied to the rows, before the join and the aggregate.
    """
    return rail_station_all_periods(rail.where(is_peak("period")), station_dim, cal)


def rail_peak_offpeak_parts(
    rail: DataFrame, station_dim: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Per-day average boardings per station id, month and Peak/Off Peak class,
    with the exact total (``_sum``) and day count (``_days``) kept alongside.

    Grouped by the station name and day type too, as the transfer-share report
    is written: one id mapped from two names gives two rows, and each unmatched
    name gives its own row with a null id.
    """
    rows = with_station_id(rail_study_rows(rail, cal), station_dim).withColumn(
        "peak", peak_class("period")
    )
    agg = rows.groupBy("yearmo", "servicetype", "peak", "station", "id").agg(
        F.sum(rail_boardings()).alias("_sum"), F.count_distinct("dateday").alias("_days")
    )
    return agg.select(
        "yearmo",
        "peak",
        F.col("id").alias("station_route"),
        ratio("_sum", "_days").alias("avg_boardings"),
        "_sum",
        "_days",
    )


def rail_peak_offpeak(
    rail: DataFrame, station_dim: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    return rail_peak_offpeak_parts(rail, station_dim, cal).drop("_sum", "_days")


def rail_daily_station_totals(rail: DataFrame) -> DataFrame:
    """Daily entries, transfers, exits and boardings per station and period.

    Adds up the feed's partial rows; every total is additive over rows.
    """
    return rail.groupBy("dateday", "station", "period").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("entry_cnt").alias("entries"),
        F.sum("transfer_cnt").alias("transfers"),
        F.sum("exit_cnt").alias("exits"),
        F.sum(rail_boardings()).alias("boardings"),
    )


def rail_incomplete_counts(rail: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per month and station, study rows that miss an entry or transfer count."""
    entry, transfer = F.col("entry_cnt"), F.col("transfer_cnt")
    agg = rail_study_rows(rail, cal).groupBy("yearmo", "station").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(entry.isNull() | transfer.isNull()).alias("incomplete"),
        F.sum(F.when(transfer.isNull() & entry.isNotNull(), entry)).alias("entries_lost"),
        F.sum(F.when(entry.isNull() & transfer.isNotNull(), transfer)).alias("transfers_lost"),
    )
    return agg.where(F.col("incomplete") > 0)


def unmatched_rail_stations(rail: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Station names in the counts that equal no lookup name, with their volume.

    The volume is aggregated per name first, so the anti join sees one row
    per name instead of every count row.
    """
    per_name = rail.groupBy("station").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("dateday").alias("days"),
        F.sum("entry_cnt").alias("entries"),
    )
    names = station_dim.select(F.col("name_od"))
    return per_name.join(names, F.col("station") == F.col("name_od"), "left_anti")


# Jobs over a folder of source tables -----------------------------------------


def run_rail_study_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rail_study_rows(Sources(spark, source_dir).rail)


def run_rail_station_peak(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """The station report, written as a table and returned as written."""
    src = Sources(spark, source_dir)
    report = rail_station_peak(src.rail, src.station_dim)
    return publish(report, output_dir or new_output_folder(spark, "rail_station_peak"))


def run_rail_station_all_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return rail_station_all_periods(src.rail, src.station_dim)


def run_rail_peak_offpeak(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return rail_peak_offpeak(src.rail, src.station_dim)


def run_rail_daily_station_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rail_daily_station_totals(Sources(spark, source_dir).rail)


def run_rail_incomplete_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rail_incomplete_counts(Sources(spark, source_dir).rail)


def run_unmatched_rail_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return unmatched_rail_stations(src.rail, src.station_dim)


def run_sort_rail_station_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station report ordered by its keys, nulls last in every key."""
    src = Sources(spark, source_dir)
    return ordered(rail_station_peak(src.rail, src.station_dim), STATION_REPORT_KEYS)


def run_slice_rail_month(spark: SparkSession, source_dir: str, month: int = 201910) -> DataFrame:
    """Every count row of one month, for inspection."""
    return slice_by(Sources(spark, source_dir).rail, "yearmo", month)


def run_parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct count date written as ISO text and parsed back to a date,
    the form study calendars are given in."""
    text = F.date_format("dateday", "yyyy-MM-dd")
    return Sources(spark, source_dir).rail.select(
        text.alias("text"), as_date(text).alias("parsed")
    ).distinct()
