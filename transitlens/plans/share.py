"""Transfer share: transfers as a fraction of boardings at their destination.

Two forms are built. ``transfer_share`` reproduces the report as it is
written: combined boardings hold one bus row per distinct *daily* route total,
so a bus-bound transfer row repeats once per such total, and destinations are
matched without regard to mode. ``transfer_share_corrected`` gives one row
per transfer type, destination, month and peak class, recovering missing
route codes and matching stations to rail and routes to bus only.

Shares are computed with one exact division of the underlying integer totals
and day counts, ``(transfers * boarding_days) / (transfer_days * boardings)``,
then rounded half up, so no rounding of intermediate averages creeps in.
Both sides are aggregated before the join; only aggregates are shuffled for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar
from transitlens.functions.expressions import (
    peak_class,
    ratio,
    recover_route_code,
    rounded_ratio,
)
from transitlens.operators.joins import with_period, with_station_id
from transitlens.operators.ordering import ordered
from transitlens.operators.setops import distinct_union
from transitlens.plans.bus import bus_route_peak_offpeak_parts, in_bus_window
from transitlens.plans.rail import rail_boardings, rail_peak_offpeak_parts, rail_study_rows
from transitlens.plans.transfers import (
    AVERAGE_COLUMNS,
    combined_transfers_parts,
    study_transfers,
    transfer_tables,
)
from transitlens.sources.readers import Sources, read_csv
from transitlens.sources.writers import new_output_folder, publish, write_csv
from transitlens.sources import schemas

BOARDING_COLUMNS = ["yearmo", "peak", "station_route", "avg_boardings"]
SHARE_KEYS = ["tfr_type", "tfr_to", "yearmo", "peak"]
DESTINATION_KEYS = ["mode", "tfr_to", "yearmo", "peak"]

SHARE_SCHEMA = schemas.ddl_schema(
    "tfr_type string, tfr_to string, yearmo int, peak string, avg_transfers double,"
    " avg_boardings double, tfr_share double"
)


def combined_boardings_parts(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                             hour_period: DataFrame,
                             cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rail and bus boardings in one set, rows equal in the visible columns merged."""
    return distinct_union(
        [rail_peak_offpeak_parts(rail, station_dim, cal),
         bus_route_peak_offpeak_parts(bus, hour_period, cal)],
        BOARDING_COLUMNS,
    )


def combined_boardings(rail, station_dim, bus, hour_period, cal=DEFAULT_CALENDAR) -> DataFrame:
    return combined_boardings_parts(rail, station_dim, bus, hour_period, cal).drop("_sum", "_days")


def _share(t_sum, t_days, b_sum, b_days):
    return rounded_ratio(t_sum * b_days, t_days * b_sum)


def transfer_share(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                   hour_period: DataFrame, tables: dict[str, DataFrame],
                   cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Each combined transfer row left-joined to every combined boardings row of
    its month, peak class and destination; the share is null over zero or null
    boardings and the row stays."""
    t = combined_transfers_parts(tables, cal)
    b = combined_boardings_parts(rail, station_dim, bus, hour_period, cal).select(
        F.col("yearmo").alias("_b_yearmo"),
        F.col("peak").alias("_b_peak"),
        F.col("station_route").alias("_b_dest"),
        "avg_boardings",
        F.col("_sum").alias("_b_sum"),
        F.col("_days").alias("_b_days"),
    )
    cond = (
        (F.col("yearmo") == F.col("_b_yearmo"))
        & (F.col("peak") == F.col("_b_peak"))
        & (F.col("tfr_to") == F.col("_b_dest"))
    )
    joined = t.join(b, cond, "left")
    return joined.select(
        *AVERAGE_COLUMNS,
        "avg_boardings",
        _share(F.col("_sum"), F.col("_days"), F.col("_b_sum"), F.col("_b_days")).alias("tfr_share"),
    )


# Corrected form: daily parts, then one row per key ----------------------------


def day_totals(rows: DataFrame) -> DataFrame:
    """``day_sum`` added up per value of the other columns."""
    return rows.groupBy(*[c for c in rows.columns if c != "day_sum"]).agg(
        F.sum("day_sum").alias("day_sum"))


def corrected_transfer_days(tables: dict[str, DataFrame], cal: StudyCalendar = DEFAULT_CALENDAR,
                            added_up: bool = True) -> DataFrame:
    """Daily transfer totals per type, destination mode, destination, month and peak.

    Bus-bound destinations use the given route code or, when missing, the one
    recovered from the description, with outer spaces trimmed. Here and for the
    other daily parts, ``added_up=False`` leaves a row per source row, for a stream
    that applies ``day_totals`` to each of its batches.
    """
    parts = []
    for kind, table in tables.items():
        rows = study_transfers(table, kind, cal)
        if kind == "b2r":
            dest, mode = F.col("to_mstn_id"), "rail"
        else:
            dest, mode = F.trim(recover_route_code("to_route_alpha", "to_bus_route_desc")), "bus"
        parts.append(rows.select(
            "tfr_type", F.lit(mode).alias("mode"), dest.alias("tfr_to"), "yearmo",
            peak_class("period_desc").alias("peak"), "dateday",
            F.col("trans_count").alias("day_sum"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    return day_totals(rows) if added_up else rows


def corrected_rail_days(rail: DataFrame, station_dim: DataFrame,
                        cal: StudyCalendar = DEFAULT_CALENDAR, added_up: bool = True) -> DataFrame:
    """Daily rail boardings per station id, month and peak class; unmatched names dropped."""
    matched = with_station_id(rail_study_rows(rail, cal), station_dim).where(F.col("id").isNotNull())
    rows = matched.select(
        F.col("id").alias("dest"), "yearmo", peak_class("period").alias("peak"), "dateday",
        rail_boardings().alias("day_sum"),
    )
    return day_totals(rows) if added_up else rows


def corrected_bus_days(bus: DataFrame, hour_period: DataFrame,
                       cal: StudyCalendar = DEFAULT_CALENDAR, added_up: bool = True) -> DataFrame:
    """Daily bus boardings per route, month and peak class over regular weekdays."""
    rows = with_period(in_bus_window(bus, cal, corrected=True), hour_period).select(
        F.col("route").alias("dest"), F.col("date_year_month").alias("yearmo"),
        peak_class("period").alias("peak"), F.col("svc_date").alias("dateday"),
        F.col("ons").alias("day_sum"),
    )
    return day_totals(rows) if added_up else rows


def share_from_days(transfer_days: DataFrame, rail_days: DataFrame | None,
                    bus_days: DataFrame | None, keys: list[str] = SHARE_KEYS) -> DataFrame:
    """The corrected share from daily parts, one row per ``keys``.

    Each part holds one row per key and day; a key's total is the sum of the
    daily totals over its distinct days. Streams maintain these parts
    incrementally; the batch report builds them from the tables. Parts that no
    transfer needs may be left out.
    """
    t = transfer_days.groupBy("mode", *[k for k in keys if k != "mode"]).agg(
        F.sum("day_sum").alias("_t_sum"), F.count_distinct("dateday").alias("_t_days")
    )

    def side(days: DataFrame, mode: str) -> DataFrame:
        return days.groupBy("dest", "yearmo", "peak").agg(
            F.sum("day_sum").alias("_b_sum"), F.count(F.lit(1)).alias("_b_days")
        ).select(
            F.lit(mode).alias("_b_mode"), F.col("dest").alias("_b_dest"),
            F.col("yearmo").alias("_b_yearmo"), F.col("peak").alias("_b_peak"),
            "_b_sum", "_b_days",
        )

    b = reduce(DataFrame.unionByName, [side(days, mode) for days, mode in (
        (rail_days, "rail"), (bus_days, "bus")) if days is not None])
    cond = (
        (F.col("mode") == F.col("_b_mode"))
        & (F.col("tfr_to") == F.col("_b_dest"))
        & (F.col("yearmo") == F.col("_b_yearmo"))
        & (F.col("peak") == F.col("_b_peak"))
    )
    joined = t.join(b, cond, "left")
    return joined.select(
        *keys,
        ratio("_t_sum", "_t_days").alias("avg_transfers"),
        ratio("_b_sum", "_b_days").alias("avg_boardings"),
        _share(F.col("_t_sum"), F.col("_t_days"), F.col("_b_sum"), F.col("_b_days")).alias(
            "tfr_share"
        ),
    )


def transfer_share_corrected(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                             hour_period: DataFrame, tables: dict[str, DataFrame],
                             cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return share_from_days(
        corrected_transfer_days(tables, cal),
        corrected_rail_days(rail, station_dim, cal),
        corrected_bus_days(bus, hour_period, cal),
    )


def destination_transfer_share(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                               hour_period: DataFrame, tables: dict[str, DataFrame],
                               cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The share of all boardings at each station or route that come from a transfer
    of any kind: all transfers into it over its boardings, both per day. A day
    with several kinds of transfer counts once."""
    return share_from_days(
        corrected_transfer_days(tables, cal), corrected_rail_days(rail, station_dim, cal),
        corrected_bus_days(bus, hour_period, cal), DESTINATION_KEYS)


def station_transfer_share(rail: DataFrame, station_dim: DataFrame, b2r: DataFrame,
                           cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The corrected share of bus-to-rail transfers; reads no bus boardings."""
    return share_from_days(corrected_transfer_days({"b2r": b2r}, cal),
                           corrected_rail_days(rail, station_dim, cal), None)


def grouped_station_share(rail: DataFrame, station_dim: DataFrame, b2r: DataFrame,
                          groups: DataFrame, name: str,
                          cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The share of rail boardings that come from a bus, per group of stations.

    ``groups`` has a row (``station``, ``name``) for each group a station is in; the
    station counts in full in each. Daily station totals are added up by group
    and day first, so a group's day counts once. Stations in no group are left out.
    """
    def pooled(days: DataFrame, station: str, others: list[str]) -> DataFrame:
        return days.join(groups, F.col(station) == F.col("station")).groupBy(
            *others, F.col(name).alias(station), "yearmo", "peak", "dateday").agg(
            F.sum("day_sum").alias("day_sum"))

    share = share_from_days(
        pooled(corrected_transfer_days({"b2r": b2r}, cal), "tfr_to", ["mode"]),
        pooled(corrected_rail_days(rail, station_dim, cal), "dest", []), None, DESTINATION_KEYS)
    return share.drop("mode").withColumnRenamed("tfr_to", name)


def track_sections(station_geo: DataFrame) -> DataFrame:
    """Stations and the track sections they lie on: the letters of the track codes
    that end the display name, as in ``NAME(A07/D12)``, each once."""
    codes = F.regexp_extract("display_name", r"\(([A-Z][0-9]{2}(?:/[A-Z][0-9]{2})*)\)$", 1)
    letters = F.array_distinct(F.transform(F.split(codes, "/"), lambda c: F.left(c, F.lit(1))))
    return station_geo.where(codes != "").select(
        F.col("mstn_id").alias("station"), F.explode(letters).alias("section")).distinct()


# Share trend between two study years -----------------------------------------

TREND_PLACES = 4


def study_year_totals(days: DataFrame, keys: list[str], years: list[int]) -> DataFrame:
    """Daily parts pooled by calendar year: per key and year, the total and the
    number of distinct days with a row.

    A day is counted once even if the feed files it under two month labels.
    Only the given years are kept. The parts hold one row per key and day, so
    the filter and the distinct count run over small aggregates.
    """
    year = F.floor(F.col("yearmo") / 100).cast("int")
    return days.where(year.isin(years)).groupBy(*keys, year.alias("year")).agg(
        F.sum("day_sum").alias("total"), F.count_distinct("dateday").alias("days")
    )


def in_year(col: str, year: int) -> Column:
    """The value of ``col`` in the row of ``year`` (one row per key and year)."""
    return F.max(F.when(F.col("year") == year, F.col(col)))


def share_trend_from_days(transfer_days: DataFrame, rail_days: DataFrame, bus_days: DataFrame,
                          base_year: int = 2019, compare_year: int = 2021) -> DataFrame:
    """The corrected share of each destination in two study years, and its change.

    The study months of a year are pooled: a year's average is its total over
    its number of distinct study days, for transfers and boardings alike, so a
    year of two study months weighs each day equally. Shares are fractions
    rounded half up to four places (hundredths of a percent) with one exact
    integer division; ``share_change`` is the compare-year share minus the
    base-year share, null unless both exist. One row per transfer type,
    destination and peak class with transfers in either year.
    """
    years = [base_year, compare_year]
    t = study_year_totals(transfer_days, ["tfr_type", "mode", "tfr_to", "peak"], years).select(
        "tfr_type", "mode", "tfr_to", "peak", "year",
        F.col("total").alias("_t_sum"), F.col("days").alias("_t_days"),
    )

    def side(days: DataFrame, mode: str) -> DataFrame:
        return study_year_totals(days, ["dest", "peak"], years).select(
            F.lit(mode).alias("_b_mode"), F.col("dest").alias("_b_dest"),
            F.col("year").alias("_b_year"), F.col("peak").alias("_b_peak"),
            F.col("total").alias("_b_sum"), F.col("days").alias("_b_days"),
        )

    b = side(rail_days, "rail").unionByName(side(bus_days, "bus"))
    cond = (
        (F.col("mode") == F.col("_b_mode"))
        & (F.col("tfr_to") == F.col("_b_dest"))
        & (F.col("year") == F.col("_b_year"))
        & (F.col("peak") == F.col("_b_peak"))
    )
    yearly = t.join(b, cond, "left").select(
        "tfr_type", "mode", "tfr_to", "peak", "year",
        ratio("_t_sum", "_t_days").alias("avg_transfers"),
        rounded_ratio(F.col("_t_sum") * F.col("_b_days"), F.col("_t_days") * F.col("_b_sum"),
                      TREND_PLACES).alias("share"),
    )

    wide = yearly.groupBy("tfr_type", "mode", "tfr_to", "peak").agg(
        in_year("avg_transfers", base_year).alias("base_avg_transfers"),
        in_year("avg_transfers", compare_year).alias("compare_avg_transfers"),
        in_year("share", base_year).alias("base_share"),
        in_year("share", compare_year).alias("compare_share"),
    )
    return wide.select(
        "tfr_type", "tfr_to", "peak", "base_avg_transfers", "compare_avg_transfers",
        "base_share", "compare_share",
        F.round(F.col("compare_share") - F.col("base_share"), TREND_PLACES).alias("share_change"),
    )


def transfer_share_trend(rail: DataFrame, station_dim: DataFrame, bus: DataFrame,
                         hour_period: DataFrame, tables: dict[str, DataFrame],
                         cal: StudyCalendar = DEFAULT_CALENDAR, base_year: int = 2019,
                         compare_year: int = 2021) -> DataFrame:
    return share_trend_from_days(
        corrected_transfer_days(tables, cal),
        corrected_rail_days(rail, station_dim, cal),
        corrected_bus_days(bus, hour_period, cal),
        base_year, compare_year,
    )


# Jobs over a folder of source tables -----------------------------------------


def _inputs(spark: SparkSession, source_dir: str):
    src = Sources(spark, source_dir)
    return src.rail, src.station_dim, src.bus, src.hour_period, transfer_tables(src)


def run_combined_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return combined_boardings(src.rail, src.station_dim, src.bus, src.hour_period)


def share_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share report as written, computed when read; nothing is stored."""
    return transfer_share(*_inputs(spark, source_dir))


def run_transfer_share(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """The share report as written: committed as a table, delivered beside it
    as a CSV folder with a header, and returned as written."""
    out = output_dir or new_output_folder(spark, "transfer_share")
    table = publish(share_report(spark, source_dir), f"{out}/table")
    write_csv(table, f"{out}/csv")
    return table


def run_transfer_share_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_share_corrected(*_inputs(spark, source_dir))


def run_destination_transfer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return destination_transfer_share(*_inputs(spark, source_dir))


def run_rail_line_transfer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of boardings that come from a bus, per public rail line."""
    src = Sources(spark, source_dir)
    lines = src.lookup("station_lines").select(F.col("mstn_id").alias("station"), "line")
    return grouped_station_share(src.rail, src.station_dim, src.transfers("b2r"), lines, "line")


def run_track_section_transfer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of boardings that come from a bus, per section of the track."""
    src = Sources(spark, source_dir)
    sections = track_sections(src.lookup("station_geo"))
    return grouped_station_share(src.rail, src.station_dim, src.transfers("b2r"), sections, "section")


def run_transfer_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected share of each destination in 2019 and 2021, and its change."""
    return transfer_share_trend(*_inputs(spark, source_dir))


def run_sort_transfer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share report by month, then destination (nulls last), Peak before Off Peak."""
    return ordered(transfer_share(*_inputs(spark, source_dir)), ["yearmo", "tfr_to", "peak"],
                   descending=("peak",))


def run_report_csv_export(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Deliver the share report as a CSV folder and return the rows read back from it."""
    path = output_dir or new_output_folder(spark, "transfer_share_csv")
    write_csv(transfer_share(*_inputs(spark, source_dir)), path)
    return read_csv(spark, path, SHARE_SCHEMA)
