"""Data-quality audits of the feeds and lookups the reports depend on.

Each audit is one or two aggregations over whole tables; large tables are
reduced to small per-key summaries before anything is joined or combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    StudyCalendar,
    study_weekdays,
    within,
)
from transitlens.functions.expressions import ratio
from transitlens.operators.joins import distinct_schedule_stops, with_scheduled_stop
from transitlens.plans.bus import in_bus_window
from transitlens.plans.rail import rail_study_rows
from transitlens.plans.transfers import transfer_tables
from transitlens.sources.readers import Sources, read_table
from transitlens.sources.writers import new_output_folder, write_parquet


def lookup_key_audit(station_dim: DataFrame, hour_period: DataFrame) -> DataFrame:
    """Six checks of the lookups: repeated names, ids and hours, null names,
    hours 0-23 without a row, and hours out of range."""
    spark = station_dim.sparkSession
    names = station_dim.groupBy("name_od").agg(F.count(F.lit(1)).alias("n"))
    ids = station_dim.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    hours = hour_period.groupBy("period_hour").agg(F.count(F.lit(1)).alias("n"))
    day_hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    missing = day_hours.join(hours, F.col("hour") == F.col("period_hour"), "left_anti")
    checks = [
        ("station_name_repeated",
         names.where(F.col("name_od").isNotNull() & (F.col("n") > 1)).select(F.count(F.lit(1)))),
        ("station_id_repeated",
         ids.where(F.col("id").isNotNull() & (F.col("n") > 1)).select(F.count(F.lit(1)))),
        ("station_null_name", station_dim.select(F.count_if(F.col("name_od").isNull()))),
        ("hour_repeated",
         hours.where(F.col("period_hour").isNotNull() & (F.col("n") > 1)).select(F.count(F.lit(1)))),
        ("hour_missing", missing.select(F.count(F.lit(1)))),
        ("hour_out_of_range", hour_period.select(
            F.count_if(F.col("period_hour").isNull() | ~F.col("period_hour").between(0, 23)))),
    ]
    frames = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("long")
                        .alias("problems")) for name, df in checks]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def bus_feed_duplicates(bus: DataFrame) -> DataFrame:
    """Per service day, events delivered more than once.

    One shuffle reduces the table to its distinct rows with their
    multiplicity (copies merge map-side, so even a very hot row stays cheap);
    the later steps run on that reduced set.
    """
    distinct_rows = bus.groupBy(*bus.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("svc_date", "event_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    agg = per_id.groupBy("svc_date").agg(
        F.sum("_rows").alias("events"),
        F.sum("_variants").alias("distinct_events"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
    )
    return agg.withColumn("extra_copies", F.col("events") - F.col("distinct_events")).where(
        F.col("extra_copies") > 0
    ).select("svc_date", "events", "distinct_events", "extra_copies", "repeated_ids")


def service_day_counts(src_tables: dict[str, DataFrame],
                       cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Distinct study days per month in each source, the divisor of the averages.

    Rail and transfers use their weekday study filter (any period), bus its
    window as written. Each source is reduced to distinct (month, day) first.
    """
    parts = [
        rail_study_rows(src_tables["rail"], cal).select(
            F.lit("rail").alias("source"), "yearmo", F.col("dateday").alias("day")),
        in_bus_window(src_tables["bus"], cal).select(
            F.lit("bus").alias("source"), F.col("date_year_month").alias("yearmo"),
            F.col("svc_date").alias("day")),
    ]
    for kind in ("b2r", "r2b", "b2b"):
        rows = src_tables[kind].where(
            study_weekdays("yearmo", "dateday", "date_day_type", "date_holiday", cal)
        )
        parts.append(rows.select(F.lit(kind).alias("source"), "yearmo", F.col("dateday").alias("day")))
    days = parts[0].distinct()
    for p in parts[1:]:
        days = days.unionByName(p.distinct())
    return days.groupBy("source", "yearmo").agg(F.count(F.lit(1)).alias("days"))


def calendar_consistency_audit(src_tables: dict[str, DataFrame]) -> DataFrame:
    """Service dates whose (day type, holiday) label pair differs across or
    within the five fact tables. Each table is reduced to its distinct
    (date, pair) rows before they are combined."""
    specs = [
        ("rail", "dateday", "servicetype", "holiday"),
        ("bus", "svc_date", "date_service_type", "date_holiday"),
        ("b2r", "dateday", "date_day_type", "date_holiday"),
        ("r2b", "dateday", "date_day_type", "date_holiday"),
        ("b2b", "dateday", "date_day_type", "date_holiday"),
    ]
    combined = None
    for name, day, day_type, holiday in specs:
        part = src_tables[name].select(
            F.col(day).alias("svc_date"), F.col(day_type).alias("day_type"),
            F.col(holiday).alias("holiday"), F.lit(name).alias("source"),
        ).where(F.col("svc_date").isNotNull()).distinct()
        combined = part if combined is None else combined.unionByName(part)
    agg = combined.groupBy("svc_date").agg(
        F.count_distinct(F.struct("day_type", "holiday")).alias("label_pairs"),
        F.count_distinct("source").cast("int").alias("sources"),
    )
    return agg.where(F.col("label_pairs") > 1)


def bus_checks() -> dict[str, F.Column]:
    """One boolean per promise of the bus feed; true means the row fails it."""
    month = F.year("svc_date") * 100 + F.month("svc_date")
    ons, offs = F.col("ons"), F.col("offs")
    return {
        "month_mismatch": ~F.col("date_year_month").eqNullSafe(month),
        "null_route": F.col("route").isNull() | F.col("route_id").isNull(),
        "null_counts": ons.isNull() | offs.isNull(),
        "negative_counts": F.coalesce(ons < 0, F.lit(False)) | F.coalesce(offs < 0, F.lit(False)),
        "null_sequence": F.col("i_stop_sequence").isNull(),
        "null_labels": F.col("date_holiday").isNull(),
    }


def with_failed_checks(bus: DataFrame) -> DataFrame:
    """Add ``failed_checks``: the names of every check the row fails (empty when clean)."""
    checks = bus_checks()
    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return bus.withColumn("failed_checks", names)


def validate_bus_movement(bus: DataFrame) -> DataFrame:
    """Rows failing each check, with all_rows and clean_rows; eight rows always."""
    checks = bus_checks()
    any_fail = None
    for cond in checks.values():
        any_fail = cond if any_fail is None else (any_fail | cond)
    summary = bus.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(~any_fail).alias("clean_rows"),
    )
    names = list(checks) + ["all_rows", "clean_rows"]
    return summary.unpivot([], names, "check_name", "failed_rows")


def source_reconciliation(pax_load: DataFrame, bus: DataFrame) -> DataFrame:
    """Daily ons per route code from the load source and the event feed, side by side.

    Both sides are aggregated to (day, route) first; the full outer join then
    matches null route codes to each other.
    """
    load = pax_load.groupBy("svc_date", F.col("route_id_substr").alias("route")).agg(
        F.sum("ons").alias("load_ons")
    ).select(F.col("svc_date").alias("_l_date"), F.col("route").alias("_l_route"), "load_ons")
    events = bus.groupBy("svc_date", "route").agg(F.sum("ons").alias("event_ons"))
    cond = F.col("svc_date").eqNullSafe(F.col("_l_date")) & F.col("route").eqNullSafe(
        F.col("_l_route")
    )
    joined = events.join(load, cond, "full_outer")
    return joined.select(
        F.coalesce("svc_date", "_l_date").alias("svc_date"),
        F.coalesce("route", "_l_route").alias("route"),
        "load_ons", "event_ons",
        (F.col("event_ons") - F.col("load_ons")).alias("diff"),
    )


def schedule_stop_keys(sched: DataFrame) -> DataFrame:
    """Distinct schedule keys with their trip count and the number of stops that
    share the key's pattern, route and sequence."""
    keys = sched.groupBy("pattern_id", "route", "stop_sequence", "reg_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("pattern_id", "route", "stop_sequence")
    return keys.withColumn("stops_at_sequence", F.count("reg_id").over(w))


def stop_load_average(pax_load: DataFrame, sched: DataFrame,
                      cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The superseded stop report: average ons per stop, route and sequence from
    passenger-load rows, each matched to its scheduled stops. Load rows carry no
    day type, so only the study date ranges apply."""
    rows = with_scheduled_stop(pax_load.where(within("svc_date", cal.bus_ranges)), sched)
    agg = rows.groupBy(
        (F.year("svc_date") * 100 + F.month("svc_date")).alias("yearmo"),
        "route_id_substr", "route_id", "stop_sequence", "reg_id",
    ).agg(F.sum("ons").alias("_ons"), F.count_distinct("svc_date").alias("_days"))
    return agg.withColumn("avg_ons", ratio("_ons", "_days")).drop("_ons", "_days")


# Jobs over a folder of source tables -----------------------------------------


def _fact_tables(src: Sources) -> dict[str, DataFrame]:
    tables = transfer_tables(src)
    tables["rail"] = src.rail
    tables["bus"] = src.bus
    return tables


def run_lookup_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return lookup_key_audit(src.table("station_dim"), src.table("hour_period"))


def run_bus_feed_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return bus_feed_duplicates(Sources(spark, source_dir).bus)


def run_service_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_day_counts(_fact_tables(Sources(spark, source_dir)))


def run_calendar_consistency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar_consistency_audit(_fact_tables(Sources(spark, source_dir)))


def run_validate_bus_movement(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Check the raw feed, write clean and quarantined rows, return the summary.

    Both tables are partitions of one output, split on whether a row passed;
    quarantined rows keep the names of every check they fail. Each is written in a
    pass of its own, so that rows stream through: one write of both would first sort
    them by status, and hold all rows of a task in memory.
    """
    bus = Sources(spark, source_dir).bus
    out = (output_dir or new_output_folder(spark, "validated_bus_movement")).rstrip("/")
    flagged = with_failed_checks(bus)
    passed = F.size("failed_checks") == 0
    write_parquet(flagged.where(passed), f"{out}/status=clean")
    write_parquet(flagged.where(~passed), f"{out}/status=quarantine")
    written = read_table(spark, out, flagged.schema)
    return validate_bus_movement(written.drop("failed_checks", "status"))


def run_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return source_reconciliation(src.table("pax_load"), src.bus)


def run_schedule_stop_keys(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Reduce the schedule to its distinct keys, write them as a lookup table and
    return the keys with their trip and stop counts."""
    sched = Sources(spark, source_dir).table("sched_stops")
    out = output_dir or new_output_folder(spark, "schedule_stop_keys")
    write_parquet(distinct_schedule_stops(sched), out)
    return schedule_stop_keys(sched)


def run_load_schedule_stop_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return with_scheduled_stop(src.table("pax_load"), src.table("sched_stops"))


def run_stop_load_average(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return stop_load_average(src.table("pax_load"), src.table("sched_stops"))
