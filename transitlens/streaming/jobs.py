"""Structured Streaming jobs that keep reports current as feeds arrive.

Each job reads a feed folder as a file stream with the table's declared
schema. Progress (offsets and aggregation state) is checkpointed under the
job's folder, so a stopped job restarts where it left off without losing or
double counting rows. No watermark is set: rows may arrive weeks after their
service day and must still update it; aggregation state is bounded by the
number of report keys (days x routes x periods), not by the number of events.
Totals that only add up need no such state: each micro-batch is summed by itself
and logged as an amount to add. Event deduplication keeps none either: the stored
event table is the record of ids already seen.

``run_available`` processes everything present in the feed and stops
(``availableNow``), which suits scheduled runs; the same query runs
continuously with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.calendar import DEFAULT_CALENDAR, StudyCalendar
from transitlens.plans.bus import DAILY_ROUTE_KEYS, daily_route_boardings
from transitlens.plans.rail import rail_daily_station_totals
from transitlens.plans.share import (
    SHARE_SCHEMA,
    corrected_bus_days,
    corrected_rail_days,
    corrected_transfer_days,
    day_totals,
    share_from_days,
    share_trend_from_days,
)
from transitlens.plans.trends import boardings_trend_from_days
from transitlens.plans.transfers import TOTALS_KEYS, totals_rows
from transitlens.sources.schemas import BUS_MOVEMENT, SCHEMAS, TRANSFER_TABLES, ddl_schema
from transitlens.sources.readers import broadcast_if_small
from transitlens.sources.writers import commit_table, path_exists
from transitlens.streaming.changelog import DEFAULT_COMPACT_EVERY, ChangeLog


def read_feed(spark: SparkSession, folder: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet feed folder as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(df: DataFrame, checkpoint: str, *, sink=None, path: str | None = None,
                  output_mode: str = "update") -> None:
    """Run a streaming query over everything the feed holds now, then stop."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _run_added(rows: DataFrame, checkpoint: str, log: ChangeLog, totals) -> None:
    """Add up each micro-batch by itself with ``totals`` and log what it adds.

    ``log`` is additive, so the query keeps no state. The batch reaches ``totals`` with
    all columns of ``rows``; leave out those that it does not use.
    """
    if path_exists(rows.sparkSession, _folder(checkpoint, "state")):
        raise RuntimeError(f"{checkpoint} belongs to a job that kept running totals, which cannot "
                           "be added to; give a new output folder to read the feed from its start")
    run_available(rows, checkpoint, output_mode="append",
                  sink=lambda batch, batch_id: log.write_batch(totals(batch), batch_id))


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _committed_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Commit ``df`` at ``table`` unless that version is committed already; read it back."""
    if not path_exists(spark, table):
        commit_table(df, table)
    return spark.read.schema(df.schema).parquet(table)


def _finished(spark: SparkSession, log: ChangeLog, out_dir: str) -> DataFrame:
    """The current totals as a finished table, ``table/through_<last batch>``; a run
    without a new batch reads the one already committed."""
    return _committed_version(spark, log.current(spark),
                              _folder(out_dir, f"table/through_{log.last_batch(spark)}"))


# Deduplicated event table ------------------------------------------------------

EVENT_TABLE_SCHEMA = T.StructType(
    BUS_MOVEMENT.fields + [T.StructField("batch_id", T.LongType())]
)


def _append_new_events(spark: SparkSession, table: str):
    """A micro-batch sink that appends only events whose id is not stored yet.

    Copies inside the batch merge in a map-side partial aggregate, so even a
    group of copies holding a large share of the feed never lands whole in one
    task. Stored events are read only between the first and last service day of
    the batch (copies are exact, so they share their day). Ids alone are compared
    with them, which yields the batch's ids that are stored already. These are
    found once and kept until the batch is written; as they are usually few, they
    are broadcast, and whole rows need no shuffle to be compared. The source decodes
    whole rows whatever is selected here, so the batch's ids and days are read
    together and kept too: a batch is read once for them and once to be written.
    The shuffle that merges copies also bounds what a task sorts and writes. Each
    batch is written to its own ``batch_id`` partitions with dynamic overwrite and
    compared only with earlier batches, so a batch replayed after a failure replaces
    itself instead of adding copies.
    """

    def stored_ids(keys: DataFrame, batch_id: int) -> DataFrame:
        days = keys.agg(F.min("svc_date").alias("first"), F.max("svc_date").alias("last"),
                        F.min("date_year_month").alias("low"),
                        F.max("date_year_month").alias("high")).first()
        in_range = F.col("svc_date").between(F.lit(days["first"]), F.lit(days["last"])) & F.col(
            "date_year_month").between(F.lit(days["low"]), F.lit(days["high"]))
        undated = F.col("svc_date").isNull() | F.col("date_year_month").isNull()
        return (spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table)
                .where((F.col("batch_id") < F.lit(batch_id)) & (in_range | undated))
                .select("event_id").join(keys.select("event_id"), "event_id", "left_semi"))

    def write(fresh: DataFrame, batch_id: int) -> None:
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .sortWithinPartitions("date_year_month", "batch_id", "svc_date", "event_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_year_month", "batch_id").parquet(table))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct()
        if not path_exists(spark, table):
            write(fresh, batch_id)
            return
        keys = batch.select("event_id", "svc_date", "date_year_month").persist()
        try:
            seen = stored_ids(keys, batch_id).persist()
            try:
                write(fresh.join(broadcast_if_small(seen), "event_id", "left_anti"), batch_id)
            finally:
                seen.unpersist()
        finally:
            keys.unpersist()

    return sink


def stream_bus_event_dedup(spark: SparkSession, feed_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append stop events to an event table, dropping any event id seen before.

    Copies of an event may arrive in different batches any time apart, so the
    stored table itself is the record of seen ids: no streaming state grows
    with the number of events. Progress is the query checkpoint. Returns the
    event table.
    """
    events = read_feed(spark, feed_dir, BUS_MOVEMENT, max_files_per_trigger)
    table = _folder(out_dir, "events")
    run_available(events, _folder(out_dir, "_checkpoint"),
                  sink=_append_new_events(spark, table), output_mode="append")
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table).select(*BUS_MOVEMENT.fieldNames())


# Daily route boardings -------------------------------------------------------

DAILY_ROUTE_SCHEMA = ddl_schema(
    "date_year_month int, svc_date date, date_holiday string, date_service_type string,"
    " period string, route string, boardings double"
)


def stream_daily_route_boardings(spark: SparkSession, feed_dir: str, hour_period: DataFrame,
                                 out_dir: str, cal: StudyCalendar = DEFAULT_CALENDAR,
                                 max_files_per_trigger: int | None = None,
                                 compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Daily route boarding totals kept current from the stop-event feed."""
    events = read_feed(spark, feed_dir, BUS_MOVEMENT, max_files_per_trigger)
    totals = daily_route_boardings(events, hour_period, cal)
    log = ChangeLog(_folder(out_dir, "totals"), DAILY_ROUTE_KEYS, DAILY_ROUTE_SCHEMA,
                    compact_every)
    run_available(totals, _folder(out_dir, "_checkpoint"), sink=log.write_batch)
    return _finished(spark, log, out_dir)


# Daily station totals --------------------------------------------------------

STATION_TOTALS_SCHEMA = ddl_schema(
    "dateday date, station string, period string, row_count bigint, entries bigint,"
    " transfers bigint, exits bigint, boardings bigint"
)


def stream_rail_station_counts(spark: SparkSession, feed_dir: str, out_dir: str,
                               max_files_per_trigger: int | None = None,
                               compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Daily station totals kept current from rail count files arriving in any order."""
    rows = read_feed(spark, feed_dir, SCHEMAS["rail_ridership"], max_files_per_trigger).select(
        "dateday", "station", "period", "entry_cnt", "transfer_cnt", "exit_cnt")
    log = ChangeLog(_folder(out_dir, "totals"), ["dateday", "station", "period"],
                    STATION_TOTALS_SCHEMA, compact_every, additive=True)
    _run_added(rows, _folder(out_dir, "_checkpoint"), log, rail_daily_station_totals)
    return _finished(spark, log, out_dir)


# Monthly transfer totals -----------------------------------------------------

TRANSFER_TOTALS_SCHEMA = ddl_schema(
    "tfr_type string, tfr_to_name string, tfr_to string, yearmo int, peak string,"
    " transfers bigint"
)


def _transfer_feeds(spark: SparkSession, feed_root: str, max_files: int | None):
    return {kind: read_feed(spark, _folder(feed_root, name), SCHEMAS[name], max_files)
            for kind, name in TRANSFER_TABLES.items()}


def stream_transfer_totals(spark: SparkSession, feed_root: str, out_dir: str,
                           cal: StudyCalendar = DEFAULT_CALENDAR,
                           max_files_per_trigger: int | None = None,
                           compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Monthly transfer totals kept current from the three transfer feeds.

    ``feed_root`` holds one folder per transfer table. The three streams are
    unioned as rows and aggregated once, as the batch report does.
    """
    feeds = _transfer_feeds(spark, feed_root, max_files_per_trigger)
    rows = [totals_rows(feeds[k], k, cal) for k in ("b2r", "r2b", "b2b")]
    union = rows[0].unionByName(rows[1]).unionByName(rows[2])
    totals = union.groupBy(*TOTALS_KEYS).agg(F.sum("trans_count").alias("transfers"))
    log = ChangeLog(_folder(out_dir, "totals"), TOTALS_KEYS, TRANSFER_TOTALS_SCHEMA,
                    compact_every)
    run_available(totals, _folder(out_dir, "_checkpoint"), sink=log.write_batch)
    return _finished(spark, log, out_dir)


# Corrected transfer share ----------------------------------------------------

TRANSFER_DAYS_SCHEMA = ddl_schema(
    "tfr_type string, mode string, tfr_to string, yearmo int, peak string, dateday date,"
    " day_sum bigint"
)
BOARDING_DAYS_SCHEMA = ddl_schema("dest string, yearmo int, peak string, dateday date, day_sum bigint")
_TRANSFER_DAY_KEYS = ["tfr_type", "mode", "tfr_to", "yearmo", "peak", "dateday"]
_BOARDING_DAY_KEYS = ["dest", "yearmo", "peak", "dateday"]


def _stream_share_parts(spark: SparkSession, feed_root: str, station_dim: DataFrame,
                        hour_period: DataFrame, out_dir: str, cal: StudyCalendar,
                        max_files_per_trigger: int | None,
                        compact_every: int) -> tuple[dict[str, DataFrame], str]:
    """Run the three daily-part streams over what the feeds hold now.

    Returns the current parts (transfers per type, destination, month, peak
    class and day; rail and bus boardings per destination, month, peak class
    and day) and a version tag made of the last batch id of each part, which
    changes exactly when some part received a new batch.
    """
    feeds = _transfer_feeds(spark, feed_root, max_files_per_trigger)
    rail = read_feed(spark, _folder(feed_root, "rail_ridership"), SCHEMAS["rail_ridership"],
                     max_files_per_trigger)
    bus = read_feed(spark, _folder(feed_root, "bus_movement"), BUS_MOVEMENT,
                    max_files_per_trigger)
    parts = {
        "transfer_days": (corrected_transfer_days(feeds, cal, added_up=False),
                          _TRANSFER_DAY_KEYS, TRANSFER_DAYS_SCHEMA),
        "rail_days": (corrected_rail_days(rail, station_dim, cal, added_up=False),
                      _BOARDING_DAY_KEYS, BOARDING_DAYS_SCHEMA),
        "bus_days": (corrected_bus_days(bus, hour_period, cal, added_up=False),
                     _BOARDING_DAY_KEYS, BOARDING_DAYS_SCHEMA),
    }
    current, versions = {}, []
    for name, (rows, keys, schema) in parts.items():
        log = ChangeLog(_folder(out_dir, name), keys, schema, compact_every, additive=True)
        _run_added(rows, _folder(out_dir, f"_checkpoint_{name}"), log, day_totals)
        current[name] = log.current(spark)
        versions.append(str(log.last_batch(spark)))
    return current, "_".join(versions)


def stream_transfer_share(spark: SparkSession, feed_root: str, station_dim: DataFrame,
                          hour_period: DataFrame, out_dir: str,
                          cal: StudyCalendar = DEFAULT_CALENDAR,
                          max_files_per_trigger: int | None = None,
                          compact_every: int = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """The corrected transfer share kept current from all five fact feeds.

    Three streaming queries keep daily parts current (see
    ``_stream_share_parts``). The share is then computed from the current
    parts, which hold one row per key and day: small, and independent of the
    event volume. It is committed as a table named after the last batch of
    each part (``share/through_<t>_<r>_<b>``), so readers get a finished table,
    and a run that brought no new batches reads the one already committed
    instead of writing it again. ``feed_root`` holds one folder per table.
    """
    current, version = _stream_share_parts(spark, feed_root, station_dim, hour_period, out_dir,
                                           cal, max_files_per_trigger, compact_every)
    share = share_from_days(current["transfer_days"], current["rail_days"], current["bus_days"])
    return _committed_version(spark, share.select(*SHARE_SCHEMA.fieldNames()),
                              _folder(out_dir, f"share/through_{version}"))


def stream_trends(spark: SparkSession, feed_root: str, station_dim: DataFrame,
                  hour_period: DataFrame, out_dir: str, cal: StudyCalendar = DEFAULT_CALENDAR,
                  base_year: int = 2019, compare_year: int = 2021,
                  max_files_per_trigger: int | None = None,
                  compact_every: int = DEFAULT_COMPACT_EVERY) -> dict[str, DataFrame]:
    """The share and boardings trends kept current from the same daily parts.

    Runs the part streams of ``stream_transfer_share`` (sharing its folders and
    checkpoints when given the same ``out_dir``, so no part is counted twice)
    and commits ``share_trend`` and ``boardings_trend`` tables per version of
    the parts and pair of years. Returns both tables by name.
    """
    current, version = _stream_share_parts(spark, feed_root, station_dim, hour_period, out_dir,
                                           cal, max_files_per_trigger, compact_every)
    t, r, b = current["transfer_days"], current["rail_days"], current["bus_days"]
    trends = {
        "share_trend": share_trend_from_days(t, r, b, base_year, compare_year),
        "boardings_trend": boardings_trend_from_days(r, b, base_year, compare_year),
    }
    tag = f"{base_year}_{compare_year}_through_{version}"
    return {name: _committed_version(spark, df, _folder(out_dir, f"{name}/{tag}"))
            for name, df in trends.items()}
