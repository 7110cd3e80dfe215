"""Transfer reports: bus to rail, rail to bus and bus to bus.

Each transfer table counts transfers by day and period into a destination: a
rail station id for bus to rail, a route code for the bus-bound kinds. More
than half of the bus-bound rows lack the route code, which can often be
recovered from the free-text route description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    StudyCalendar,
    in_months,
    outside,
    regular_weekday,
    study_weekdays,
)
from transitlens.functions.expressions import (
    as_key,
    peak_class,
    ratio,
    recover_route_code,
    recovery_rule,
    route_from_description,
)
from transitlens.operators.aggregates import count_keyed, null_counts
from transitlens.operators.setops import distinct_union
from transitlens.sources.readers import Sources, broadcast_if_small, read_table
from transitlens.sources.schemas import TRANSFER_COMMON_COLUMNS
from transitlens.sources.writers import new_output_folder, publish, write_parquet

# The operator pair each kind of transfer is expected to carry (from, to):
# 21 is the bus operator, 22 the rail operator.
OPERATOR_PAIRS = {"b2r": (21, 22), "r2b": (22, 21), "b2b": (21, 21), "r2r": (22, 22)}

# Destination code and destination name columns of each kind.
DESTINATION = {
    "b2r": ("to_mstn_id", "to_rail_station"),
    "r2b": ("to_route_alpha", "to_bus_route_desc"),
    "b2b": ("to_route_alpha", "to_bus_route_desc"),
}

AVERAGE_COLUMNS = ["tfr_type", "tfr_to", "yearmo", "peak", "avg_transfers"]


def operator_pair(kind: str):
    src, dst = OPERATOR_PAIRS[kind]
    return (F.col("from_operator_id") == src) & (F.col("to_operator_id") == dst)


def study_transfers(xfers: DataFrame, kind: str, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows of regular study weekdays carrying the kind's expected operator pair."""
    return xfers.where(
        study_weekdays("yearmo", "dateday", "date_day_type", "date_holiday", cal)
        & operator_pair(kind)
    )


def average_transfers_parts(xfers: DataFrame, kind: str,
                            cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average daily transfers per destination, month and peak class.

    Grouped by the destination name too (a hidden key), so one destination
    carried under two names gives two rows. The destination code is taken as
    given, without recovery. ``_sum`` and ``_days`` keep the exact parts.
    """
    code, name = DESTINATION[kind]
    rows = study_transfers(xfers, kind, cal).withColumn("peak", peak_class("period_desc"))
    agg = rows.groupBy("tfr_type", code, name, "yearmo", "peak").agg(
        F.sum("trans_count").alias("_sum"), F.count_distinct("dateday").alias("_days")
    )
    return agg.select(
        "tfr_type",
        as_key(code).alias("tfr_to"),
        "yearmo",
        "peak",
        ratio("_sum", "_days").alias("avg_transfers"),
        "_sum",
        "_days",
    )


def average_transfers(xfers: DataFrame, kind: str, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return average_transfers_parts(xfers, kind, cal).drop("_sum", "_days")


def attribute_bus_transfers(rows: DataFrame) -> DataFrame:
    """Bus-bound transfer rows with their destination route and where it was found.

    ``route_code`` is the given code; else the one in the route's description; else
    the only code that rows with the same route number carry. ``code_source`` says
    'given', 'description', 'number' or 'none'. Outer spaces do not count. The
    numbers' codes are aggregated first, so each number is one row of the join.
    """
    def code(c: F.Column) -> F.Column:
        return F.nullif(F.trim(c), F.lit(""))

    given, described = code(F.col("to_route_alpha")), code(route_from_description("to_bus_route_desc"))
    numbers = rows.select(F.col("to_bus_route_number").alias("_number"), given.alias("_code")).where(
        "_number is not null and _code is not null").groupBy("_number").agg(
        F.count_distinct("_code").alias("_codes"), F.min("_code").alias("_by_number")).where("_codes = 1")
    joined = rows.join(broadcast_if_small(numbers), F.col("to_bus_route_number") == F.col("_number"), "left")
    source = (F.when(given.isNotNull(), "given").when(described.isNotNull(), "description")
              .when(F.col("_by_number").isNotNull(), "number").otherwise("none"))
    return joined.select(*rows.columns, F.coalesce(given, described, F.col("_by_number")).alias("route_code"),
                         source.alias("code_source"))


def run_attribute_bus_transfers(spark: SparkSession, source_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Write all bus-bound transfer rows with their destination route as a table."""
    src = Sources(spark, source_dir)
    rows = src.transfers("r2b").unionByName(src.transfers("b2b"))
    return publish(attribute_bus_transfers(rows),
                   f"{output_dir or new_output_folder(spark, 'bus_transfers')}/attributed")


def rail_to_rail_transfers(xfers: DataFrame, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Average daily transfers between trains per station, month and peak class."""
    rows = study_transfers(xfers, "r2r", cal).withColumn("peak", peak_class("period_desc"))
    return rows.groupBy("tfr_type", F.col("to_mstn_id").alias("tfr_to"), "yearmo", "peak").agg(
        ratio(F.sum("trans_count"), F.count_distinct("dateday")).alias("avg_transfers"))


def run_rail_to_rail_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return rail_to_rail_transfers(Sources(spark, source_dir).table("xfers_r2r"))


def combined_transfers_parts(tables: dict[str, DataFrame],
                             cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The three kinds of averages in one set, rows equal in every visible column merged."""
    parts = [average_transfers_parts(tables[k], k, cal) for k in ("r2b", "b2r", "b2b")]
    return distinct_union(parts, AVERAGE_COLUMNS)


def combined_transfers(tables: dict[str, DataFrame], cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return combined_transfers_parts(tables, cal).drop("_sum", "_days")


def totals_rows(xfers: DataFrame, kind: str, cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The rows of one kind, labelled for the monthly totals report.

    Regular weekdays of the study months outside the excluded ranges (the
    single excluded day is kept and no operator test is made). Rail-to-bus
    rows are keyed by route number as text, bus-to-bus rows by the recovered,
    untrimmed route code.
    """
    rows = xfers.where(
        regular_weekday("date_day_type", "date_holiday", cal)
        & in_months("yearmo", cal)
        & outside("dateday", cal.excluded_ranges)
    )
    if kind == "b2r":
        name, key = F.col("to_rail_station"), as_key("to_mstn_id")
    elif kind == "r2b":
        name, key = F.col("to_bus_route_desc"), as_key("to_bus_route_number")
    else:
        name = F.col("to_bus_route_desc")
        key = recover_route_code("to_route_alpha", "to_bus_route_desc")
    return rows.select(
        "tfr_type",
        name.alias("tfr_to_name"),
        key.alias("tfr_to"),
        "yearmo",
        peak_class("period_desc").alias("peak"),
        "trans_count",
    )


TOTALS_KEYS = ["tfr_type", "tfr_to_name", "tfr_to", "yearmo", "peak"]


def transfer_totals(tables: dict[str, DataFrame], cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Monthly transfer totals per destination name and code, peak class and type.

    The three kinds are unioned as rows and aggregated once, so each key is
    one group whatever table it came from.
    """
    rows = [totals_rows(tables[k], k, cal) for k in ("b2r", "r2b", "b2b")]
    union = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return union.groupBy(*TOTALS_KEYS).agg(F.sum("trans_count").alias("transfers"))


def count_by_transfer_type(tables: dict[str, DataFrame], cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Totals rows with a known destination code, per transfer type."""
    return count_keyed(transfer_totals(tables, cal), "tfr_type", "tfr_to")


def route_key_coverage(tables: dict[str, DataFrame], cal: StudyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Missing, present and distinct destination codes in the bus-bound averages."""
    parts = [average_transfers(tables[k], k, cal) for k in ("r2b", "b2b")]
    return null_counts(parts[0].unionByName(parts[1]), ["tfr_type"], "tfr_to")


def _bus_bound(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["r2b"].unionByName(tables["b2b"])


def recover_route_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """The recovered route code of every distinct (code, description) pair.

    Deduplicated before the rules are applied, so the string work runs once
    per distinct pair rather than once per row.
    """
    pairs = _bus_bound(tables).select("to_route_alpha", "to_bus_route_desc").distinct()
    return pairs.withColumn(
        "route_code", recover_route_code("to_route_alpha", "to_bus_route_desc")
    )


def route_desc_pattern_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Bus-bound rows by the recovery rule that decides their route code."""
    rows = _bus_bound(tables)
    return rows.groupBy(
        "tfr_type", recovery_rule("to_route_alpha", "to_bus_route_desc").alias("rule")
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("trans_count").alias("transfers"),
        F.count_if(recover_route_code("to_route_alpha", "to_bus_route_desc").isNull()).alias(
            "null_code"
        ),
    )


def route_recovery_agreement(tables: dict[str, DataFrame]) -> DataFrame:
    """How often a description alone recovers the code a row already carries."""
    rows = _bus_bound(tables).where(
        F.col("to_route_alpha").isNotNull() & F.col("to_bus_route_desc").isNotNull()
    )
    recovered = route_from_description("to_bus_route_desc")
    code = F.col("to_route_alpha")
    return rows.groupBy("tfr_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(recovered == code).alias("exact_match"),
        F.count_if(F.trim(recovered) == code).alias("trimmed_match"),
        F.count_if(recovered.isNull()).alias("null_recovered"),
    )


def route_number_code_pairs(tables: dict[str, DataFrame]) -> DataFrame:
    """How route numbers and route codes pair up in the bus-bound tables.

    The window runs over the aggregated pairs (one row per code of a number),
    so its partitions are bounded by the codes a number carries.
    """
    rows = _bus_bound(tables).where(F.col("to_bus_route_number").isNotNull())
    pairs = rows.groupBy("tfr_type", "to_bus_route_number", "to_route_alpha").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("trans_count").alias("transfers")
    )
    w = Window.partitionBy("tfr_type", "to_bus_route_number")
    return pairs.withColumn("codes_for_number", F.count("to_route_alpha").over(w))


def destination_name_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Destinations carried under two or more exact names or descriptions."""
    parts = []
    for kind in ("b2r", "r2b", "b2b"):
        code, name = DESTINATION[kind]
        parts.append(tables[kind].select(
            "tfr_type", F.col(code).alias("code"), F.col(name).alias("name")
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("code").isNotNull())
    per_name = rows.groupBy("tfr_type", "code", "name").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_name.groupBy("tfr_type", "code").agg(
        F.count("name").alias("names"), F.sum("_n").alias("row_count")
    )
    return agg.where(F.col("names") >= 2)


def transfers_missing_destination(tables: dict[str, DataFrame]) -> DataFrame:
    """Transfer rows without a destination key, labelled by source table."""
    parts = []
    for kind in ("b2r", "r2b", "b2b"):
        code, name = DESTINATION[kind]
        number = F.col("to_bus_route_number") if kind != "b2r" else F.lit(None).cast("int")
        parts.append(
            tables[kind].where(F.col(code).isNull()).select(
                F.lit(f"xfers_{kind}").alias("source"),
                *TRANSFER_COMMON_COLUMNS,
                F.col(name).alias("dest_name"),
                number.alias("dest_number"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def transfer_operator_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and volume outside each kind's expected operator pair, per month."""
    parts = []
    for kind in ("b2r", "r2b", "b2b"):
        src, dst = OPERATOR_PAIRS[kind]
        expected = F.col("from_operator_id").eqNullSafe(src) & F.col("to_operator_id").eqNullSafe(dst)
        parts.append(tables[kind].select(
            F.lit(kind).alias("kind"), "yearmo", (~expected).alias("_off"), "trans_count"
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = rows.groupBy("kind", "yearmo").agg(
        F.count_if("_off").alias("off_pair_rows"),
        F.sum(F.when(F.col("_off"), F.col("trans_count"))).alias("off_pair_transfers"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.where(F.col("off_pair_rows") > 0)


def approx_route_key_coverage(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact row and null-code counts with a HyperLogLog++ estimate of distinct
    codes per type and month; the estimate is capped by the non-null count."""
    agg = _bus_bound(tables).groupBy("tfr_type", "yearmo").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("to_route_alpha").isNull()).alias("null_codes"),
        F.approx_count_distinct("to_route_alpha", rsd).alias("_approx"),
        F.count("to_route_alpha").alias("_present"),
    )
    return agg.select(
        "tfr_type", "yearmo", "row_count", "null_codes",
        F.least("_approx", "_present").alias("approx_codes"),
    )


def transfer_tables(src: Sources) -> dict[str, DataFrame]:
    return {k: src.transfers(k) for k in ("b2r", "r2b", "b2b")}


# Jobs over a folder of source tables -----------------------------------------


def run_transfers_bus_to_rail(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_transfers(Sources(spark, source_dir).transfers("b2r"), "b2r")


def run_transfers_rail_to_bus(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_transfers(Sources(spark, source_dir).transfers("r2b"), "r2b")


def run_transfers_bus_to_bus(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_transfers(Sources(spark, source_dir).transfers("b2b"), "b2b")


def run_combined_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return combined_transfers(transfer_tables(Sources(spark, source_dir)))


def run_transfer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_totals(transfer_tables(Sources(spark, source_dir)))


def run_count_by_transfer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by_transfer_type(transfer_tables(Sources(spark, source_dir)))


def run_route_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_key_coverage(transfer_tables(Sources(spark, source_dir)))


def run_recover_route_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return recover_route_codes(transfer_tables(Sources(spark, source_dir)))


def run_route_desc_pattern_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_desc_pattern_counts(transfer_tables(Sources(spark, source_dir)))


def run_route_recovery_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_recovery_agreement(transfer_tables(Sources(spark, source_dir)))


def run_route_number_code_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_number_code_pairs(transfer_tables(Sources(spark, source_dir)))


def run_destination_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return destination_name_variants(transfer_tables(Sources(spark, source_dir)))


def run_transfers_missing_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null-key transfer rows, written to a quarantine table and read back from it."""
    rows = transfers_missing_destination(transfer_tables(Sources(spark, source_dir)))
    path = new_output_folder(spark, "transfers_missing_destination")
    write_parquet(rows, path, partition_by=["source"])
    return read_table(spark, path, rows.schema).select(*rows.columns)


def run_transfer_operator_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_operator_audit(transfer_tables(Sources(spark, source_dir)))


def run_approx_route_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_route_key_coverage(transfer_tables(Sources(spark, source_dir)))
