"""Station names of the rail counts matched to station ids, misspelled ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.readers import Sources, broadcast_if_small

MAX_EDITS = 2
# With so many edits at most, one of this many parts of a name is left as it was.
PARTS = MAX_EDITS + 1


def plain_name(name: Column | str) -> Column:
    """Upper case, with single spaces for runs of spaces and hyphens, and none outside."""
    return F.trim(F.regexp_replace(F.upper(name), "[ -]+", " "))


def _part(text: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
    """Part ``part`` of a name of ``length`` characters, cut ``shift`` characters later."""
    start, end = F.floor(part * length / PARTS), F.floor((part + 1) * length / PARTS)
    return F.when(start + shift >= 0, F.substr(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _near_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``plain`` names and ``known_name`` within ``MAX_EDITS`` edits, with ``edits``.

    Names are compared only where a part of the known name stands in the other, moved by
    no more than the edits allow.
    """
    parts = known.withColumns({"length": F.length("known_name"), "part": F.explode(
        F.sequence(F.lit(0), F.lit(PARTS - 1)))}).withColumn(
        "piece", _part(F.col("known_name"), F.col("length"), F.col("part")))
    moves = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    cut = names.withColumn("length", F.explode(F.transform(moves, lambda m: F.length("plain") + m))).where(
        "length >= 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn(
        "shift", F.explode(moves)).select(
        "plain", "length", "part", _part(F.col("plain"), F.col("length"), F.col("part"), F.col("shift")).alias("piece"))
    met = cut.distinct().join(broadcast_if_small(parts), ["length", "part", "piece"])
    return met.select("plain", "known_name", "id").distinct().withColumn(
        "edits", F.levenshtein("plain", "known_name")).where(F.col("edits") <= MAX_EDITS)


def resolve_station_names(rail: DataFrame, station_dim: DataFrame, station_geo: DataFrame,
                          station_names: DataFrame) -> DataFrame:
    """One row per station name in the counts with the id it stands for and how it was
    found: 'exact' by the lookup, 'near' by the fewest edits to any known name if all
    names that near have one id, else 'none'."""
    counts = rail.groupBy("station").agg(F.count("*").alias("row_count"))
    exact = station_dim.groupBy(F.col("name_od").alias("station")).agg(F.min("id").alias("exact_id"))
    named = counts.join(broadcast_if_small(exact), "station", "left").withColumn("plain", plain_name("station"))
    known = (
        station_dim.select(plain_name("name_od").alias("known_name"), "id")
        .union(station_geo.select(plain_name("name"), "mstn_id"))
        .union(station_names.select(plain_name("name_rr"), "id")).distinct())
    near = _near_names(named.where("exact_id is null").select("plain").distinct(), known)
    best = near.groupBy("plain", "edits").agg(F.min("id").alias("id"), F.max("id").alias("other")).groupBy("plain").agg(
        F.min(F.struct("edits", "id", "other")).alias("best")).where("best.id = best.other").select("plain", "best.*")
    exactly, found = F.col("exact_id").isNotNull(), F.col("id").isNotNull()
    return named.join(best, "plain", "left").select(
        "station", F.coalesce("exact_id", "id").alias("id"),
        F.when(exactly, "exact").when(found, "near").otherwise("none").alias("match"),
        F.when(exactly, 0).otherwise(F.col("edits")).alias("edits"), "row_count")


def run_resolve_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return resolve_station_names(src.rail, src.table("station_dim"), src.table("station_geo"), src.table("station_names"))
