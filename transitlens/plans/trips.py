"""Trips between stations, estimated from how many people enter and leave at each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.joins import with_station_id
from transitlens.plans.rail import rail_boardings, rail_study_rows
from transitlens.sources.readers import Sources

WEIGHTS = "yearmo int, id string, from_weight double, to_weight double, days long"


def trip_weights(boardings: np.ndarray, exits: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights p and q such that p[i] * q[j], for i other than j, adds up to the boardings
    of each i and the exits of each j. Both totals are equal. None if one station's
    boardings and exits reach the total, as no such table exists then.

    With p and q scaled to the same sum s, station i has p * (s - q) = boardings and
    q * (s - p) = exits, a quadratic equation in p. What remains is to find the s at
    which the p add up to s. They are the smaller solutions, but for the largest station
    where it takes part in most trips.
    """
    if not boardings.sum() > 0 or (boardings + exits).max() >= boardings.sum():
        return None
    roots = np.sqrt(boardings) + np.sqrt(exits)
    largest, least = int(roots.argmax()), roots.max()

    def weights(s: float, upper: bool) -> np.ndarray:
        middle = s + (boardings - exits) / s
        root = np.sqrt(np.maximum(middle**2 - 4 * boardings, 0))
        p = 2 * boardings / (middle + root)
        if upper:
            p[largest] = (middle[largest] + root[largest]) / 2
        return p

    upper = weights(least, False).sum() < least
    low, high = least, 2 * least
    while (weights(high, upper).sum() < high) == upper:
        low, high = high, 2 * high
    for _ in range(200):
        s = (low + high) / 2
        low, high = (s, high) if (weights(s, upper).sum() < s) == upper else (low, s)
    p = weights(high, upper)
    return p, exits / (high - p)


def _weights_of_month(stations: pd.DataFrame) -> pd.DataFrame:
    boardings, exits = (stations[c].to_numpy(float) for c in ("boardings", "exits"))
    found = trip_weights(boardings, exits * (boardings.sum() / exits.sum())) if exits.sum() > 0 else None
    if found is None:
        return stations.iloc[:0].assign(from_weight=0.0, to_weight=0.0)[["yearmo", "id", "from_weight", "to_weight", "days"]]
    return stations.assign(from_weight=found[0], to_weight=found[1])[["yearmo", "id", "from_weight", "to_weight", "days"]]


def station_trip_table(rail: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Average trips a study weekday between every two stations, per month.

    Counts are summed up per station first; a month has as many rows then as there are
    stations. Exits are scaled to the month's boardings.
    """
    rows = with_station_id(rail_study_rows(rail), station_dim).where("id is not null")
    days = rows.groupBy("yearmo").agg(F.count_distinct("dateday").alias("days"))
    stations = rows.groupBy("yearmo", "id").agg(
        F.coalesce(F.sum(rail_boardings()), F.lit(0)).alias("boardings"),
        F.coalesce(F.sum("exit_cnt"), F.lit(0)).alias("exits")).join(days, "yearmo")
    weights = stations.groupBy("yearmo").applyInPandas(_weights_of_month, WEIGHTS)
    start = weights.where("from_weight > 0").select("yearmo", F.col("id").alias("from_id"), "from_weight", "days")
    end = weights.where("to_weight > 0").select("yearmo", F.col("id").alias("to_id"), "to_weight")
    return start.join(end, "yearmo").where("from_id <> to_id").select(
        "yearmo", "from_id", "to_id", (F.col("from_weight") * F.col("to_weight") / F.col("days")).alias("trips"))


def run_station_trip_table(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return station_trip_table(src.rail, src.station_dim)
