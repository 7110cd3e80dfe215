"""Helpers for operators that link similar rows: groups, links and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one group that a task compares with each other; larger groups are cut
# into parts of about this size, and every two parts meet in a task of their own.
PART_ROWS = 4096


def split_large_groups(
    rows: DataFrame, keys: list[str], by: str, part_rows: int = PART_ROWS
) -> DataFrame:
    """``rows`` with ``part_a`` and ``part_b``: rows of a group that share both are
    to be compared, and every two rows of a group share them at least once.

    Most groups have one part. A larger one is dealt into parts by the hash of
    column ``by``, and each row is repeated for every part it must meet; ``own`` is
    the part it was dealt to.
    """
    large = (
        rows.groupBy(*keys).count().where(F.col("count") > part_rows)
        .select(*[F.col(k).alias(f"large_{k}") for k in keys],
                F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    )
    match = [rows[k] == large[f"large_{k}"] for k in keys]
    own = F.pmod(F.xxhash64(by), F.col("parts")).cast("int")
    return (
        rows.join(large, match, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select(*rows.columns, own.alias("own"),
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(*rows.columns, "own", F.least("own", "other").alias("part_a"),
                F.greatest("own", "other").alias("part_b"))
    )


def runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of rows sorted by ``keys``, cut anew so that none divides a group,
    each with the positions at which its groups start."""
    held: list[pd.DataFrame] = []

    def starts(frame: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(frame), bool)
        new[0] = True
        for k in keys:
            values = frame[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for frame in frames:
        if not len(frame):
            continue
        last = starts(frame)[-1]
        if held and all(held[-1][k].iloc[-1] == frame[k].iloc[0] for k in keys) and last == 0:
            held.append(frame)
            continue
        whole = pd.concat([*held, frame], ignore_index=True)
        at = starts(whole)
        if len(at) > 1:
            yield whole.iloc[:at[-1]], at[:-1]
        held = [whole.iloc[at[-1]:]]
    if held:
        whole = pd.concat(held, ignore_index=True)
        yield whole, starts(whole)


def join_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows linked by (a, b) the smallest label among them, in place."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        if not len(a):
            return
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for links (a, b) of longs.

    Each round hangs the larger neighbours of every node, and then all of its
    smaller ones, below the smallest it knows, which leaves stars after about as
    many rounds as the logarithm of the longest chain. Rounds are written to the
    shared checkpoint folder, so a lost executor costs no earlier round.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
            "a > b").distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def below_least(df: DataFrame) -> DataFrame:
        least = df.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return df.join(least, "a")

    tree = ordered(links).checkpoint()
    before = mark(tree)
    while before[0]:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = ordered(below_least(both).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")))
        tree = ordered(below_least(larger).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.*")).checkpoint()
        now = mark(tree)
        if now == before:
            break
        before = now
    roots = tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
