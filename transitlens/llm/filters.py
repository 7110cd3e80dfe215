"""What a chain of filters removes in every order in which it can run.

A document is reduced to the set of filters that it fails, and documents are counted
by that set. A Gray-code walk over all subsets of filters then toggles one filter at
a time: every cell keeps the number of active filters that it fails, and the running
total of survivors changes only where that number leaves or reaches zero. With
the survivors of every subset stored, each step of each order is a difference.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# What is counted of documents: all, the good ones and the toxic ones.
COUNTS = ["documents", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def survivors(cells: dict[int, tuple[int, ...]], filters: int) -> list[tuple[int, ...]]:
    """For every subset of filters, as bits, the totals of the cells that fail none of
    it. ``cells`` has counts by the set of failed filters."""
    failures = dict.fromkeys(cells, 0)
    alive = [sum(c) for c in zip(*cells.values())]
    states = [tuple(alive)] * (1 << filters)
    active = 0
    for step in range(1, 1 << filters):
        toggled = step & -step  # the bit in which this Gray code differs from the last
        active ^= toggled
        change = 1 if active & toggled else -1
        for cell, counts in cells.items():
            if cell & toggled:
                failures[cell] += change
                if failures[cell] == (change > 0):  # it fails its first filter, or none any more
                    alive = [a - change * c for a, c in zip(alive, counts)]
        states[active] = tuple(alive)
    return states


def steps(part: str, cells: dict[int, tuple[int, ...]], names: str) -> Iterator[tuple]:
    """The rows of one part: each step of each order of the filters ``names``."""
    states = survivors(cells, len(names))
    total = states[0][0]
    bits = {f: 1 << i for i, f in enumerate(names)}
    failing = {f: total - states[bits[f]][0] for f in names}
    unique = {f: cells.get(bits[f], (0,))[0] for f in names}
    rows, shapley = [], dict.fromkeys(names, 0)
    for order in itertools.permutations(names):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | bits[f]
            removed, good, toxic = (a - b for a, b in zip(states[before], states[after]))
            shapley[f] += removed
            rows.append((f, "".join(order), step, states[after][0], removed, good, toxic))
            before = after
    for f, order, step, kept, removed, good, toxic in rows:
        yield (part, order, step, kept, removed, failing[f] - removed, unique[f], good, toxic, shapley[f])


def audit_filters(failed: DataFrame, names: str) -> DataFrame:
    """Per ``part`` and order of the filters ``names`` (a letter each), what every step
    keeps and removes.

    ``failed`` has ``part``, ``failed`` (the bits of the filters that the documents fail,
    the first letter's lowest) and the counts ``documents``, ``good`` and ``toxic``.
    A null part counts as an empty one. Without rows there are no parts.
    """
    cells = failed.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        *[F.sum(c).alias(c) for c in COUNTS])

    def walk(frame: pd.DataFrame) -> pd.DataFrame:
        counts = {int(f): tuple(map(int, c)) for f, *c in frame[["failed", *COUNTS]].itertuples(index=False)}
        rows = steps(frame["part"].iloc[0], counts, names)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])

    return cells.groupBy("part").applyInPandas(walk, STEPS)


def failed_filters(docs: DataFrame, labels: DataFrame, tests: list[Column]) -> DataFrame:
    """Documents counted by ``part`` (their language) and failed filters: ``tests`` on
    ``text`` and ``words``, and last that a document with a smaller ``doc_id`` has the
    same text.

    Copies fail the same tests, so they are counted before they are compared, and only
    the count that holds the smallest id has a document that passes the last filter. A
    null text counts as empty. Documents without a row in ``labels`` are neither good
    nor toxic.
    """
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    words = F.filter(F.split("text", WHITE_SPACE), lambda w: w != "")
    bits = [F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)]
    marked = text.withColumn("words", words).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("same_text"), sum(bits, F.lit(0)).alias("failed"))
    known = labels.select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"),
                          (F.col("toxic") == 1).alias("toxic"))
    kind = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    groups = marked.join(known, F.col("doc_id") == F.col("labelled"), "left").groupBy(
        "same_text", "part", "failed", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    first = F.when(F.col("least") == F.min("least").over(Window.partitionBy("same_text")), 1).otherwise(0)
    split = groups.withColumn("first", first).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("first").alias("n")),
        F.struct((F.col("failed") + (1 << len(tests))).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
    )).alias("x")).where("x.n > 0")
    return split.groupBy("part", "x.failed").agg(
        F.sum("x.n").alias("documents"),
        *[F.sum(F.when(F.col(c), F.col("x.n")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def run_audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove in each of their 120 orders, per language: short texts
    (A), repetitive ones (B), many capitals (C), odd symbols (D) and copies (E)."""
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    tests = [
        words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length("text"),
        F.col("text").rlike(SYMBOLS),
    ]
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(failed_filters(docs, labels, tests), "ABCDE")
