"""Near-duplicate vectors, found through spherical caps that they share.

A filter is a direction in space, made of one short code word for each block of
coordinates. A vector belongs to every filter whose direction it is close
enough to, and near vectors share several. Only vectors of a common filter are
compared, and their cosine decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.linking import components, join_links, runs, split_large_groups

MIN_COSINE = 0.98
# Each of CODES independent codes cuts the coordinates into BLOCKS blocks with WORDS
# code words each, which makes WORDS ** BLOCKS filters. A vector belongs to those
# whose direction has a cosine of at least CAP with it: about thirty in 64
# dimensions. In tests on clustered vectors this found every near pair.
CODES = 8
BLOCKS = 2
WORDS = 256
CAP = 0.46
CAP_DIMENSIONS = 64
SEED = 11
# Vectors of one filter that a task compares at once, and words of bits that it reads at once.
GROUP_ROWS = 2048
READ_WORDS = 1 << 22


@functools.lru_cache(maxsize=4)
def code_words(dimensions: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code a random rotation, which spreads vectors evenly over the blocks,
    and the unit code words of each block (blocks x words x coordinates). Short vectors
    are turned into a space of ``CAP_DIMENSIONS``, in which they keep their cosines and
    meet as many filters as longer ones."""
    rng = np.random.default_rng([SEED, dimensions])
    width = -(-max(dimensions, CAP_DIMENSIONS) // BLOCKS)
    out = []
    for _ in range(CODES):
        turn = np.linalg.qr(rng.normal(size=(width * BLOCKS, width * BLOCKS)))[0][:dimensions]
        words = rng.normal(size=(BLOCKS, WORDS, width))
        out.append((turn, words / np.linalg.norm(words, axis=2, keepdims=True)))
    return out


def filters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter), by row, for every filter that the unit ``vectors`` belong to.

    Sums over blocks are built block by block; a beginning that even the best
    remaining words cannot lift over the threshold is dropped.
    """
    # Cosines with random directions shrink with the root of the dimensions.
    least = CAP * np.sqrt(BLOCKS * CAP_DIMENSIONS / max(vectors.shape[1], CAP_DIMENSIONS))
    rows, names = [], []
    for number, (turn, words) in enumerate(code_words(vectors.shape[1])):
        blocks = (vectors @ turn).reshape(len(vectors), BLOCKS, -1)
        fit = np.einsum("nbw,bkw->bnk", blocks, words, optimize=True)
        best = fit.max(axis=2)
        row, name, total = np.arange(len(vectors)), np.full(len(vectors), number), np.zeros(len(vectors))
        for b in range(BLOCKS):
            sums = total[:, None] + fit[b, row]
            at, word = np.nonzero(sums + best[b + 1:, row].sum(axis=0)[:, None] >= least)
            row, name, total = row[at], name[at] * WORDS + word, sums[at, word]
        rows.append(row)
        names.append(name)
    row, name = np.concatenate(rows), np.concatenate(names)
    order = np.argsort(row, kind="stable")
    return row[order], name[order]


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(r, np.float64) for r in rows])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of large components overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _filters(rows: pd.Series) -> pd.Series:
    out: list = [None] * len(rows)
    sizes = rows.map(len).to_numpy()
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for some in np.array_split(same, -(-len(same) // 1000)):
            row, name = filters(_unit(rows.iloc[some]))
            for i, names in zip(some, np.split(name, np.searchsorted(row, np.arange(1, len(some))))):
                out[i] = names
    return pd.Series(out, dtype=object)


def _met_before(members: list[np.ndarray], current: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows ``i`` and ``j`` also share a filter that comes before ``current``."""
    earlier = [m[m < current] for m in members]
    row = np.repeat(np.arange(len(earlier)), [len(m) for m in earlier])
    names, at = np.unique(np.concatenate(earlier), return_inverse=True)
    bits = np.zeros((len(earlier), 1 + len(names) // 64), np.uint64)
    np.bitwise_or.at(bits, (row, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
    step = 1 + READ_WORDS // bits.shape[1]
    return np.concatenate([(bits[i[k:k + step]] & bits[j[k:k + step]]).any(axis=1) for k in range(0, len(i), step)])


def near_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links (a, b) that connect every two of ``node`` with equal ``label`` and ``size``
    whose ``vector`` cosine is at least ``min_cosine``, directly or through others.

    Each node has a row for every filter in which it was linked, with ``others``, the
    ``copies`` of the nodes linked to it there. A pair counts only in the first of
    the ``filters`` that it shares, so the sum over a node's rows is exact, and no list
    of pairs is written. Nodes must be unique.
    """
    keys = ["label", "size", "filter"]
    member = vectors.select("node", "label", "size", F.explode("filters").alias("filter"))
    shared = member.groupBy(*keys).count().where("count > 1").drop("count")
    grouped = split_large_groups(member.join(shared, keys).select("node", *keys), keys, "node", GROUP_ROWS)
    sorted_keys = [*keys, "part_a", "part_b"]
    ordered = grouped.join(vectors.select("node", "vector", "filters", "copies"), "node").repartition(
        *sorted_keys).sortWithinPartitions(*sorted_keys)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in runs(frames, sorted_keys):
            nodes, copies, part = (frame[c].to_numpy() for c in ("node", "copies", "own"))
            two_parts = (frame["part_a"] != frame["part_b"]).to_numpy()
            names, found = frame["filter"].to_numpy(), []
            for s, e in zip(starts, [*starts[1:], len(frame)]):
                unit = _unit(frame["vector"].iloc[s:e])
                near = np.triu(unit @ unit.T >= min_cosine, 1)
                if two_parts[s]:  # each part is also compared on its own
                    near &= part[s:e, None] != part[None, s:e]
                i, j = np.nonzero(near)
                if len(i):
                    first = ~_met_before(list(frame["filters"].iloc[s:e]), names[s], i, j)
                    i, j = i[first], j[first]
                if len(i):
                    others = np.bincount(i, copies[s + j], e - s) + np.bincount(j, copies[s + i], e - s)
                    root = np.arange(e - s)
                    join_links(root, i, j)
                    linked = np.flatnonzero(others)
                    found.append(pd.DataFrame({
                        "a": nodes[s + linked], "b": nodes[s + root[linked]], "others": others[linked].astype(np.int64)}))
            if found:
                yield pd.concat(found)

    return ordered.mapInPandas(compare, "a long, b long, others long")


def link_near_vectors(vectors: DataFrame, *, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal ``label`` are linked if their cosine is at least
    ``min_cosine``. ``n_links`` counts other rows linked directly; a component is
    all that links reach, named by its smallest ``vec_id``, whose row is kept.
    Equal vectors are compared once and counted as often as they stand. Rows
    without a label, and vectors that are null, empty or zero or hold null or
    non-finite components, link with nothing and are components of their own.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(
        finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.where(usable)
    key = F.xxhash64("label", "embedding")
    distinct = good.groupBy("label", F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select(
        F.xxhash64("label", "vector").alias("node"), "label", F.size("vector").alias("size"),
        "vector", "first_id", "copies", _filters("vector").alias("filters")).checkpoint()
    links = near_links(distinct, min_cosine).checkpoint()
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("others").alias("others"))
    found = components(links)
    rooted = distinct.select("node", "first_id", "copies").join(others, "node", "left").join(
        found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Dealt out anew, so that the join can split the root of a very large component.
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).repartition("root", "component_id")
    by_node = rooted.join(least, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.select("vec_id", F.when(usable, key).alias("node")).join(by_node, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_link_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and components of all vectors."""
    return link_near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
