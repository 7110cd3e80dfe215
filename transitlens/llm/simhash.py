"""Near-duplicate documents: 64-bit fingerprints that differ in few bits.

Two fingerprints with at most four differing bits agree on at least two of six
bit blocks. Those shared masked patterns are the upper nodes of the index.
Below each, fingerprints lie in Gray order, so that neighbours share most bits;
every node keeps the bits its members have in common, and a search drops a whole
node once the differences on such bits exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.linking import components, join_links, runs, split_large_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 6
# Children of an index node, and the size up to which a group is compared row by row.
FAN_OUT = 8
SMALL_GROUP = 32
CHUNK = 65_536


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero without words."""
    words = (text or "").encode().lower().split()  # bytes lower-case A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    first, last = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        some = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                for a, b in zip(first[at:at + CHUNK], last[at:at + CHUNK])]
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    set_bits = np.packbits(2 * ones > len(first), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` over shingles of ``width`` words."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(text)


def gray_rank(code: Column) -> Column:
    """The place of ``code`` in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def masks(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """Every choice of ``blocks - max_bits`` bit blocks, as signed 64-bit masks:
    two codes that differ in ``max_bits`` bits agree under at least one."""
    if max_bits >= blocks:
        blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _near_in_group(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near codes of one group, given in Gray order."""
    label = np.arange(len(codes))
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, shared = levels[-1]
        at = np.arange(0, len(pattern), FAN_OUT)
        all_set = np.bitwise_and.reduceat(pattern, at)
        any_set = np.bitwise_or.reduceat(pattern, at)
        same = np.bitwise_and.reduceat(shared, at) & ~(all_set ^ any_set)
        levels.append((all_set & same, same))
    top = len(levels[-1][0])
    a, b = np.triu_indices(top)
    todo = [(len(levels) - 1, a, b)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > CHUNK:
            todo += [(level, a[i:i + CHUNK], b[i:i + CHUNK]) for i in range(0, len(a), CHUNK)]
            continue
        pattern, shared = levels[level]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b])
        a, b = a[apart <= max_bits], b[apart <= max_bits]
        if level == 0:
            join_links(label, a, b)
        elif len(a):
            below = len(levels[level - 1][0])
            step = np.arange(FAN_OUT)
            x = np.broadcast_to((a * FAN_OUT)[:, None, None] + step[:, None],
                                (len(a), FAN_OUT, FAN_OUT)).ravel()
            y = np.broadcast_to((b * FAN_OUT)[:, None, None] + step[None, :],
                                (len(b), FAN_OUT, FAN_OUT)).ravel()
            real = (x < below) & (y < below) & (x <= y)
            todo.append((level - 1, x[real], y[real]))
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def _near(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links within groups that start at ``starts`` of ``codes``."""
    ends = np.append(starts[1:], len(codes))
    sizes = ends - starts
    for s, e in zip(starts[sizes > SMALL_GROUP].tolist(), ends[sizes > SMALL_GROUP].tolist()):
        yield _near_in_group(codes[s:e], max_bits)
    small = sizes <= SMALL_GROUP
    end_of = np.repeat(np.where(small, ends, 0), sizes)
    at = np.flatnonzero(end_of)
    for step in range(1, SMALL_GROUP):
        at = at[at + step < end_of[at]]
        if not len(at):
            break
        near = np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits
        yield codes[at[near]], codes[at[near] + step]


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``fingerprint`` values
    with at most ``max_bits`` differing bits, directly or through others."""
    keyed = codes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern"))
        for i, m in enumerate(masks(max_bits))])).alias("k")).select("fingerprint", "k.*")
    grouped = split_large_groups(keyed, ["mask", "pattern"], "fingerprint").drop("own")
    keys = ["mask", "pattern", "part_a", "part_b"]
    ordered = grouped.repartition(*keys).sortWithinPartitions(
        *keys, gray_rank(F.col("fingerprint")))

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in runs(frames, keys):
            values = frame["fingerprint"].to_numpy().view(np.uint64)
            for a, b in _near(values, starts, max_bits):
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return ordered.mapInPandas(links, "a long, b long")


def link_near_duplicates(
    docs: DataFrame, *, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed), ``component_id``, ``text_hash`` and
    ``first`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    a component is all that links reach, named by its smallest ``doc_id``. Texts
    that are null, empty or blank have fingerprint zero and are linked like any
    other. Repeated rows share a component. Rows with a null ``doc_id`` are
    linked too; a component of such rows alone has a null id. ``first`` marks the
    document with the smallest id, and among its texts that with the least hash.
    """
    marked = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        fingerprints(F.col("text"), width).alias("fingerprint")).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    codes = marked.groupBy("fingerprint").agg(F.min(row).alias("least")).checkpoint()
    found = components(near_links(codes, max_bits))
    rooted = codes.join(found, codes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # Dealt out anew, so that the join can split the root of a very large component.
    named = rooted.groupBy("root").agg(F.min("least").alias("component")).repartition("root", "component")
    by_code = rooted.join(named, "root").select("fingerprint", "component")
    return marked.join(by_code, "fingerprint").select(
        "doc_id", "fingerprint", F.col("component.doc_id").alias("component_id"), "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("component.doc_id"))
         & (F.col("text_hash") == F.col("component.text_hash"))).alias("first"))


def keep_one_of_each_group(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that come first in their component, each once. Columns stay
    whatever their names."""
    first = link_near_duplicates(docs, **options).where("first").select(
        F.struct("doc_id", "text_hash").alias("kept_row")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"),
                        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("kept_row"))
    return keyed.join(first, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select("doc.*")


def run_link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and near-duplicate component."""
    found = link_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
