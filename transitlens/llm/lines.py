"""Passages that a document repeats from an earlier one, removed line by line.

Documents overlap where they share runs of lines. Every shortest run with enough
words for a block is looked up in the earliest document that holds it, so each
line of a repeated block leads to a document that has it in such a block too, and
a run in thousands of documents makes thousands of pairs, not millions. Each pair
is aligned by patience diff, and common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.llm.scans import broadcast_short_lists

# Common blocks of fewer words stay: headings, greetings and stock phrases.
MIN_BLOCK_WORDS = 10

LINES = T.StructType([T.StructField("hashes", T.ArrayType(T.LongType())),
                      T.StructField("words", T.ArrayType(T.IntegerType()))])


@F.pandas_udf(LINES)
def _lines(texts: pd.Series) -> pd.DataFrame:
    """Hash and number of words of each line; zeros for lines without words."""
    hashes, words = [], []
    for text in texts:
        lines = (text or "").encode().split(b"\n")
        counts = [len(x.split()) for x in lines]
        some = [xxhash.xxh64_intdigest(x.strip()) if n else 0 for x, n in zip(lines, counts)]
        hashes.append(np.array(some, np.uint64).view(np.int64))
        words.append(np.array(counts, np.int32))
    return pd.DataFrame({"hashes": hashes, "words": words})


def _runs(hashes: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end (exclusive) and hash of the shortest runs of at least ``least`` words
    that begin or end at each line. Lines without words are left out beforehand.

    Runs that begin at a line may all end before a block's last short lines; those
    that end at a line reach these."""
    line = hashes.view(np.uint64)
    until = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(until, until[:-1] + least)
    starts = np.searchsorted(until, until[1:] - least, side="right") - 1
    begin = np.concatenate([np.arange(len(line)), starts])
    end = np.concatenate([ends, np.arange(1, len(line) + 1)])
    whole = (begin >= 0) & (end <= len(line))
    begin, end = begin[whole], end[whole]
    keys = np.zeros(len(begin), np.uint64)
    for k in range(int((end - begin).max(initial=0))):
        on = np.flatnonzero(begin + k < end)
        mixed = (keys[on] ^ line[begin[on] + k]) * np.uint64(0x9E3779B97F4A7C15)
        keys[on] = mixed ^ (mixed >> np.uint64(32))
    return begin, end, keys.view(np.int64)


def shortest_runs(hashes: np.ndarray, words: np.ndarray, least: int = MIN_BLOCK_WORDS) -> np.ndarray:
    """Hashes of a document's distinct shortest runs of at least ``least`` words. Blank
    lines do not count."""
    some = np.flatnonzero(hashes)
    return np.unique(_runs(hashes[some], words[some], least)[2])


def _numbered(lines: np.ndarray) -> dict[tuple[int, int], int]:
    """Lines with words by hash and occurrence, in their order."""
    seen: dict[int, int] = defaultdict(int)
    places = {}
    for h in lines.tolist():
        if h:
            places[h, seen[h]] = len(places)
            seen[h] += 1
    return places


def _rising(values: list[int]) -> list[int]:
    """Positions of a longest rising run of ``values``, by patience sorting."""
    tops, piles, below = [], [], []
    for i, v in enumerate(values):
        at = bisect_left(tops, v)
        below.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[at], piles[at] = v, i
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(i)
        i = below[i]
    return run[::-1]


def common_blocks(
    earlier: np.ndarray, later: np.ndarray, words: np.ndarray, least: int = MIN_BLOCK_WORDS
) -> list[int]:
    """Lines of ``later`` in blocks of at least ``least`` words that ``earlier`` has
    too. The longest alignment comes first. If it leaves lines that also stand in
    ``earlier``, blocks that moved or that ``later`` repeats are sought by their
    shortest runs. Blank lines never divide a block."""
    old, new = _numbered(earlier), _numbered(later)
    line = np.flatnonzero(later)
    matches = [(b, old[key]) for key, b in new.items() if key in old]
    common = np.zeros(len(line), bool)
    block: list[int] = []
    last = None
    for i in [*_rising([a for _, a in matches]), None]:
        b, a = (-1, -1) if i is None else matches[i]
        if last != (b - 1, a - 1):
            if words[line[block]].sum() >= least:
                common[block] = True
            block = []
        block.append(b)
        last = (b, a)
    held = earlier[earlier != 0]
    if np.isin(later[line[~common]], held).any():
        size = dict(zip(later[line].tolist(), words[line].tolist()))  # equal lines have equal words
        known = _runs(held, np.array([size.get(h, least) for h in held.tolist()], np.int64), least)[2]
        begin, end, keys = _runs(later[line], words[line], least)
        found = np.isin(keys, known)
        depth = np.zeros(len(line) + 1, np.int64)
        np.add.at(depth, begin[found], 1)
        np.add.at(depth, end[found], -1)
        common |= np.cumsum(depth)[:-1] > 0
    return line[common].tolist()


def repeated_lines(docs: DataFrame, *, least: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``repeated``, the lines (from 0) that each
    document repeats from earlier ones, for documents that have any.

    Documents come in the order of ``doc_id`` (nulls first), then of their texts'
    hashes. Rows that repeat both are one document.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    lined = docs.where("text is not null").select(key, _lines("text").alias("x")).select(
        "doc", "x.*").dropDuplicates(["doc"]).checkpoint()

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def runs(hashes: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([shortest_runs(h, w, least) for h, w in zip(hashes, words)], dtype=object)

    held = lined.select("doc", F.explode(runs("hashes", "words")).alias("run"))
    # Dealt out anew, so that the join can split a run that very many documents hold.
    first = held.groupBy("run").agg(F.min("doc").alias("earlier"), F.count("*").alias("n")).where(
        "n > 1").repartition("run", "earlier")
    pairs = held.join(first, "run").where(F.col("doc") != F.col("earlier")).select(
        "earlier", "doc").distinct()
    both = (
        pairs.join(lined, "doc")
        .join(lined.select(F.col("doc").alias("earlier"), F.col("hashes").alias("old")), "earlier"))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def common(old: pd.Series, new: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([np.array(common_blocks(a, b, w, least), np.int32)
                          for a, b, w in zip(old, new, words)], dtype=object)

    # A filter on a deterministic result would be moved below it and align each pair twice,
    # in two Python workers a task.
    found = both.select("doc", common.asNondeterministic()("old", "hashes", "words").alias("some")).where(
        F.size("some") > 0)
    return found.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("some")))).alias(
        "repeated")).select("doc.*", "repeated")


def remove_repeated_lines(docs: DataFrame, *, least: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` without the passages that they repeat from earlier documents, and
    with ``lines_removed``, the number of lines that went.

    A document keeps its row even if no line is left. Null texts stay null. Equal
    rows get equal results. ``n_chars``, where there is one, follows the new text. A column
    named ``lines_removed`` is replaced; others stay whatever their names.
    """
    def edge(step: int) -> Column:
        """The lines that begin (-1) or end (1) a passage of neighbouring lines."""
        return F.filter("repeated", lambda x, i: ~F.get("repeated", i + step).eqNullSafe(x + step))

    found = broadcast_short_lists(repeated_lines(docs, least=least).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.size("repeated").alias("n_lines"),
        F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")).alias("passages")), "passages")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    out = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                    & (F.xxhash64("text") == F.col("found_hash")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        "passages", lambda p: i.between(p["first"], p["last"]))), "\n")
    new = {"text": kept, "n_chars": F.length(kept).cast("long")}
    removed = F.col("n_lines").isNotNull()
    return out.select(
        *[(F.when(removed, new[c]).otherwise(F.col("doc")[c]) if c in new else F.col("doc")[c]).alias(c)
          for c in docs.columns if c != "lines_removed"],
        F.coalesce("n_lines", F.lit(0)).alias("lines_removed"))


def run_remove_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its repeated passages."""
    return remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
