"""Quality rules whose thresholds follow the documents of each language and source.

Fixed cutoffs reject good texts of one language or source and keep bad ones of
another. Here mergeable quantile sketches describe how each measure is spread in
every group, and a document fails where it lies far outside its own group. A text
counts once in each group, however many copies it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.sources.readers import broadcast_if_small

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A group needs this many documents for thresholds of its own; smaller ones take
# those of their language, and small languages those of all documents.
MIN_GROUP = 100
# How many interquartile ranges beyond the quartiles a measure may lie, and the
# least range assumed, so that groups of near-equal documents stay tolerant.
FENCE = 4.0
# No group's limits lie further out than so many ranges beyond the inner quantiles of
# its language. Bad texts that differ a little each, up to a third of a language,
# move its quartiles but not these.
OUTER_FENCE = 10.0
INNER = (0.35, 0.65)
MEASURES = {"word_length": 0.25, "symbol_share": 0.01, "dup_line_share": 0.05,
            "repeat_share": 0.05}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words (a power of two) that
    occurs twice or more. Windows of 2, 4, ... words are numbered from the pairs
    of windows half as wide, so equal numbers mean equal words."""
    if len(words) <= width:
        return 0
    number: dict[bytes, int] = {}
    rank = np.array([number.setdefault(w, len(number)) for w in words])
    half = 1
    while half < width:
        pairs = rank[:-half] * (int(rank.max()) + 1) + rank[half:]
        found, rank, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(found) == len(pairs):
            return 0
        half *= 2
    edge = np.zeros(len(words) + 1, np.int64)
    again = times[rank] > 1
    edge[:len(again)] += again
    edge[width:] -= again
    return int((np.cumsum(edge)[:-1] > 0).sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The counts of one text, in the order of ``COUNTS``; zeros for null."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``text_hash``, the counts of each whole text,
    and the measures that the thresholds hold for (null without words)."""
    counts = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"), _counts("text").alias("c"))
    n_words = F.nullif("n_words", F.lit(0))
    return counts.select("doc_id", "lang", "source", "text_hash", "c.*").withColumns({
        "word_length": F.col("word_chars") / n_words,
        "symbol_share": F.col("n_symbols") / F.nullif("word_chars", F.lit(0)),
        "dup_line_share": F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)),
        "repeat_share": F.col("n_repeat_words") / n_words,
    })


def thresholds(measures: DataFrame) -> DataFrame:
    """Lowest and highest value of each measure per ``lang`` and ``source``.

    One pass sketches the distinct texts of every group; the sketches of a language,
    and of all, are merged from them. Nulls in ``lang`` or ``source`` form groups of
    their own.
    """
    sketches = measures.dropDuplicates(["lang", "source", "text_hash"]).groupBy("lang", "source").agg(
        F.count("n_words").alias("n"),
        *[F.kll_sketch_agg_double(F.coalesce(m, F.lit(0.0))).alias(m) for m in MEASURES]
    ).checkpoint()

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def named(df: DataFrame, end: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c + end) for c in df.columns])

    levels = named(sketches, "_0").join(
        named(merged("lang"), "_1"), F.col("lang_0").eqNullSafe(F.col("lang_1")))
    overall = merged().first()

    def limits(sketch: F.Column, quantiles: tuple[float, float], least: float, ranges: float) -> list[F.Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in quantiles)
        spread = F.greatest(high - low, F.lit(least)) * ranges
        return [low - spread, high + spread]

    def fence(m: str, least: float) -> list[F.Column]:
        wider = F.when(F.col("n_1") >= MIN_GROUP, F.col(m + "_1")).otherwise(F.lit(overall[m]))
        chosen = F.when(F.col("n_0") >= MIN_GROUP, F.col(m + "_0")).otherwise(wider)
        low, high = limits(chosen, (0.25, 0.75), least, FENCE)
        lowest, highest = limits(wider, INNER, least, OUTER_FENCE)
        return [F.greatest(low, lowest).alias(m + "_min"), F.least(high, highest).alias(m + "_max")]

    return levels.select(
        F.col("lang_0").alias("group_lang"), F.col("source_0").alias("group_source"),
        *[c for m, least in MEASURES.items() for c in fence(m, least)])


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their words
    in repeated windows. ``kept`` is false for these, and where a measure lies
    beyond the thresholds of the document's language and source. Null and empty
    texts have no words and fail. Repeated rows are judged alike.
    """
    measures = measured(docs).checkpoint()
    limits = broadcast_if_small(thresholds(measures))
    out = measures.join(
        limits, F.col("lang").eqNullSafe(F.col("group_lang"))
        & F.col("source").eqNullSafe(F.col("group_source")), "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = [F.col(m).between(F.col(m + "_min"), F.col(m + "_max")) for m in MEASURES]
    kept = ~base_failed
    for test in within:
        kept = kept & F.coalesce(test, F.lit(True))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), kept.alias("kept"), *MEASURES)


def run_judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
