"""Log-probabilities of texts under an n-gram model kept in a compact trie.

Words, pairs and triples are counted in every training text. Counts are merged by
shard, and each shard becomes a part of the trie: sorted contexts and the monotone
pointers to their successors in Elias-Fano code, the successors' ids, and their
quantised counts.
The parts are files in the shared folder, which scoring tasks map into memory, so
the model may outgrow any task's memory and is never sent around.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.writers import shared_folder

# Words are known by their whole hash; a pair or triple by half a hash of what comes
# before and half of the last word's, so that even after a word with a million
# successors few unseen ones pass for known.
WORD_BITS, CONTEXT_BITS, NEXT_BITS = 64, 32, 32
END = 0  # the id of a text's end, which is also what comes before its first word

# Added to every word's count, so that unseen words have a probability.
ADDED = 0.1
# How many observations the probability after a shorter context weighs against those
# after a longer one.
PRIOR = 3.0
# Steps of the quantised logarithm: counts are kept within 2%.
STEP = 0.04 * np.log10(np.e)
# Tokens counted, and tokens scored, at once.
CHUNK_TOKENS = 6_000_000
SCORED_TOKENS = 500_000
# Bytes of text whose counts make one shard, which one task sorts.
SHARD_BYTES = 32 << 20


def token_ids(text: str | None) -> np.ndarray:
    """The ids of a text's words, in lower case, and of its end."""
    words = (text or "").encode().lower().split()
    ids = np.zeros(len(words) + 1, np.uint64)
    ids[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return ids


MIXER = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray) -> np.ndarray:
    """An even spread, also of keys that begin alike."""
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(MIXER)


def unmixed(keys: np.ndarray) -> np.ndarray:
    """The keys that ``mixed`` made these of."""
    keys = keys * np.uint64(pow(MIXER, -1, 1 << 64))
    return keys ^ (keys >> np.uint64(29)) ^ (keys >> np.uint64(58))


def _after(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return ((context >> np.uint64(64 - CONTEXT_BITS)) << np.uint64(NEXT_BITS)) | (ids >> np.uint64(64 - NEXT_BITS))


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """Each token after the one before it, the first after an end."""
    return _after(np.concatenate([np.array([END], np.uint64), ids[:-1]]), ids)


def triple_keys(ids: np.ndarray) -> np.ndarray:
    """Each token but the first after the pair that ends before it."""
    return _after(mixed(pair_keys(ids)[:-1]), ids[1:])


KEYS = {"words": lambda ids: ids, "pairs": pair_keys, "triples": triple_keys}


def shard_of(mixed_keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of mixed keys, so sorted keys stay close together in each."""
    return (((mixed_keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts, small: as differences, with bytes of equal weight together."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    planes = np.concatenate([x.view(np.uint8).reshape(len(keys), -1).T for x in (gaps, counts.astype(np.uint32))])
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, 12 * n, codec="zstd"), np.uint8).reshape(12, n)
    gaps, counts = (np.ascontiguousarray(x.T).view(kind).ravel() for x, kind in (
        (planes[:8], np.uint64), (planes[8:], np.uint32)))
    return np.cumsum(gaps, dtype=np.uint64), counts


class Monotone:
    """Rising numbers in Elias-Fano code: low bits as they are, high bits in unary.

    ``parts`` are arrays that may lie in mapped files. A one stands for each
    number and a zero ends each value of the high bits, so the place of a zero
    tells how many numbers are smaller. ``get`` needs ``ones`` and ``find`` needs
    ``zeros``; the other may be left out.
    """

    NAMES = ("shift", "low", "bits", "ones", "zeros")

    def __init__(self, parts: dict[str, np.ndarray]):
        self.shift = np.uint64(parts["shift"][0])
        self.low, self.bits, self.ones, self.zeros = (parts.get(n) for n in self.NAMES[1:])

    @classmethod
    def parts(cls, values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
        shift = next(s for s in (0, 8, 16, 32, 48) if s == 48 or universe >> s <= 8 * len(values) + 64)
        high = (values >> np.uint64(shift)).astype(np.int64)
        flags = np.zeros(-(-(len(values) + (universe >> shift) + 2) // 64) * 64, np.uint8)
        flags[high + np.arange(len(values))] = 1
        bits = np.packbits(flags, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32, 48: np.uint64}[shift]
        low = (values & np.uint64((1 << shift) - 1)).astype(kind) if shift else np.zeros(0, kind)
        return {"shift": np.array([shift], np.uint8), "low": low, "bits": bits, "ones": ones.astype(np.uint32),
                "zeros": (64 * np.arange(len(ones)) - ones).astype(np.uint32)}

    def _place(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Where the k-th one or zero stands."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k.astype(before.dtype), side="right") - 1
        left = k - before[word]
        bits = self.bits[word] if ones else ~self.bits[word]
        at = np.zeros(len(k), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((bits >> at) & np.uint64((1 << half) - 1))
            further = left >= count
            left = left - np.where(further, count, 0)
            at += np.where(further, np.uint64(half), np.uint64(0))
        return 64 * word + at.astype(np.int64)

    def get(self, i: np.ndarray) -> np.ndarray:
        high = (self._place(i, True) - i).astype(np.uint64) << self.shift
        return high | self.low[i] if self.shift else high

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high = (values >> self.shift).astype(np.int64)
        end = self._place(high, False) - high
        start = np.where(high > 0, self._place(np.maximum(high - 1, 0), False) - high + 1, 0)
        if not self.shift:
            return np.where(start < end, start, -1)
        return search(self.low, start, end, (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype))


def search(ids: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands in its own sorted range of ``ids``, or -1."""
    if not len(ids):
        return np.full(len(wanted), -1)
    low, high = start.copy(), end.copy()
    while (low < high).any():
        middle = (low + high) // 2
        less = (ids[np.minimum(middle, len(ids) - 1)] < wanted) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    found = (low < end) & (ids[np.minimum(low, len(ids) - 1)] == wanted)
    return np.where(found, low, -1)


def _stored(name: str, values: np.ndarray, universe: int, unread: str) -> dict[str, np.ndarray]:
    return {f"{name}-{n}": x for n, x in Monotone.parts(values, universe).items() if n != unread}


def _word_level(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    return {"counts": counts.astype(np.min_scalar_type(counts.max(initial=0)))} | _stored(
        "words", keys, 1 << WORD_BITS, "ones")


def _successor_level(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    context = keys >> np.uint64(NEXT_BITS)
    contexts, first = np.unique(context, return_index=True)
    pointers = np.append(first, len(keys)).astype(np.uint64)
    # Most pairs and triples occur once, so counts are kept for the others alone. The
    # last one, a single occurrence, is that of all which are not listed (place -1).
    repeated = np.flatnonzero(counts > 1)
    quantised = np.minimum(np.rint(np.log10(np.append(counts[repeated], 1)) / STEP), np.iinfo(np.uint16).max)
    return ({"next": (keys & np.uint64((1 << NEXT_BITS) - 1)).astype(np.uint32),
             "quantised": quantised.astype(np.uint8 if quantised.max() < 256 else np.uint16)}
            | _stored("contexts", contexts, 1 << CONTEXT_BITS, "ones")
            | _stored("pointers", pointers, len(keys), "zeros")
            | _stored("repeated", repeated.astype(np.uint64), len(keys), "ones"))


LEVELS = {"words": _word_level, "pairs": _successor_level, "triples": _successor_level}


def _save(folder: str, arrays: dict[str, np.ndarray]) -> None:
    """Written under another name first: a task that is run again replaces whole files."""
    os.makedirs(folder, exist_ok=True)
    for name, x in arrays.items():
        part = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with open(part, "wb") as out:
            np.save(out, x)
        os.replace(part, f"{folder}/{name}.npy")


class Trie:
    """The mapped levels of a model, for one worker."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.open = functools.lru_cache(maxsize=None)(self._open)

    def _open(self, level: str, shard: int) -> dict:
        folder = f"{self.folder}/{level}-{shard}"
        parts = {f[:-4]: np.load(f"{folder}/{f}", mmap_mode="r") for f in os.listdir(folder) if f[0] != "."}
        lists = {n.split("-")[0] for n in parts if "-" in n}
        return {n: x for n, x in parts.items() if "-" not in n} | {
            n: Monotone({k: parts[f"{n}-{k}"] for k in Monotone.NAMES if f"{n}-{k}" in parts}) for n in lists}

    def counts(self, level: str, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted, distinct ``keys`` was seen in training."""
        out = np.zeros(len(keys))
        shard = shard_of(mixed(keys), self.shards)
        order = np.argsort(shard, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(keys) else []:
            part = self.open(level, int(shard[own[0]]))
            if len(part["counts" if level == "words" else "next"]):
                out[own] = (self._words if level == "words" else self._successors)(part, keys[own])
        return out

    @staticmethod
    def _words(part: dict, keys: np.ndarray) -> np.ndarray:
        at = part["words"].find(keys)
        return np.where(at >= 0, part["counts"][np.maximum(at, 0)], 0)

    @staticmethod
    def _successors(part: dict, keys: np.ndarray) -> np.ndarray:
        contexts, of = np.unique(keys >> np.uint64(NEXT_BITS), return_inverse=True)
        at = part["contexts"].find(contexts)
        known = np.maximum(at, 0)
        start = part["pointers"].get(known).astype(np.int64)
        end = np.where(at >= 0, part["pointers"].get(known + 1).astype(np.int64), start)
        wanted = (keys & np.uint64((1 << NEXT_BITS) - 1)).astype(np.uint32)
        found = search(part["next"], start[of], end[of], wanted)
        count = part["quantised"][part["repeated"].find(np.maximum(found, 0).astype(np.uint64))]
        return np.where(found >= 0, 10 ** (count * STEP), 0)


@functools.lru_cache(maxsize=1)
def _trie(folder: str, shards: int) -> Trie:
    return Trie(folder, shards)


@dataclass(frozen=True)
class Model:
    """Where a model lies, and how many tokens and distinct tokens it has seen."""

    folder: str
    shards: int
    tokens: int
    distinct: int


def local_path(folder: str) -> str:
    """A shared folder as a path that files can be mapped from."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{folder} cannot be mapped into memory; name a folder mounted on every machine")
    return unquote(url.path)


def learn(texts: DataFrame, folder: str | None = None) -> Model:
    """A model of all rows of ``texts`` (column ``text``; null counts as empty).

    ``folder`` must be a mounted folder that every machine shares; a new one
    under the session's shared folder by default. Each task merges its own counts
    before they are shuffled, packed by shard, and one task per shard writes that
    part of the trie, also where it stays empty: a part that scoring does not find is
    an error.
    """
    spark = texts.sparkSession
    folder = local_path(folder or f"{shared_folder(spark)}/ngrams-{uuid.uuid4().hex[:12]}")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def packed() -> pd.DataFrame:
            rows = []
            for level, of in KEYS.items():
                keys, counts = np.unique(mixed(np.concatenate([of(x) for x in held])), return_counts=True)
                shard = shard_of(keys, shards)
                cuts = np.flatnonzero(np.diff(shard)) + 1
                rows += [(level, int(s[0]), len(k), pack(k, c)) for s, k, c in zip(
                    np.split(shard, cuts), np.split(keys, cuts), np.split(counts, cuts)) if len(k)]
            return pd.DataFrame(rows, columns=["level", "shard", "n", "packed"])

        for frame in frames:
            for text in frame["text"]:
                held.append(token_ids(text))
                size += len(held[-1])
                if size >= CHUNK_TOKENS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def build(group: pd.DataFrame) -> pd.DataFrame:
        level, shard = group["level"].iloc[0], int(group["shard"].iloc[0])
        parts = [unpack(x, n) for x, n in zip(group["packed"], group["n"]) if n]
        keys, counts = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.uint32))
        if parts:
            keys = unmixed(keys)
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            keys, counts = keys[first], np.add.reduceat(counts, first)
        _save(f"{folder}/{level}-{shard}", LEVELS[level](keys, counts))
        return pd.DataFrame({"level": [level], "tokens": [int(counts.sum())], "distinct": [len(keys)]})

    every = spark.range(shards).select(
        F.explode(F.array(*map(F.lit, LEVELS))).alias("level"), F.col("id").cast("int").alias("shard"),
        F.lit(0).alias("n"), F.lit(b"").alias("packed"))
    counted = texts.select("text").mapInPandas(count, "level string, shard int, n int, packed binary")
    built = counted.unionByName(every).groupBy("level", "shard").applyInPandas(build, "level string, tokens long, distinct long")
    total = built.groupBy("level").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct"))
    words = {r["level"]: r for r in total.collect()}["words"]
    return Model(folder, shards, words["tokens"], words["distinct"])


def _scores(ids: list[np.ndarray], model: Model) -> list[tuple[int, int, float, float]]:
    """Tokens, known tokens, and both log-probabilities of each text."""
    trie = _trie(model.folder, model.shards)
    tokens = np.concatenate(ids)
    words, of_word = np.unique(tokens, return_inverse=True)
    seen = trie.counts("words", words)[of_word]
    pairs, of_pair = np.unique(np.concatenate([pair_keys(x) for x in ids]), return_inverse=True)
    together = trie.counts("pairs", pairs)[of_pair]
    triples, of_triple = np.unique(np.concatenate([triple_keys(x) for x in ids]), return_inverse=True)
    own = (seen + ADDED) / (model.tokens + ADDED * (model.distinct + 1))
    starts = np.cumsum([0, *map(len, ids)])[:-1]
    ends = np.append(starts[1:], len(tokens)) - 1
    before = np.concatenate([[0.0], seen[:-1]])
    before[starts] = seen[ends]  # a text begins after an end
    after = (np.minimum(together, before) + PRIOR * own) / (before + PRIOR)
    # A text's first token has no pair before it.
    later = np.setdiff1d(np.arange(len(tokens)), starts, assume_unique=True)
    pair, all_three = together[later - 1], trie.counts("triples", triples)[of_triple]
    after[later] = (np.minimum(all_three, pair) + PRIOR * after[later]) / (pair + PRIOR)
    columns = [np.add.reduceat(x, starts) for x in (seen > 0, np.log10(own), np.log10(after))]
    return list(zip([len(x) for x in ids], columns[0].astype(int), columns[1], columns[2]))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and, for its whole text (null: empty), ``n_tokens`` with the end,
    ``n_known`` (seen in training), ``base_score`` and ``score``: the log10
    probabilities by word counts alone and by the model. Every row stays."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_tokens", "n_known", "base_score", "score"]
        for frame in frames:
            rows, held, size = [], [], 0
            for text in frame["text"]:
                held.append(token_ids(text))
                size += len(held[-1])
                if size >= SCORED_TOKENS:
                    rows += _scores(held, model)
                    held, size = [], 0
            rows += _scores(held, model) if held else []
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out() -> Column:
    """Every tenth document, by its id's checksum, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def run_score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents scored by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
