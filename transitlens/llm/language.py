"""The language of each word and of whole texts, also where a text mixes several.

A linear-chain conditional random field scores every word by its beginning, end,
letter groups and the word itself, and every step from one word's language to
the next one's. Forward and backward passes give each word's probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")

# The model is fitted on at most this many passages of this many characters for
# each language, cut from labelled documents at places that a hash chooses.
PASSAGES = 400
PASSAGE_CHARS = 500
# Training texts mix runs of about this many words, so that the field learns how
# rarely a language changes from one word to the next.
RUN_WORDS = 12
TRAINING_WORDS = 24
TRAINING_TEXTS = 6000
EPOCHS = 4
# Words whose scores a worker keeps, and words that it labels at a time.
KEPT_WORDS = 200_000
BATCH_WORDS = 150_000
# Words that are passed over one by one; longer texts are cut into such pieces.
PIECE_WORDS = 64
# A word fits a language that has more than this share of its probability.
SURE = 0.6


def features(word: str) -> list[str]:
    """The word, its affixes of up to four letters, and its groups of two and three."""
    n = len(word)
    ends = [f"<{word[:k]}" for k in range(1, min(4, n) + 1)] + [f"{word[-k:]}>" for k in range(1, min(4, n) + 1)]
    return [f"<{word}>", *ends, *[word[i:i + 2] for i in range(n - 1)], *[word[i:i + 3] for i in range(n - 2)]]


def passes(
    scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's own weight, its weight given the words before it, and that given
    the words after it, up to a factor per word. ``scores`` (words x labels) holds
    all texts one after another, longest first, so that a step serves every text
    that is long enough; ``steps`` scores going from one label to the next."""
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, back = own.copy(), np.ones_like(own)
    start = np.cumsum(lengths) - lengths
    move = np.exp(steps - steps.max()).astype(own.dtype)
    longer = np.searchsorted(-lengths, -np.arange(1, int(lengths[0]) + 1), side="right")
    for t in range(1, len(longer)):
        at = start[:longer[t]] + t
        x = (ahead[at - 1] @ move) * own[at]
        ahead[at] = x / x.sum(axis=1, keepdims=True)
    for t in range(len(longer) - 1, 0, -1):
        at = start[:longer[t]] + t
        x = (own[at] * back[at]) @ move.T
        back[at - 1] = x / x.sum(axis=1, keepdims=True)
    return own, ahead, back


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Each word's probability of each label, given its whole text.

    Texts are cut into pieces of ``PIECE_WORDS`` words. What a piece does to any
    message that enters it is a small matrix, found for all pieces at once; the
    messages between a text's pieces follow from these, and then those within.
    The result is that of passing over each text word by word.
    """
    n, size = scores.shape
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(steps - steps.max()).astype(own.dtype)
    pieces = -(-lengths // PIECE_WORDS)
    text = np.repeat(np.arange(len(lengths)), pieces)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(lengths) - lengths)[text] + rank * PIECE_WORDS
    words = np.minimum(lengths[text] - rank * PIECE_WORDS, PIECE_WORDS)

    def level(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=-1, keepdims=True)

    whole = np.broadcast_to(np.eye(size, dtype=own.dtype), (len(text), size, size)).copy()
    for k in range(int(words.max())):
        on = np.flatnonzero(words > k)
        came = whole[on]
        after = came @ move
        if k == 0:
            after[rank[on] == 0] = came[rank[on] == 0]  # nothing comes before a text
        after *= own[begin[on] + k][:, None, :]
        whole[on] = after / after.max(axis=(1, 2), keepdims=True)
    entering, leaving = np.ones((2, len(text), size), own.dtype)
    for r in range(1, int(rank.max()) + 1):
        at = np.flatnonzero(rank == r)
        entering[at] = level(np.einsum("pi,pij->pj", entering[at - 1], whole[at - 1]))
    for r in range(int(rank.max()), 0, -1):
        at = np.flatnonzero(rank == r)
        leaving[at - 1] = level(np.einsum("pij,pj->pi", whole[at], leaving[at]))
    ahead, back = np.empty_like(own), np.empty_like(own)
    for k in range(int(words.max())):
        on = np.flatnonzero(words > k)
        after = entering[on] @ move
        if k == 0:
            after[rank[on] == 0] = 1
        entering[on] = ahead[begin[on] + k] = level(after * own[begin[on] + k])
    for k in range(int(words.max()) - 1, -1, -1):
        on = np.flatnonzero(words > k)
        back[begin[on] + k] = leaving[on]
        leaving[on] = level((own[begin[on] + k] * leaving[on]) @ move.T)
    return level(ahead * back)


@dataclass
class Tagger:
    """A fitted field. ``weights`` has a row per feature and a column per label."""

    labels: list[str]
    number: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    place: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    used: int = 0

    def __getstate__(self) -> dict:
        """Without the kept word scores, which every worker gathers for itself."""
        return {"labels": self.labels, "number": self.number, "weights": self.weights, "steps": self.steps}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores (words x labels). Distinct words are scored once and kept; frequent
        ones are met early, and once enough are kept, others serve one batch."""
        new = [w for w in set(words) if w not in self.place]
        if new:
            known, spare = self.number.get, [len(self.weights) - 1]
            ids = [[i for f in features(w) if (i := known(f)) is not None] or spare for w in new]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
            rows = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes, axis=0)
            self.scores = np.concatenate([self.scores[:self.used].reshape(-1, len(self.labels)), rows])
            self.place.update(zip(new, range(self.used, self.used + len(new))))
        found = self.scores[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]
        if self.used < KEPT_WORDS:
            self.used += len(new)
        else:
            for w in new:
                del self.place[w]
        return found

    def word_probabilities(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, its words' probabilities (words x labels)."""
        words = [LETTERS.findall((t or "").lower()) for t in texts]
        out = [np.zeros((0, len(self.labels)), np.float32)] * len(texts)
        some = [i for i, w in enumerate(words) if w and self.labels]
        if some:
            lengths = np.array([len(words[i]) for i in some])
            found = marginals(self.word_scores([w for i in some for w in words[i]]), lengths, self.steps)
            for i, rows in zip(some, np.split(found, np.cumsum(lengths)[:-1])):
                out[i] = rows
        return out

    def batches(self, texts: pd.Series):
        """Texts with their words' probabilities, a bounded number of words at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "") // 6
            if size > BATCH_WORDS:
                yield from self.word_probabilities(held)
                held, size = [], 0
        yield from self.word_probabilities(held)


def fit(texts: list[tuple[str, str]], seed: int = 7) -> Tagger:
    """A field learned from (text, language) pairs, by stochastic gradient ascent."""
    rng = np.random.default_rng(seed)
    read = [(LETTERS.findall(t.lower()), lang) for t, lang in texts]
    read = sorted((x for x in read if x[0]), key=lambda x: (x[1], x[0]))
    labels = sorted({lang for _, lang in read})
    if not labels:
        return Tagger([], {}, np.zeros((1, 0), np.float32), np.zeros((0, 0), np.float32))
    vocabulary = sorted({w for words, _ in read for w in words})
    counts = Counter(f for w in vocabulary for f in features(w))
    counts.update(f"<{w}>" for words, _ in read for w in words)  # the lexicon: words met again
    number = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 2))}
    spare = len(number)  # for words without any known feature; its weights stay zero
    of_word = {w: np.array([number[f] for f in features(w) if f in number] or [spare]) for w in vocabulary}
    by_label = [[words for words, lang in read if lang == label] for label in labels]
    n_labels, size = len(labels), TRAINING_WORDS
    weights, steps = np.zeros((spare + 1, n_labels)), np.zeros((n_labels, n_labels))
    seen_w, seen_s = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)

    def mixed() -> tuple[list[str], list[int]]:
        words, truth = [], []
        while len(words) < size:
            label = int(rng.integers(n_labels))
            passage = by_label[label][int(rng.integers(len(by_label[label])))]
            at, n = int(rng.integers(len(passage))), int(rng.geometric(1 / RUN_WORDS))
            words += passage[at:at + n]
            truth += [label] * len(passage[at:at + n])
        return words[:size], truth[:size]

    data = [mixed() for _ in range(TRAINING_TEXTS)]
    batch = 64
    for _ in range(EPOCHS):
        for at in range(0, len(data), batch):
            some = data[at:at + batch]
            ids = [of_word[w] for words, _ in some for w in words]
            sizes = np.array([len(x) for x in ids])
            flat = np.concatenate(ids)
            truth = np.array([t for _, t in some])
            scores = np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes, axis=0)
            own, ahead, back = (x.reshape(len(some), size, n_labels)
                                for x in passes(scores, np.full(len(some), size), steps))
            believed = ahead * back / (ahead * back).sum(axis=2, keepdims=True)
            wrong = np.eye(n_labels)[truth] - believed
            slope = np.repeat(wrong.reshape(-1, n_labels), sizes, axis=0)
            slope = np.stack([np.bincount(flat, slope[:, j], len(weights)) for j in range(n_labels)], axis=1)
            slope = slope / batch - 1e-5 * weights
            slope[spare] = 0
            seen_w += slope ** 2
            weights += 0.2 * slope / np.sqrt(seen_w)
            joint = ahead[:, :-1, :, None] * np.exp(steps) * (own * back)[:, 1:, None, :]
            joint /= joint.sum(axis=(2, 3), keepdims=True)
            real = np.zeros_like(steps)
            np.add.at(real, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            slope = (real - joint.sum(axis=(0, 1))) / real.sum() - 1e-4 * steps
            seen_s += slope ** 2
            steps += 0.1 * slope / np.sqrt(seen_s)
    return Tagger(labels, number, weights.astype(np.float32), steps.astype(np.float32))


def training_passages(labelled: DataFrame) -> DataFrame:
    """A bounded sample of (``passage``, ``lang``), alike for every language."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return usable.select(F.col("text").alias("passage"), "lang").limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, PASSAGES / n)]),
                         F.col("lang"))
    chance = F.xxhash64("doc_id", "text", F.lit("choice"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    return (
        usable.where(F.pmod(chance, F.lit(1_000_000)) < share * 1_000_000)
        .select(F.substring(F.col("text"), (place + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"), "lang")
        .distinct().limit(2 * PASSAGES * len(counts))
    )


def learn_languages(labelled: DataFrame) -> Tagger:
    """A field fitted on the texts and languages of ``labelled`` documents."""
    return fit([(r["passage"], r["lang"]) for r in training_passages(labelled).collect()])


def identify_languages(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``fitting``: the language most words
    are in, by their probabilities, its share of them, and the share of words that
    fit any one language. A null text, or one without a letter, is ``und`` with
    zeros. Every row stays; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType()),
                                T.StructField("fitting", T.DoubleType())]))
    def named(texts: pd.Series) -> pd.DataFrame:
        field_ = shared.value
        rows = []
        for words in field_.batches(texts):
            share = words.mean(axis=0, dtype=np.float64) if words.size else np.zeros(0)
            rows.append((field_.labels[int(share.argmax())], min(1.0, float(share.max())),
                         float((words.max(axis=1) > SURE).mean())) if share.size else (UNKNOWN, 0.0, 0.0))
        return pd.DataFrame(rows, columns=["lang", "share", "fitting"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    result = max(docs.columns, key=len) + "_named"  # longer than any column, so none is lost
    # A filter on a deterministic result would be moved below it and name each text twice.
    return (
        docs.withColumn(result, named.asNondeterministic()("text"))
        .withColumns({"lang_pred": F.when(lettered, F.col(result)["lang"]).otherwise(UNKNOWN),
                      "score": F.when(lettered, F.col(result)["share"]).otherwise(0.0),
                      "fitting": F.when(lettered, F.col(result)["fitting"]).otherwise(0.0)})
        .drop(result))


def label_words(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``word_langs``, the likeliest language of each run of letters."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def labelled(texts: pd.Series) -> pd.Series:
        names = np.array(shared.value.labels, dtype=object)
        return pd.Series([names[w.argmax(axis=1)] if w.size else [] for w in shared.value.batches(texts)], dtype=object)

    return docs.withColumn("word_langs", labelled("text"))


def held_out(doc_id: str = "doc_id"):
    """Every third document, by its id's checksum, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def run_identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    tagger = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), tagger).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
