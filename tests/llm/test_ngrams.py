"""The trie's lookups, base scores by a plain count, and gains on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from transitlens.llm.ngrams import (
    ADDED, PRIOR, Monotone, learn, mixed, pack, score_texts, shard_of, unmixed, unpack)


@pytest.mark.parametrize("universe, n", [(40, 12), (1 << 20, 3000), (1 << 36, 5000), (1 << 48, 70), (5, 0), (1 << 64, 4000)])
def test_monotone_lists(universe, n):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, universe - 1, n, dtype=np.uint64, endpoint=True))
    coded = Monotone(Monotone.parts(values, universe))
    assert (coded.get(np.arange(len(values))) == values).all()
    asked = np.unique(np.concatenate([values, rng.integers(0, universe - 1, 200, dtype=np.uint64, endpoint=True)]))
    want = {int(v): i for i, v in enumerate(values)}
    assert coded.find(asked).tolist() == [want.get(int(v), -1) for v in asked]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    follows = {w: rng.sample(range(60), 4) for w in range(60)}
    texts = []
    for _ in range(200):
        w, words = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            words.append(f"W{w}é")
            w = rng.choice(follows[w])
        texts.append(" ".join(words))
    return texts


def test_scores(documents, corpus):
    train, test = corpus[:150], corpus[150:] + [None, "", "never seen words", "w1é " * 30_000]
    model = learn(documents(list(enumerate(train + [None]))).repartition(3))
    counts = Counter(w.lower() for t in train for w in t.split())
    counts["<end>"] = len(train) + 1
    after, sum_after = Counter(), Counter({("<end>",): len(train) + 1})
    for t in [*train, ""]:
        words = ["<end>", *t.lower().split(), "<end>"]
        for n in range(1, len(words)):
            for size in (1, 2)[:n]:
                context = tuple(words[n - size:n])
                after[context, words[n]] += 1
                sum_after[context] += context != ("<end>",)
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = {r["doc_id"]: r for r in score_texts(documents(list(enumerate(test))), model).collect()}
    assert len(rows) == len(test)
    for i, text in enumerate(test):
        words = [*(text or "").lower().split(), "<end>"]
        base = sum(math.log10((counts[w] + ADDED) / (total + ADDED * (distinct + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        score = 0.0
        for n, w in enumerate(words):
            p = (counts[w] + ADDED) / (total + ADDED * (distinct + 1))
            around = ["<end>", *words]
            for size in (1, 2)[:n + 1]:
                context = tuple(around[n + 1 - size:n + 1])
                p = (after[context, w] + PRIOR * p) / (sum_after[context] + PRIOR)
            score += math.log10(p)
        assert rows[i]["score"] == pytest.approx(score, rel=0.01)
    gain = sum(rows[i]["score"] - rows[i]["base_score"] for i in range(50))
    assert gain / sum(rows[i]["n_tokens"] for i in range(50)) > 0.6


def test_an_empty_corpus(documents):
    none = documents([(1, "a")]).where("false")
    model = learn(none)
    assert (model.tokens, model.distinct) == (0, 0)
    assert score_texts(documents([(1, "a")]), model).first()["n_known"] == 0
    assert score_texts(none, model).count() == 0


def test_shards_are_even_ranges_of_mixed_keys():
    keys = np.arange(100_000, dtype=np.uint64) + np.uint64(7 << 32)  # what follows one word
    assert (unmixed(mixed(keys)) == keys).all()
    shard = shard_of(np.sort(mixed(keys)), 13)
    assert (np.diff(shard) >= 0).all()
    sizes = np.bincount(shard)
    assert len(sizes) == 13 and sizes.max() < 1.1 * sizes.min()


def test_packed_counts():
    keys = np.unique(np.random.default_rng(1).integers(0, (1 << 64) - 1, 5000, dtype=np.uint64))
    counts = np.arange(1, len(keys) + 1) * 70_000
    got = unpack(pack(keys, counts), len(keys))
    assert (got[0] == keys).all() and (got[1] == counts).all()


def test_repeated_rows_and_a_missing_part(documents, tmp_path):
    docs = documents([(1, "a b c")] * 3 + [(None, "c b a")])
    model = learn(docs, str(tmp_path / "model"))
    scores = [tuple(r) for r in score_texts(docs, model).collect()]
    assert len(scores) == 4 and len(set(scores)) == 2 and model.tokens == 16
    moved = type(model)(str(tmp_path / "elsewhere"), model.shards, model.tokens, model.distinct)
    with pytest.raises(Exception, match="elsewhere"):
        score_texts(docs, moved).collect()
