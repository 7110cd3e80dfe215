"""The field's probabilities against all label sequences; accuracy on new texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from transitlens.llm.language import (
    fit, held_out, identify_languages, label_words, learn_languages, marginals, passes)

EN = "the of and that with this from which have their would there about these other water people".split()
DE = "der die das und nicht mit eine auf sich auch wird werden nach zwischen straße über können".split()
FR = "les des une dans pour que avec sont cette être leur même très après années été où".split()


def test_forward_backward_equals_the_sum_over_all_sequences():
    rng = np.random.default_rng(1)
    lengths, steps = np.array([4, 2, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(7, 3))
    got = marginals(scores, lengths, steps)
    at = 0
    for n in lengths:
        want = np.zeros((n, 3))
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, y] for i, y in enumerate(path))
                            + sum(steps[a, b] for a, b in zip(path, path[1:])))
            for i, y in enumerate(path):
                want[i, y] += weight
        np.testing.assert_allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True), rtol=1e-6)
        at += n


def test_pieces_of_long_texts_agree_with_one_pass():
    rng = np.random.default_rng(2)
    lengths, steps = np.array([300, 129, 128, 64, 1]), rng.normal(size=(4, 4)) + 3 * np.eye(4)
    scores = rng.normal(size=(lengths.sum(), 4))
    _, ahead, back = passes(scores, lengths, steps)
    want = ahead * back / (ahead * back).sum(axis=1, keepdims=True)
    np.testing.assert_allclose(marginals(scores, lengths, steps), want, rtol=1e-6)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [(" ".join(rng.choices(words, k=rng.randint(5, 60))), lang)
            for lang, words in (("en", EN), ("de", DE), ("fr", FR)) for _ in range(60)]


@pytest.fixture(scope="module")
def tagger(texts):
    return fit(texts)


def test_whole_texts_and_texts_without_letters(documents, texts, tagger):
    odd = [(900, None), (901, ""), (902, "12 ½ ²² *** 34"), (903, "日本語"), (904, "und der Die STRASSE " * 8000)]
    docs = documents([(i, t, None, None) for i, (t, _) in enumerate(texts)] + odd + odd[:1])
    got = {r["doc_id"]: r for r in identify_languages(docs, tagger).collect()}
    right = sum(got[i]["lang_pred"] == lang for i, (_, lang) in enumerate(texts))
    assert right >= 0.98 * len(texts)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert got[903]["lang_pred"] in tagger.labels and got[904]["lang_pred"] == "de"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_languages(docs.where("false"), tagger).count() == 0


def test_words_of_a_mixed_text(documents, tagger):
    mixed = EN[:12] + DE[:12] + FR[:12]
    row = label_words(documents([(1, " ".join(mixed)), (2, None)]), tagger).orderBy("doc_id").collect()
    truth = ["en"] * 12 + ["de"] * 12 + ["fr"] * 12
    assert sum(a == b for a, b in zip(row[0]["word_langs"], truth)) >= 33
    assert row[1]["word_langs"] == []


def test_learning_from_a_table(documents, texts):
    rows = [(i, t, lang, "web") for i, (t, lang) in enumerate(texts)]
    rows += [(500, None, "en", "web"), (501, "no label", None, "web")]
    docs = documents(rows)
    learned = learn_languages(docs.where(~held_out()))
    assert learned.labels == ["de", "en", "fr"]
    got = identify_languages(docs.where(held_out()), learned).where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got) > 0


def test_nothing_to_learn_from(documents):
    nothing = learn_languages(documents([(1, "text", None, None)]))
    row = identify_languages(documents([(1, "some text")]), nothing).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)
