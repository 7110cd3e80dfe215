"""Counts against a plain count; thresholds that follow a document's own group."""

from __future__ import annotations

import random
import re

import pytest

from transitlens.llm.quality import count_text, judge_documents


def slow_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = text.split("\n")
    dup = sum(bool(re.search("[^\x20\x09-\x0d]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), dup, len(again))


@pytest.mark.parametrize("seed", range(12))
def test_counts(seed):
    rng = random.Random(seed)
    words = ["a", "bé", "c#", "<d>", "e f", "日"][: 1 + seed % 6]
    text = "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", " \n\n", "\r\n"]) for _ in range(seed * 12))
    assert count_text(text)[:5] == slow_counts(text)


def test_no_text_has_no_counts():
    assert count_text(None) == count_text("") == (0, 0, 0, 0, 0, 0)


def test_thresholds_follow_language_and_source(documents):
    rng = random.Random(1)

    def prose(letters, n=60):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(*letters))) for _ in range(n))

    rows = [(i, prose((3, 6)), "en", "web") for i in range(150)]
    rows += [(200 + i, prose((12, 15)), "de", "law") for i in range(150)]
    odd = [(900, prose((12, 15)), "en", "web"), (901, prose((3, 6)), "de", "law"),
           (902, prose((3, 6)), None, None), (903, None, "en", "web"), (904, "too short", "en", "web"),
           (905, "same words in here " * 30, "en", "web"), (906, "b#### " * 3 + prose((3, 6)), "en", "web")]
    got = {r["doc_id"]: r for r in judge_documents(documents(rows + odd + odd[:1])).collect()}
    assert all(got[i]["kept"] for i, *_ in rows)
    assert not any(got[i]["kept"] for i in (900, 901, 903, 904, 905, 906))
    assert got[902]["kept"]
    assert [i for i in (900, 901, 903, 904, 905, 906) if got[i]["base_failed"]] == [903, 904, 905]
    assert judge_documents(documents(rows).where("false")).count() == 0


@pytest.mark.parametrize("changed", [False, True])
def test_copies_of_a_bad_text_do_not_set_the_limits(documents, changed):
    """A third of all rows are one text full of symbols, made up for the test: as it
    is, or with a word of its own in each row."""
    rng = random.Random(3)

    def prose(n=60):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 6))) for _ in range(n))

    bad = " ".join(f"{w} ##$$" for w in prose().split())
    rows = [(i, prose()) for i in range(300)]
    rows += [(1000 + i, f"{bad} {prose(1) if changed else ''}") for i in range(150)]
    kept = {r["doc_id"] for r in judge_documents(documents(rows)).where("kept").collect()}
    assert kept == set(range(300))
