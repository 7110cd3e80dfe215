"""Repeated passages go from the later document and nothing else does."""

from __future__ import annotations

import random

import numpy as np
import pytest

from transitlens.llm.lines import common_blocks, remove_repeated_lines, repeated_lines


def line(rng, n=8):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def blocks(old, new, least=1):
    return common_blocks(np.array(old), np.array(new), np.ones(len(new), int), least)


def test_blocks_of_two_documents():
    assert blocks([1, 2, 3], [9, 1, 2, 3, 8]) == [1, 2, 3]
    assert blocks([1, 0, 2, 3], [1, 2, 0, 0, 3]) == [0, 1, 4]      # blank lines do not count
    assert blocks([1, 2, 3, 4], [3, 4, 1, 2]) == [0, 1, 2, 3]      # blocks that moved
    assert blocks([1, 2, 7, 3], [1, 2, 3], 2) == [0, 1]            # too short once cut
    assert blocks([5, 5, 5], [5, 5, 5, 5]) == [0, 1, 2, 3]         # every copy goes
    assert blocks([1, 2, 3], [1, 2, 9, 1, 2, 3, 1, 2], 2) == [0, 1, 3, 4, 5, 6, 7]
    assert blocks([1, 2, 3], [1, 9, 1, 2, 3], 3) == [2, 3, 4]      # its first line also stands alone
    assert blocks([], [1]) == blocks([1], []) == blocks([0], [0]) == []


@pytest.fixture(scope="module")
def cleaned(documents):
    rng = random.Random(1)
    a, b, passage = ([line(rng) for _ in range(n)] for n in (6, 5, 4))
    common = line(rng, 12)
    rows = [
        (1, "\n".join(a + passage)), (2, "\n".join(b[:2] + passage + b[2:])), (3, "\n".join(a + passage)),
        (4, "\n".join([passage[2], "", passage[3], "its own last line"])), (5, "short line\n" + line(rng)),
        (6, "short line\n" + line(rng)), (7, None), (8, ""), (8, ""), (None, "\n".join(a[:1] * 3)),
        *[(100 + i, common + "\n" + line(rng)) for i in range(300)],
    ]
    docs = documents(rows)
    out = remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "lines_removed"]
    assert remove_repeated_lines(docs.where("false")).count() == 0
    got = out.collect()
    assert len(got) == len(rows)
    return dict(rows), {r["doc_id"]: r for r in got}, b, common


def test_passages_stay_in_the_earliest_document(cleaned):
    rows, got, b, _ = cleaned
    assert got[2]["text"].split("\n")[:2] == b[:2] and got[3]["text"] == ""
    assert got[2]["n_chars"] == len(got[2]["text"])
    assert got[4]["text"] == "\nits own last line"
    for i in (5, 6, 7, 8, None):
        assert got[i]["text"] == rows[i] and got[i]["lines_removed"] == 0


def test_a_line_of_many_documents_stays_once(cleaned):
    _, got, _, common = cleaned
    assert [i for i in range(100, 400) if common in got[i]["text"]] == [100]


def test_short_lines_that_stand_alone_in_older_documents(documents):
    """Documents 10 and 11 share a list; each of its lines is also in an older one.
    The list's last line is too short to begin a run of its own."""
    rng = random.Random(4)
    shared = [line(rng, n) for n in (4, 4, 4, 1)]
    rows = [(i, "\n".join([line(rng), x, line(rng)])) for i, x in enumerate(shared)]
    rows += [(9, "\n".join([line(rng), *shared[:3], line(rng)])),
             (10, "\n".join([line(rng), *shared])), (11, "\n".join([*shared, "its own last line"]))]
    got = {r["doc_id"]: r for r in remove_repeated_lines(documents(rows)).collect()}
    assert all(got[i]["lines_removed"] == 0 for i in (0, 1, 2, 3, 9))
    assert got[10]["lines_removed"] == 3
    assert got[11]["text"] == "its own last line"


def held_before(texts, least=10):
    """Lines in runs of at least ``least`` words that an earlier text has too, by trying every run."""
    seen, out = set(), []
    for text in texts:
        lines = [(i, tuple(x.split())) for i, x in enumerate(text.split("\n")) if x.split()]
        runs = [lines[a:b] for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                if sum(len(x) for _, x in lines[a:b]) >= least]
        out.append({i for r in runs if tuple(x for _, x in r) in seen for i, _ in r})
        seen |= {tuple(x for _, x in r) for r in runs}
    return out


def test_as_by_trying_every_run(documents):
    """Few different lines, so that passages move, overlap and repeat within documents."""
    rng = random.Random(7)
    stock = [line(rng, n) for n in (1, 2, 3, 4, 5, 6, 7, 11)] + [""]
    texts = ["\n".join(rng.choices(stock, k=rng.randint(1, 14))) for _ in range(120)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(list(enumerate(texts)))).collect()}
    for i, (text, gone) in enumerate(zip(texts, held_before(texts))):
        assert got[i] == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone), i


def test_a_very_long_text(documents):
    rng = random.Random(9)
    passage = [line(rng, 12) for _ in range(20_000)]
    got = {r["doc_id"]: r for r in remove_repeated_lines(documents(
        [(1, "\n".join(passage)), (2, "\n".join([*passage[5_000:], "its own last line", *passage[:5_000]]))])).collect()}
    assert got[1]["lines_removed"] == 0 and got[2]["text"] == "its own last line"


def test_each_pair_is_aligned_once(documents):
    plan = repeated_lines(documents([(1, "a b"), (2, "a b")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [common(") == 1
