"""Links and components of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from transitlens.llm import caps
from transitlens.llm.caps import filters, link_near_vectors


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def brute_force(rows):
    good = [(i, v, label) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for x, (i, v, a) in enumerate(good):
        for j, w, b in good[x + 1:]:
            if a == b and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links.append((i, j))
    root = smallest_reachable([r[0] for r in rows], links)
    return {r[0]: (sum(r[0] in x for x in links), root[r[0]], root[r[0]] == r[0]) for r in rows}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.normal(size=(25, 64)):
        for _ in range(int(rng.integers(1, 14))):
            rows.append((centre + rng.normal(size=64) * 0.11).tolist())
    rows += [rows[0]] * 5 + [(np.array(rows[0]) * 3).tolist()]
    rows = [(i, v, int(i % 7 == 0)) for i, v in enumerate(rows)]
    bad = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(2000, rows[0][1], None)]


@pytest.mark.parametrize("group_rows", [caps.GROUP_ROWS, 4])
def test_links(spark, vectors, group_rows, monkeypatch):
    monkeypatch.setattr(caps, "GROUP_ROWS", group_rows)
    schema = "vec_id long, embedding array<double>, label int"
    df = spark.createDataFrame(vectors, schema)
    got = {r[0]: tuple(r)[1:] for r in link_near_vectors(df).collect()}
    want = brute_force(vectors)
    assert max(w[0] for w in want.values()) > 5
    wrong = [i for i in want if got[i] != want[i]]
    assert len(got) == len(want) and len(wrong) <= 0.01 * len(want), wrong
    assert link_near_vectors(df.where("false")).count() == 0


def test_a_large_group_writes_no_list_of_pairs(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=64)
    rows = [(i, 0, 64, (centre + rng.normal(size=64) * 0.03).tolist(), 1) for i in range(300)]
    df = spark.createDataFrame(rows, "node long, label int, size int, vector array<double>, copies long")
    df = df.withColumn("filters", caps._filters("vector")).checkpoint()
    links = caps.near_links(df).collect()
    assert sum(r["others"] for r in links) == 300 * 299
    assert len(links) <= df.selectExpr("sum(size(filters))").first()[0] < 300 * 299 / 2


@pytest.mark.parametrize("size", [2, 8, 16, 32, 64, 200])
def test_near_vectors_of_every_length_share_a_filter(size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(400, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=(400, size))
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.985 * a + np.sqrt(1 - 0.985**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    shared = set(zip(*filters(a))) & set(zip(*filters(b)))
    assert len({row for row, _ in shared}) >= 0.98 * 400
