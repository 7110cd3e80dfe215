"""The trie of conversation beginnings against a plain one. All turns are made up."""

from __future__ import annotations

import hashlib
import random

from transitlens.llm.conversations import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    """(conv_id, depth) to the node's columns, from lists of (role, text) by conversation."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        below = {n: m for n, m in members.items() if n[:len(node)] == node}
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(m) - 1) * len(n[-1][1].encode()) for n, m in below.items() if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                                    saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(out):
    return {(r[0], r[1]): tuple(r[2:]) for r in out.collect()}


def test_trie_of_random_conversations(spark):
    rng = random.Random(7)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["", "é", "long text"])) for _ in range(rng.choice([0, 1, 3, 6]))]
             for c in range(40)}
    convs |= {50: [("user", "a")] * 700, 51: [("user", "a")] * 690 + [("user", "b")]}  # longer than a chunk
    rows = [(c, i * 3 - 2, r or None, t or None) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*convs, 1, None]], "conv_id long")
    got, short = found(prefix_trie(spark.createDataFrame(rows, TURNS), ids)), {c: v for c, v in convs.items() if c < 50}
    expected = plain_trie(short)
    changed = {k for k, v in expected.items() if got[k] != v}
    assert all(k == (0, 0) or k[1] < 7 for k in changed)  # only nodes that the long ones share
    assert got[50, 690][1:5] == (2, 2, 2, 1) and got[51, 691][1:3] == (1, 0)
    root = got[0, 0]
    assert root[1] == 42 and root[3] == expected[0, 0][3] + 2
    assert root[4] == expected[0, 0][4] + 690


def test_plain_rows(spark):
    convs = {3: [("u", "a"), ("b", "c")], 5: [("u", "a"), ("b", "d")], 6: [("u", "a")], 9: [("ua", "")], 10: []}
    rows = [(c, i, *t) for c, turns in convs.items() for i, t in enumerate(turns)] + [(None, 1, "u", "a")]
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(10,)], "conv_id long"))) == plain_trie(convs)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == [] == prefix_trie(none, none).collect()


def test_nulls_come_first_and_ties_go_by_role_and_text(spark):
    rows = [(1, 2, "b", "x"), (1, None, "z", None), (1, 2, "a", "y"), (2, 1, "z", ""), (2, 5, "a", "y"), (2, 6, "b", "x")]
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS))) == plain_trie(
        dict.fromkeys((1, 2), [("z", ""), ("a", "y"), ("b", "x")]))


def test_totals_of_random_forests(spark):
    rng = random.Random(11)
    parent = {0: None} | {i: rng.choice([i - 1, i - 1, i - 1, rng.randrange(i), None]) for i in range(1, 300)}
    value = {i: rng.randint(0, 9) for i in parent}
    expected = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            expected[parent[i]] += expected[i]
    rows = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "node long, parent long, n long")
    assert {r.node: r.n for r in subtree_totals(rows, ["n"]).collect()} == expected
