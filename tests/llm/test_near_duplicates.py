"""Fingerprints and components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from transitlens.llm import linking
from transitlens.llm.linking import components
from transitlens.llm.simhash import (
    _near_in_group, fingerprint, keep_one_of_each_group, link_near_duplicates, near_links)


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def slow_fingerprint(text):
    words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t ", "One", "a b c", "A B c D e É x y " * 7, "w " * 70000])
def test_fingerprint(text):
    assert fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1), (1, 2)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    want = smallest_reachable({n for ab in links for n in ab if ab[0] != ab[1]}, links)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_codes(rng, centres, each, flips):
    codes = set()
    for _ in range(centres):
        c = rng.getrandbits(64)
        for _ in range(each):
            x = c
            for _ in range(rng.randrange(flips + 1)):
                x ^= 1 << rng.randrange(64)
            codes.add(x)
    return sorted(codes)


def gray_rank(x):
    for s in (1, 2, 4, 8, 16, 32):
        x ^= x >> s
    return x


def partition(nodes, links):
    return smallest_reachable(nodes, [(int(a), int(b)) for a, b in links])


def all_pairs(codes, max_bits=4):
    c = np.array(codes, np.uint64)
    near = np.bitwise_count(c[:, None] ^ c[None, :]) <= max_bits
    return [(codes[i], codes[j]) for i, j in zip(*np.nonzero(np.triu(near, 1)))]


def test_index_of_one_group_finds_every_connection():
    codes = sorted(near_codes(random.Random(1), 40, 30, 6), key=gray_rank)
    a, b = _near_in_group(np.array(codes, np.uint64), 4)
    assert partition(codes, zip(a, b)) == partition(codes, all_pairs(codes))


@pytest.mark.parametrize("part_rows", [4096, 20])
def test_links_between_fingerprints(spark, monkeypatch, part_rows):
    monkeypatch.setattr(linking.split_large_groups, "__defaults__", (part_rows,))
    codes = near_codes(random.Random(2), 60, 12, 5) + near_codes(random.Random(3), 1, 400, 7)
    codes = sorted(set(codes))
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = near_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    got = partition(codes, [(r["a"] % 2**64, r["b"] % 2**64) for r in links])
    assert got == partition(codes, all_pairs(codes))


def test_documents(documents):
    rng = random.Random(4)
    words = ["w%d" % i for i in range(500)]
    base = [rng.choice(words) for _ in range(400)]
    near = base[:]
    near[200] = "changed"
    rows = [(9, " ".join(base)), (4, " ".join(base)), (5, " ".join(near)), (5, " ".join(near)),
            (6, " ".join(rng.choice(words) for _ in range(400))), (7, None), (3, ""), (None, " ")]
    got = [(r["doc_id"], r["component_id"]) for r in link_near_duplicates(documents(rows)).collect()]
    assert len(got) == len(rows)
    assert set(got) == {(9, 4), (4, 4), (5, 4), (6, 6), (7, 3), (3, 3), (None, 3)}
    assert link_near_duplicates(documents(rows).where("false")).count() == 0
    kept = keep_one_of_each_group(documents(rows + [(3, ""), (4, " ".join(base))])).collect()
    assert sorted(r["doc_id"] for r in kept) == [3, 4, 6]
