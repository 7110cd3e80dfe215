"""Shards of equal length that keep linked documents together. All rows are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from transitlens.llm.shards import assign_shards, quotas, run_assign_shards


def placed(spark, keys, shards=4):
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, keys array<long>")
    return {r.id: (r.shard, r.slot) for r in assign_shards(rows, F.col("keys"), shards=shards).collect()}


def check_slots(found, rows, shards):
    slots = defaultdict(list)
    for shard, slot in found:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(len(slots[s]) for s in range(shards)) == sorted(
        rows // shards + (s < rows % shards) for s in range(shards))


def test_links_hold_together_in_even_shards(spark):
    rng = random.Random(3)
    keys = [[g] for g in range(60) for _ in range(rng.randint(1, 6))] + [[], None, [None]]
    found = placed(spark, keys)
    check_slots(found.values(), len(keys), 4)
    links = [(i, j) for i, k in enumerate(keys) for j in range(i) if k and k[0] is not None and keys[j] == k]
    # Nearly all documents are linked, so the last places divide a few groups.
    assert sum(found[i][0] != found[j][0] for i, j in links) <= len(links) / 10


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    keys = [[0]] * 150 + [[i] for i in range(1, 151)]
    found = placed(spark, keys, shards=6)
    check_slots(found.values(), 300, 6)
    of_group = Counter(found[i][0] for i in range(150))
    assert sorted(of_group.values())[-2:] == [50, 50] and len(of_group) <= 4


def test_documents_with_several_keys_follow_most_of_their_neighbours(spark):
    keys = [[1]] * 6 + [[2]] * 2 + [[1, 2]] + [[]] * 15
    found = placed(spark, keys, shards=2)
    check_slots(found.values(), 24, 2)
    assert found[8][0] == Counter(found[i][0] for i in range(6)).most_common(1)[0][0]


@pytest.mark.parametrize("seed", range(20))
def test_quotas_never_overfill(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 6)
    flows = {(s, t): rng.randint(1, 50) for s in range(n) for t in range(n) if rng.random() < 0.7}
    load = [sum(flows.get((s, t), 0) for t in range(n)) for s in range(n)]
    capacity = [x + rng.choice([0, 0, 3, 40]) for x in load]
    allowed = quotas(flows, capacity)
    for s in range(n):
        after = load[s] + sum(m for (_, t), m in allowed.items() if t == s) - sum(
            m for (f, _), m in allowed.items() if f == s)
        assert after <= capacity[s]
    assert all(0 <= m <= flows[pair] for pair, m in allowed.items())


def test_empty_tables_and_columns_of_the_same_name(spark):
    none = spark.createDataFrame([], "id long, shard string")
    assert assign_shards(none, F.array("id")).collect() == []
    rows = spark.createDataFrame([(i, "x", i, "y", 5) for i in (1, 1, 2, None)],
                                 "row long, chunk string, place long, doc string, slot int")
    out = assign_shards(rows, F.array("row"), shards=2)
    assert out.columns == ["row", "chunk", "place", "doc", "shard", "slot"]
    check_slots([(r.shard, r.slot) for r in out.collect()], 4, 2)


def test_equal_texts_share_a_shard(spark, documents, scratch):
    texts = ["same text", None, "", "é", "same text"] + [f"text {i}" for i in range(11)]
    documents(list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: r for r in run_assign_shards(spark, scratch).collect()}
    check_slots([(r.shard, r.slot) for r in out.values()], 16, 8)
    assert (out[0].size, out[1].size, out[3].size) == (10, 1, 3)
    assert out[0].shard == out[4].shard and out[1].shard == out[2].shard
    assert {(r.law, r.grown_shard) for r in out.values()} == {("rows", None)}
    assert (out[1].text_crc32, out[3].text_crc32) == (0, zlib.crc32("é".encode()))
