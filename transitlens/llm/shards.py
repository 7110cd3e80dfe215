"""Documents dealt into shards of equal length that keep linked documents together.

Balanced label propagation: documents start spread evenly. In each round every
document looks up, by joins, in which shard most of the documents linked to it lie,
and asks to move there. As many may go from one shard to another as come back, and
beyond that as many as the shard has room for. Documents without links fill the
shards up at the end, so their lengths differ by one at most.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.scans import running, stored

# Requests to move are put in order by gain and then by one of so many hash values.
# Rows are numbered in about as many chunks as CHUNKS.
TURNS = 64
CHUNKS = 4096
# A key that more than this share of all documents carry is looked up by broadcast, as
# its documents would overfill a task. There are few such keys.
COMMON = 1 / 1000


def _requests(state: DataFrame, shards: int, common: float) -> DataFrame:
    """The documents that share a key with others, each with ``best``, the shard it
    prefers among its own and those that have not refused it, and its ``chunk`` in
    the queue, larger gains first."""
    seen = state.withColumn("key", F.explode("keys"))
    # A fraction that depends on the key alone lets all its documents settle ties alike.
    tallies = stored(seen.groupBy("key").agg(F.count("*").alias("n"), F.array(*[
        F.count_if(F.col("shard") == s) + F.pmod(F.xxhash64("key", F.lit(s)), F.lit(1000)) / 2000
        for s in range(shards)]).alias("near")).where("n > 1"), "shards")
    few = F.broadcast(tallies.where(F.col("n") > common))
    rest = seen.join(few.select("key"), "key", "left_anti").join(tallies, "key")
    votes = seen.join(few, "key").unionByName(rest).groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("keys", "shard", "refused")],
        F.array(*[F.sum(F.col("near")[s]) for s in range(shards)]).alias("near"))
    ranked = F.transform("near", lambda n, s: F.struct(
        F.when(~F.array_contains("refused", s), n).alias("near"), s.alias("shard")))
    most = F.array_max(ranked)
    gain = most["near"] - F.element_at("near", F.col("shard") + 1)
    turn = F.pmod(F.xxhash64("row"), F.lit(TURNS))
    return votes.select("row", "keys", "shard", "refused",
                        F.when(gain > 0, most["shard"]).otherwise(F.col("shard")).alias("best"),
                        F.when(gain > 0, turn - F.floor(F.log2(gain)) * TURNS).alias("chunk"))


def quotas(flows: dict[tuple[int, int], int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may go from one shard to another, for the numbers that ask
    to (or, from a shard to itself, stay). No shard exceeds its capacity."""
    shards = range(len(capacity))
    room = [capacity[s] - sum(flows.get((s, t), 0) for t in shards) for s in shards]
    back = {(s, t): min(n, flows.get((t, s), 0)) for (s, t), n in flows.items() if s != t}
    more = {pair: flows[pair] - n for pair, n in back.items()}
    into = Counter()
    for (_, t), n in more.items():
        into[t] += n
    return {(s, t): n + min(more[s, t], room[t] * more[s, t] // max(into[t], 1)) for (s, t), n in back.items()}


def assign_shards(docs: DataFrame, keys: Column, *, shards: int = 8, rounds: int = 20) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, its place in the shard, from 0.

    ``keys`` is an array: documents that share an element are linked. Null keys, arrays
    and elements link nothing. The numbers of rows in two shards differ by one at
    most. A key with more documents than a shard holds is spread over as few as
    its neighbours leave room for. Every row counts, repeated ones too. Columns named
    ``shard`` or ``slot`` are replaced. All columns pass through several shuffles:
    leave long texts out and join them by id.
    """
    doc = F.struct(*docs.columns)
    base = stored(docs.select(doc.alias("doc"), F.array_distinct(keys).alias("keys"),
                              F.pmod(F.xxhash64(doc), F.lit(CHUNKS)).alias("chunk")), "shards")
    total = base.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    rows = stored(running(base, [], "chunk", ["doc"], {"row": F.lit(1)}).select(
        (F.col("row") - 1).alias("row"), "doc", "keys"), "shards")
    state = rows.select("row", "keys", F.pmod("row", F.lit(shards)).cast("int").alias("shard"),
                        F.array().cast("array<int>").alias("refused"))
    again = False
    for _ in range(rounds):
        asked = stored(_requests(state, shards, total * COMMON), "shards")
        flows = {(r.shard, r.best): r["count"] for r in asked.groupBy("shard", "best").count().collect()}
        allowed = quotas(flows, capacity)
        if again and not any(allowed.values()):
            break
        again = not allowed
        if again:  # nobody has anywhere left to ask: all may ask anew
            state = asked.select("row", "keys", "shard", F.array().cast("array<int>").alias("refused"))
            continue
        table = F.array(*[F.array(*[F.lit(allowed.get((s, t), 0)) for t in range(shards)]) for s in range(shards)])
        queue = running(asked.where("shard != best"), ["shard", "best"], "chunk", ["row"], {"place": F.lit(1)})
        goes = F.col("place") <= table[F.col("shard")][F.col("best")]
        state = asked.where("shard = best").select("row", "keys", "shard", "refused").unionByName(queue.select(
            "row", "keys", F.when(goes, F.col("best")).otherwise(F.col("shard")).alias("shard"),
            F.when(goes, F.col("refused")).otherwise(F.array_append("refused", F.col("best"))).alias("refused")))
    return _filled(rows, stored(state.select("row", "shard"), "shards"), capacity, docs.columns)


def _filled(rows: DataFrame, linked: DataFrame, capacity: list[int], columns: list[str]) -> DataFrame:
    """All rows: the linked ones in their shards, the others where room is left."""
    step = max(1, -(-sum(capacity) // CHUNKS))
    rows = rows.select("row", "doc", F.floor(F.col("row") / step).alias("chunk")).join(linked, "row", "left")
    placed = stored(rows, "shards")
    held = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    room = [c - held.get(s, 0) for s, c in enumerate(capacity)]
    full = [F.when(F.col("place") > sum(room[:s + 1]), 1).otherwise(0) for s in range(len(room) - 1)]
    rest = running(placed.where("shard is null"), [], "chunk", ["row"], {"place": F.lit(1)}).withColumn(
        "shard", sum(full, F.lit(0))).drop("place")
    every = placed.where("shard is not null").unionByName(rest)
    slot = running(every, ["shard"], "chunk", ["row"], {"slot": F.lit(1)})
    kept = [F.col("doc")[c].alias(c) for c in columns if c.lower() not in ("shard", "slot")]
    return slot.select(*kept, "shard", (F.col("slot") - 1).alias("slot"))


def run_assign_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards, equal texts together as far as room allows."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"))
    return assign_shards(docs, F.array("same_text")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
