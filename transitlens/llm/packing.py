"""Packing documents into training sequences of a fixed length.

Attention makes a document's cost grow with the square of its length, so
sequences of equal length can differ much in cost. Documents are dealt in
descending length, each to the cheapest sequence that has room for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.wordpieces import default_tokenizer, word_table

SEQUENCE_TOKENS = 2048
# Tokens that are packed together; a task holds one block at a time.
BLOCK_TOKENS = 512 * SEQUENCE_TOKENS
# Cost of a document of n tokens: n * LINEAR_COST + n * n * ATTENTION_COST. The
# ratio is that of a model 4,096 wide: a layer's matrices take 24 * width^2
# operations a token, its attention 4 * width for each pair of tokens.
LINEAR_COST = 6.0 * 4096
ATTENTION_COST = 1.0

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    A document over ``capacity`` first fills sequences of its own. The rest go,
    longest first, to the cheapest sequence with room for them whole, or are cut
    where none has. There are as many full sequences as the tokens fill; what is
    left over lies in shorter ones whose lengths are powers of two, so no
    sequence holds padding. Ties go to the earlier document and sequence.
    """
    pieces, rest, n = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, n, 0))
            n += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    total = sum(r[0] for r in rest)
    left = total % capacity
    room = np.array([capacity] * (total // capacity)
                    + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1])
    size, cost = room.copy(), np.zeros(len(room))
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            open_to = room >= length
            if not open_to.any():
                open_to = room > 0
            at = int(np.where(open_to, cost, np.inf).argmin())
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, n + at, int(size[at] - room[at])))
            room[at] -= part
            cost[at] += LINEAR_COST * part + ATTENTION_COST * part * part
            length, start = length - part, start + part
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, *, end_id: int = 1, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The pieces of all ``docs`` in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``; ``start`` and ``length`` in the document's
    ids, of which there are ``doc_tokens`` with the closing ``end_id``;
    ``sequence_id`` and the ``offset`` there; and ``ids``, little-endian unsigned
    32-bit integers. A null or empty text has the closing id alone. Repeated rows
    are packed once each. Every task packs the documents it reads, block by
    block, so nothing is shuffled and a task holds one block of ids.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        end = np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, keys, ids, held
            pieces = pack(np.array([len(x) for x in ids]), capacity)
            doc, start, length, seq, offset = np.array(pieces, dtype=np.int64).T
            out = pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in doc.tolist()], pa.int64()), pa.array(start),
                 pa.array(length), pa.array(np.array([len(x) for x in ids])[doc]),
                 pa.array(seq + sequence), pa.array(offset),
                 pa.array([ids[d][s:s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(seq.max()) + 1
            keys, ids, held = [], [], 0
            return out

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.concatenate([table.encode(text.as_py() or ""), end]))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield packed()
        if keys:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, PIECES)


def run_pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
