"""Word pieces equal the tokenizer's own; packed pieces hold every id once."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from transitlens.llm import wordpieces
from transitlens.llm.packing import pack, pack_documents, run_pack_documents
from transitlens.llm.wordpieces import WordTable, encode_documents, run_encode_documents

TEXTS = [
    None, "", "   \n", "Hello, world. It's 12 o'clock...", "ÉCOLE Straße naïve İstanbul Ünïcode",
    "<|endoftext|> and <|ENDOFTEXT|>, <|startoftext|>.", "a\x1fb c\x85d e", "ẖ H̱ é",
    "日本語 テキスト 🙂🙂 ok", "x." * 50, "word " * 6000, "word,word.word ,. '. it's, they'll.",
    "ΟΔΥΣΣΕΥΣ Σ", "ǅ ɐ ﬁ ² ½ Ⅷ", "long" * 3000,
    "a_b x__y ab12cd--É9, ª² rend### *** (it) [x]^2 `q` {z} ~ é. 'll x'll. A\u0301, <| |> <|x|>",
]


@pytest.fixture(scope="module")
def plain(tokenizer):
    t = Tokenizer.from_file(tokenizer)
    t.no_truncation()
    t.no_padding()
    return t


def test_every_text_as_the_tokenizer_encodes_and_decodes_it(documents, tokenizer, plain):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3])])
    rows = encode_documents(docs, tokenizer).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = plain.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids, r["text"]
        assert r["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_a_full_word_table_still_encodes_every_word(tokenizer, plain):
    table = WordTable(tokenizer, most=3)
    for text in TEXTS:
        assert table.encode(text or "").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[1], [16], [5, 5, 5], [100], [16, 32, 3], [7] * 40,
                                     [1, 2, 3, 50, 15, 15, 14, 9, 9, 9, 9]])
def test_sequences_hold_no_padding_and_every_token_once(lengths):
    pieces = pack(np.array(lengths), capacity=16)
    filled, docs = defaultdict(list), defaultdict(list)
    for doc, start, length, seq, offset in pieces:
        docs[doc].append((start, length))
        filled[seq].append((offset, length))
    for spans, total in [(docs[d], n) for d, n in enumerate(lengths)]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == total
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 16 or at & (at - 1) == 0


def test_costs_are_more_even_than_in_reading_order():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 1500, 400)
    cost = defaultdict(float)
    for _, _, length, seq, _ in pack(lengths):
        cost[seq] += length ** 2
    full = sorted(cost.values())[15:]
    in_order = [sum(x ** 2 for x in lengths[i:i + 3]) for i in range(0, 400, 3)]
    assert np.std(full) / np.mean(full) < np.std(in_order) / np.mean(in_order)


def test_pieces_carry_the_ids_and_the_closing_id(documents, tokenizer, plain):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)]).repartition(2)
    rows = pack_documents(docs, tokenizer, capacity=64).collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in parts) == np.array(ids, "<u4").tobytes()
        assert {r["doc_tokens"] for r in parts} == {len(ids)}


def test_digests_of_whole_documents(spark, documents, tokenizer, plain, scratch):
    documents(list(enumerate(TEXTS))).write.parquet(f"{scratch}/documents.parquet")
    pieces = defaultdict(list)
    for r in run_pack_documents(spark, scratch).collect():
        pieces[r.doc_id].append(r)
    for r in run_encode_documents(spark, scratch).collect():
        ids = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        closed = np.array([*ids, 1], "<u4")
        for p in pieces[r.doc_id]:
            assert p.ids_crc32 == zlib.crc32(closed[p.start:p.start + p.length].tobytes())


def test_other_columns_stay(spark, tokenizer):
    rows = spark.createDataFrame([(i, "x", [t or ""], t) for i, t in enumerate(TEXTS)],
                                 "ids int, decoded string, part array<string>, text string")
    out = encode_documents(rows, tokenizer)
    assert out.columns == ["part", "text", "ids", "decoded"] and out.count() == len(TEXTS)
    assert all(r.part == [r.text or ""] for r in out.collect())


def test_portions_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(wordpieces, "PORTION_BYTES", 10)
    texts = ["a" * n if n else None for n in (0, 4, 6, 1, 30, 0, 0, 10, 2)]
    parts = [p.column(0).to_pylist() for p in wordpieces._portions(pa.RecordBatch.from_pydict({"text": texts}), 0)]
    assert sum(parts, []) == texts
    assert all(len(p) == 1 or sum(len(t or "") for t in p) <= 10 for p in parts)


def test_empty_tables(documents, tokenizer):
    none = documents([(1, "a")]).where("false")
    assert encode_documents(none, tokenizer).count() == 0
    assert pack_documents(none, tokenizer).count() == 0
