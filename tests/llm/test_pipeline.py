"""The whole way from documents to sequences; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tokenizers import Tokenizer

EN = "the of and that with this from which have their would there about these other water people".split()
DE = "der die das und nicht mit eine auf sich auch wird werden nach zwischen können".split()


def test_stages(spark, documents, tokenizer, tmp_path):
    rng = random.Random(2)

    def prose(words):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(12))

    rows = [(i, prose(EN), "en", "web") for i in range(30)] + [(50 + i, prose(DE), "de", "web") for i in range(30)]
    secret = "password = hunter2222"
    rows += [(100, rows[0][1], "en", "web"), (101, "*** 123", "en", "web"), (102, None, None, None),
             (103, prose(EN) + "\n" + secret, None, "web"), (104, "\n".join(rows[3][1].split("\n")[:6]) + "\n" + prose(EN), "en", "web")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        docs = out.checkpoint()
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == {r[0] for r in rows} - {100, 101, 102}
    assert kept[103]["lang"] == "en" and secret not in kept[103]["text"]
    assert rows[3][1].split("\n")[0] not in kept[104]["text"]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = Tokenizer.from_file(tokenizer)
    for i, row in kept.items():
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*plain.encode(row["text"], add_special_tokens=False).ids, 1]
    assert {p["doc_id"] for p in pieces} == set(kept)


def test_mixtures_and_unlabelled_documents_stay(spark, documents, tmp_path):
    rng = random.Random(5)
    fr = "le la les des est une dans pour que qui sur avec pas plus sont cette mais nous vous leur".split()
    words = {"en": EN, "de": DE, "fr": fr}

    def prose(lang):
        return " ".join(rng.choices(words[lang], k=40))

    rows = [(100 * k + i, prose(lang), lang, "web") for k, lang in enumerate(words) for i in range(30)]
    mixed = [(900, " ".join(map(prose, words)), None, "web"), (901, f"{prose('en')} {prose('fr')}", None, "web")]
    other = [(902, "это текст на другом языке " * 9, None, "web"), (903, "123 ***", None, "web")]

    def kept(some):
        return {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(
            spark, documents(some), str(tmp_path)).collect()}

    got = kept(rows + mixed + other)
    assert set(got) == {r[0] for r in rows + mixed}
    assert got[900] in words and got[901] in ("en", "fr")
    assert set(kept(mixed + other)) == {900, 901, 902}


def test_a_stopped_run_goes_on_after_its_last_stage(spark, documents, scratch, monkeypatch):
    documents([(i, " ".join(EN[i % 9:]), "en", "web") for i in range(20)]).write.parquet(f"{scratch}/documents.parquet")
    ran = []

    def stage(name, fails=False):
        def work(spark, docs, sf_dir):
            ran.append(name)
            corpus_pipeline.hold_small_batches(spark)
            if fails and ran.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id <> {len(name)}")
        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("three", True), stage("last")])
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch, f"{scratch}/out")
    assert corpus_pipeline.run(spark, scratch, f"{scratch}/out").count() == 17
    assert ran == ["one", "three", "three", "last"]
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
