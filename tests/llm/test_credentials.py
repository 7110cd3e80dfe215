"""Spans against a plain search. All names, keys and addresses are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from transitlens.llm.credentials import (
    BASE, BLANK_LINE, KINDS, NEEDS, REACH, ROLES, find_credentials, redact_credentials, run_find_credentials)

KEY = "AKIA" + "MADEUP7EXAMPLE22"
OPAQUE = "wJalrXUtnFEMIK7MDENGbPxRfi"
TEXTS = [
    None, "", "nothing here", 'Über 🙂 password = "abcdef12" and TOKEN:xyz', f"{KEY} {KEY}Z AKIA123 AKIAAKIA",
    'secret:token = "abcdefgh"', "token=token=abcdef Api_Key: 'short' apikey=abcdef.g", "a" * 23 + " " + "b0" * 20,
    f"{KEY} then {OPAQUE} at https://db.example/x", f"only {OPAQUE} here", f"{KEY}\n\n{OPAQUE}",
    f"{KEY}" + " far" * 80 + f" {OPAQUE}", f"user: someone, {OPAQUE}", "visit https://db.example/x soon",
    f"login=root1 password=hunter22 on ssh://host.example {KEY}", "token=abcdefgh " * 400,
]


def base_spans(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         text, re.I | re.A):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 6)
    for i, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), i, m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


@pytest.fixture(scope="module")
def table(documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents([(i, t) for i, t in enumerate(TEXTS)] + [(8, TEXTS[8])]).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_base_spans_and_counts(spark, table):
    rows = run_find_credentials(spark, table).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = base_spans(TEXTS[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest(), (TEXTS[r["doc_id"]], r["spans"])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [want.count(k) for k in ("assign", "access", "hex")]
        assert set(want.split(",")) - {""} <= set(r["spans"].split(","))


def test_weak_parts_need_company(spark, table):
    spans = {r["doc_id"]: re.findall("account|endpoint|opaque", r["spans"]) for r in run_find_credentials(spark, table).collect()}
    assert spans[8] == ["opaque", "endpoint"]
    assert spans[9] == spans[10] == spans[11] == spans[13] == []
    assert spans[12] == ["account", "opaque"]
    assert spans[14] == ["account", "endpoint"]


def added_spans(text):
    """Weak parts by comparing every two parts of a text."""
    parts = []
    for kind, (pattern, group, least) in KINDS.items():
        parts += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    breaks = [m.start() for m in re.finditer(BLANK_LINE, text)]

    def overlap(a, kinds):
        return any(k in kinds and s < a[1] and a[0] < e for s, e, k in parts)

    parts = [p for p in parts if not (p[2] == "opaque" and overlap(p, ("account", "endpoint")))]
    parts = [p for p in parts if not (p[2] == "account" and overlap(p, ("assign", "hex")))]
    for a in parts:
        near = {ROLES[k] for s, e, k in parts if max(s - a[1], a[0] - e) <= REACH
                and sum(b < s for b in breaks) == sum(b < a[0] for b in breaks)}
        if a[2] in NEEDS and near >= set(NEEDS[a[2]]) and not overlap(a, BASE):
            yield f"{a[2]}:{a[0]}:{a[1]}"


def test_added_spans_of_mixed_parts(spark, documents, scratch):
    rng = random.Random(9)
    parts = ["user: someone", f"login={OPAQUE}", OPAQUE, KEY, "https://db.example/x", "token=abcdefgh", "b0" * 13,
             f"https://x.example/?user={OPAQUE}", "\n\n", "far " * 30, "far " * 60, "\n", "account=0123456789abcdef01234567"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(250)]
    documents(list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    for r in run_find_credentials(spark, scratch).collect():
        added = [s for s in r.spans.split(",") if s.split(":")[0] in NEEDS]
        assert sorted(added) == sorted(added_spans(texts[r.doc_id])), texts[r.doc_id]


def test_one_string_is_not_two_parts(documents):
    alone = ["login=JohnSmith1234567", "user: JohnSmith1234567", "account=MyShopAccount2024",
             "see https://x.example/?user=AnnaMuster2024abc", "user=0123456789abcdefABCDEF01"]
    pair = f"user: someone {OPAQUE}"
    found = {r.doc_id: len(r.spans) for r in find_credentials(documents(list(enumerate([*alone, pair])))).collect()}
    assert found == {**dict.fromkeys(range(5), 0), 5: 2}


def test_columns_named_like_those_inside(spark):
    columns = ["spans", "found_key", "row_key", "doc", "clean", "base"]
    docs = spark.createDataFrame([(1, f"{KEY} x", *columns)], "doc_id long, text string, " + ", ".join(f"{c} string" for c in columns))
    assert tuple(redact_credentials(docs).first()) == (1, "[credential] x", *columns)


def test_redacted_texts_hold_no_credential(documents):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[8])])
    clean = redact_credentials(docs)
    assert clean.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert rows[8] == rows[None] == "[credential] then [credential] at [credential]"
    assert rows[3] == "Über 🙂 [credential]\" and TOKEN:xyz"
    assert [rows[i] for i in (0, 1, 2, 9, 13)] == [TEXTS[i] for i in (0, 1, 2, 9, 13)]
    assert find_credentials(clean).where("size(base) > 0").count() == 0
    assert find_credentials(docs.where("false")).count() == redact_credentials(docs.where("false")).count() == 0
