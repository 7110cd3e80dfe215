"""Rows that the tests of text operators build. All texts are made up."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table of (doc_id, text[, lang, source]) rows."""

    def build(rows):
        full = [(r + ("en", "web")[len(r) - 2:])[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, src, len(t) if t is not None else None) for i, t, lang, src in full],
            DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
