"""Operators leave columns alone that are named like those inside them. All texts are made up."""

from __future__ import annotations

import pytest

from transitlens.llm import credentials, language, lines, simhash

NAMES = ["spans", "found_key", "row_key", "repeated", "found_id", "found_hash", "kept_row", "_named", "doc", "base",
         "component_id", "fingerprint", "text_hash", "first", "clean", "hashes", "words", "node", "root"]


@pytest.fixture(scope="module")
def crowded(spark):
    text = "the first of two lines with more than ten words in it altogether\nand another"
    columns = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    return spark.createDataFrame([(i, text + " x" * i, "en", 9, *NAMES) for i in range(4)], columns)


@pytest.mark.parametrize("operator", [
    credentials.redact_credentials, lines.remove_repeated_lines, simhash.keep_one_of_each_group,
    lambda docs: language.identify_languages(docs, language.learn_languages(docs))])
def test_other_columns_stay(crowded, operator):
    rows = operator(crowded).collect()
    assert rows and all([r[n] for n in NAMES] == NAMES for r in rows)
