"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over single words and word pairs tells licence families
from each other and from ordinary text. It learns from known notices, varied as
people vary them, and from paragraphs of the documents at hand. A paragraph
counts only if its words also match one of the family's notices. Grants of licences
without a family of their own are a class of their own, learned from the same
sentences with other names. SPDX tags are read as such. Lines that were wrapped are
read as one.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Usual notices of each family, as their licences' authors ask users to write them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
        "in compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
    "reserved": ["All rights reserved."],
    "zlib": [
        "This software is provided as-is, without any express or implied warranty. Permission is granted to "
        "anyone to use this software for any purpose, including commercial applications.",
    ],
}
# Names that are a notice where they stand on a line of their own.
TITLES = {
    "agpl": ["GNU Affero General Public License"], "apache": ["Apache License", "Apache License, Version 2.0"],
    "boost": ["Boost Software License"], "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "creative-commons": ["Creative Commons License", "CC BY 4.0", "CC BY-SA 4.0"],
    "epl": ["Eclipse Public License"], "gpl": ["GNU General Public License"], "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License"], "mit": ["MIT License", "The MIT License"],
    "mpl": ["Mozilla Public License"], "zlib": ["zlib License"],
}
# Families by the beginnings of SPDX licence names, in lower case.
SPDX = {"agpl": "agpl", "apache": "apache", "bsd": "bsd", "0bsd": "bsd", "bsl": "boost", "cc0": "public-domain",
        "cc-by": "creative-commons", "epl": "epl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit",
        "mpl": "mpl", "unlicense": "public-domain", "zlib": "zlib"}
SPDX_TAG = re.compile(r"spdx-license-identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:and|or|with)\s+\(*[\w.+-]+\)*)*)")
UNKNOWN = "unknown"
# How people grant a licence by its name, and licences that have no family above.
GRANTS = [
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Distributed under the terms of the {}.",
    "This software is licensed under the {}.", "This file may be used under the terms of the {}.",
    "You may use, copy and change this work under the terms of the {}.", "Published under the {}.",
    "This package is made available under the {}.", "Use of this source code is governed by the {}.",
]
OTHER_NAMES = [
    "Artistic License", "Ruby License", "PHP License", "Open Software License", "Academic Free License",
    "Microsoft Public License", "Python Software Foundation License", "PostgreSQL License", "Common Public License",
    "European Union Public Licence", "CeCILL", "CDDL", "EUPL", "OFL", "WTFPL", "Vim License", "SIL Open Font License",
]
VERSIONS = ["", "", " v1.2", ", version 2", " 1.0", " v3 or later", ", version 1.1 or any later version"]
# What an unknown licence must show to be reported: that something is granted, and a licence's
# name or version. References to a licence named before ("under the License") grant nothing new.
GRANTING = re.compile(r"\b(?:under|governed by)\b(?! (?:the|this|that|such) licen[sc]e\b)")
NAMING = re.compile(r"\blicen[sc]e\b|\bv(?:ersion)? ?\d|\b\d+\.\d+\b|\b(?:cecill|cddl|eupl|ofl|wtfpl)\b")
# Sentences about licences that grant nothing; made up as examples.
MENTIONS = [
    "A driving license must be renewed every ten years.", "The license plate was found under the car.",
    "The city released a new version of the general plan to the public.",
    "He is licensed to work under the terms of the state.", "Free software was the topic of the public talk.",
    "The foundation published a work on version 3 of the engine.",
    "The money was passed under the table.", "Sold under the name of his father.",
    "You may use the garden under the terms of the lease.", "The album was released under a new label in version 2.",
    "Distributed under the bridge to all who came.", "Her license to drive was taken under the old law.",
]
OTHER = "other"
WORD = re.compile(r"\w[\w.+-]*\w|\w")

# Ordinary paragraphs to learn from, cut from documents that a hash chooses.
PASSAGES = 1500
PASSAGE_CHARS = 300
VARIANTS = 60
MIN_PROBABILITY = 0.5
MIN_MATCH = 0.6
# Longer lines are read in stretches of so many words, each half over the one before.
STRETCH_WORDS = 40


def terms(paragraph: str) -> set[str]:
    """Words in lower case, and neighbouring pairs of them."""
    words = WORD.findall(paragraph.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def pairs(found: set[str]) -> set[str]:
    return {t for t in found if " " in t}


def match(found: set[str], notice: set[str]) -> float:
    """The share of word pairs that a paragraph and a notice have in common, of the
    shorter one's pairs, so that wrapped and embedded notices match too. A few
    words do not match a longer notice."""
    a, b = pairs(found), pairs(notice)
    return len(a & b) / max(1, min(4, len(b)), min(len(a), len(b)))


def match_title(found: set[str], title: set[str]) -> float:
    """The share of word pairs in common, of the longer one's pairs."""
    a, b = pairs(found), pairs(title)
    return len(a & b) / max(1, len(a), len(b))


@functools.cache
def templates() -> dict[str, tuple[list[set[str]], list[set[str]]]]:
    """The terms of each family's notices and titles."""
    return {f: ([terms(n) for n in notices], [terms(t) for t in TITLES.get(f, [])]) for f, notices in NOTICES.items()}


def confirmed(found: set[str], likely: list[str]) -> list[tuple[str, float]]:
    """Families with a notice that matches, and the match. The likeliest come first;
    a further one needs a title of its own, or a notice that those before it do
    not explain."""
    out: list[tuple[str, float]] = []
    told: set[str] = set()
    for family in likely:
        notices, titles = templates()[family]
        alike = max([match(found, n) for n in notices] + [match_title(found, t) for t in titles])
        if out:
            new = max((len(pairs(found & n) - told) / max(1, len(pairs(found & n)))
                       for n in notices if match(found, n) >= MIN_MATCH), default=0.0)
            named = any(pairs(t) <= found and not pairs(t) <= told for t in titles)
            alike = 1.0 if named else alike if new >= 0.5 else 0.0
        if alike >= MIN_MATCH:
            out.append((family, min(1.0, alike)))
            told = told.union(*notices, *titles)
    return out


def paragraphs(text: str) -> list[tuple[int, list[str]]]:
    """The first line's number, and the lines, of each passage of a text. A line that
    ends no sentence goes on in the next if the next one's first word did not fit into
    the width of the widest line around, up to blank lines."""
    lines = text.split("\n")
    out: list[tuple[int, list[str]]] = []
    at = 0
    while at < len(lines):
        end = at
        while end < len(lines) and lines[end].strip():
            end += 1
        width = max((len(x.rstrip()) for x in lines[at:end]), default=0)
        wrapped = False
        for i in range(at, end):
            if wrapped:
                out[-1][1].append(lines[i])
            else:
                out.append((i, [lines[i]]))
            here = lines[i].rstrip()
            after = re.sub(r"^\W+", "", lines[i + 1]).split(maxsplit=1) if i + 1 < end else []
            wrapped = bool(after) and here[-1] not in ".!?:" and len(here) + 1 + len(after[0]) > width
        at = end + 1
    return out


def stretches(line: str) -> list[str]:
    """A line, or overlapping parts of a long one."""
    words = line.split()
    if len(words) <= STRETCH_WORDS:
        return [line]
    half = STRETCH_WORDS // 2
    return [" ".join(words[at:at + STRETCH_WORDS]) for at in range(0, len(words) - half, half)]


def tagged(line: str) -> list[str]:
    """The families that the SPDX tags of a line in lower case name."""
    names = [n for tag in SPDX_TAG.findall(line) for n in re.sub(r"\bwith\s+\S+", "", tag).split() if n not in ("and", "or")]
    return list(dict.fromkeys(
        next((f for start, f in SPDX.items() if n.strip("()").startswith(start)), UNKNOWN) for n in names))


@dataclass
class Classifier:
    """Weights per term and family; the last family is ordinary text."""

    families: list[str]
    number: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    warmth: float = 1.0

    def probabilities(self, rows: list[list[int]]) -> np.ndarray:
        scores = np.stack([self.weights[r].sum(axis=0) for r in rows]) + self.bias
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / self.warmth)
        return odds / odds.sum(axis=1, keepdims=True)

    def ids(self, found: set[str]) -> list[int]:
        return sorted(self.number[t] for t in found & self.number.keys())

    def notices(self, text: str | None) -> list[tuple[int, str, float, float]]:
        """(line, family, probability, match) of each licence notice in a text; a
        notice over several lines has the number of its first. Where a stretch names
        several licences, the further ones have the probability that it is a notice
        at all."""
        out = []
        for i, lines in paragraphs((text or "").lower()):
            for k, line in enumerate(lines):
                if "spdx-license" in line:
                    out += [(i + k, family, 1.0, 1.0) for family in tagged(line)]
                    lines[k] = SPDX_TAG.sub(" ", line)
            whole = " ".join(lines)
            if len(set(WORD.findall(whole)) & self.number.keys()) < 2:
                continue
            starts = np.cumsum([0, *[len(x.split()) for x in lines[:-1]]])
            before: set[str] = set()
            for n, part in enumerate(stretches(whole)):
                here = self.read(part)
                first = i + int(np.searchsorted(starts, n * STRETCH_WORDS // 2, side="right")) - 1
                # What two neighbours share is found in both.
                out += [(first, *x) for x in here if x[0] not in before]
                before = {x[0] for x in here} - (before if len(lines) == 1 else set())
        return out

    def read(self, part: str) -> list[tuple[str, float, float]]:
        """(family, probability, match) of each licence that a stretch names."""
        found = terms(part)
        ids = self.ids(found)
        if len(ids) < 2:
            return []
        p = self.probabilities([ids])[0]
        sure = 1 - float(p[self.families.index(OTHER)])
        if sure < MIN_PROBABILITY:
            return []
        likely = [self.families[k] for k in np.argsort(-p, kind="stable") if self.families[k] in NOTICES]
        named = confirmed(found, likely)
        unknown = float(p[self.families.index(UNKNOWN)])
        if not named and unknown >= MIN_PROBABILITY and GRANTING.search(part) and NAMING.search(part):
            return [(UNKNOWN, unknown, 0.0)]
        return [(f, float(p[self.families.index(f)]) if k == 0 else sure, alike) for k, (f, alike) in enumerate(named)]


def fit(ordinary: list[str], seed: int = 5) -> Classifier:
    """A classifier learned from varied notices and ``ordinary`` paragraphs; those
    that match a notice are left out. A fifth of the examples only serves to
    calibrate how sure its probabilities are."""
    rng = np.random.default_rng(seed)
    families = [*NOTICES, UNKNOWN, OTHER]
    known = [terms(n) for notices in NOTICES.values() for n in notices]
    plain = [p for p in sorted(ordinary) if max(match(terms(p), n) for n in known) < MIN_MATCH / 2]
    surround = [w for p in plain[:200] for w in p.split()] or ["text"]
    examples = [(terms(p), len(families) - 1) for p in [*plain, *MENTIONS * 10]]
    unknown = [g.format(name + v) for g in GRANTS for name, v in zip(
        rng.choice(OTHER_NAMES, 8), rng.choice(VERSIONS, 8))]
    for label, (notices, variants) in enumerate([*[(n, VARIANTS) for n in NOTICES.values()], (unknown, VARIANTS // 10)]):
        for notice in notices:
            for _ in range(variants):
                words = [w for w in notice.split() if rng.random() > 0.08]
                most = 8 if rng.random() < 0.5 else STRETCH_WORDS  # alone, or within a long line
                around = rng.choice(surround, int(rng.integers(0, most))).tolist()
                cut = int(rng.integers(0, len(around) + 1))
                examples.append((terms(" ".join(around[:cut] + words + around[cut:])), label))
        examples += [(terms(t), label) for t in TITLES.get(families[label], []) for _ in range(VARIANTS // 2)]
    # Terms of ordinary text alone tell nothing about families.
    counts = Counter(t for found, label in examples if label < len(families) - 1 for t in found)
    number = {t: i for i, t in enumerate(sorted(t for t, n in counts.items() if n >= VARIANTS // 4))}
    model = Classifier(families, number, np.zeros((len(number), len(families))), np.zeros(len(families)))
    rows = np.zeros((len(examples), len(number)), np.float32)
    for i, (found, _) in enumerate(examples):
        rows[i, model.ids(found)] = 1
    truth = np.eye(len(families))[[label for _, label in examples]]
    learn = rng.random(len(examples)) < 0.8
    for _ in range(400):
        scores = rows[learn] @ model.weights + model.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong = truth[learn] - odds / odds.sum(axis=1, keepdims=True)
        model.weights += 2.0 * (rows[learn].T @ wrong / learn.sum() - 1e-4 * model.weights)
        model.bias += 2.0 * wrong.mean(axis=0)
    scores = rows[~learn] @ model.weights + model.bias

    def loss(warmth: float) -> float:
        s = (scores - scores.max(axis=1, keepdims=True)) / warmth
        return float((np.log(np.exp(s).sum(axis=1)) - (s * truth[~learn]).sum(axis=1)).mean())

    model.warmth = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return model


def sample_passages(docs: DataFrame) -> list[str]:
    """At most twice ``PASSAGES`` short passages, from all over ``docs``."""
    rows = docs.count()
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("licences")), F.lit(1_000_000))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    some = docs.where(F.col("text").isNotNull() & (chance < 1_000_000 * PASSAGES / max(rows, 1))).select(
        F.substring(F.col("text"), (place + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"))
    return [line for r in some.distinct().limit(2 * PASSAGES).collect() for line in r["passage"].split("\n") if line.strip()]


def find_licenses(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``notices`` of every row: the line (from 0), licence family,
    probability and match of each notice; none for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    notice = T.StructType([T.StructField("line", T.IntegerType()), T.StructField("family", T.StringType()),
                           T.StructField("probability", T.DoubleType()), T.StructField("match", T.DoubleType())])

    @F.pandas_udf(T.ArrayType(notice))
    def notices(texts: pd.Series) -> pd.Series:
        names = notice.fieldNames()
        return pd.Series([[dict(zip(names, n)) for n in shared.value.notices(t)] for t in texts], dtype=object)

    return docs.select("doc_id", notices("text").alias("notices"))


def run_find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of every document, and the families they belong to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs, fit(sample_passages(docs)))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct(F.col("notices.family"))), ",").alias("families"),
                        "notices")
