"""Notices are found as written, varied and embedded; talk of licences is not."""

from __future__ import annotations

import random

import pytest

from transitlens.llm.licenses import NOTICES, find_licenses, fit, sample_passages

WORDS = "the of and a to in is was that for it with as his on be at by this had not are but from".split()


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return fit([" ".join(rng.choices(WORDS, k=20)) for _ in range(300)])


def test_every_notice_and_variants(model):
    for family, notices in NOTICES.items():
        for notice in notices:
            for text in (notice, notice.upper(), f"Some words before. {notice} And after it."):
                assert [n[1] for n in model.notices(f"first line\n{text}")] == [family], text


def test_other_lines_about_licences(model):
    for line in ("My fishing license was released under protest.", "The software license cost too much.",
                 "Licensed under the table.", "Public version of the work", "GNU", "MIT", ""):
        assert model.notices(line) == [], line
    assert model.notices(None) == []


def test_documents(documents, model):
    rows = [(1, "text\nReleased under the MIT License.\n\nLicensed under CC BY-NC 4.0."), (2, None), (3, ""),
            (3, ""), (4, "the of " * 30_000)]
    docs = documents(rows)
    got = [(r["doc_id"], [(n["line"], n["family"]) for n in r["notices"]]) for r in find_licenses(docs, model).collect()]
    assert sorted(got) == [(1, [(1, "mit"), (3, "creative-commons")]), (2, []), (3, []), (3, []), (4, [])]
    assert sample_passages(docs.where("false")) == [] and len(sample_passages(docs)) >= 2
    assert find_licenses(docs.where("false"), fit([])).count() == 0


@pytest.mark.parametrize("line, families", [
    ("All rights reserved.", ["reserved"]), ("Copyright 2020 Some Name. All rights reserved.", ["reserved"]),
    ("MIT License", ["mit"]), ("Apache License", ["apache"]), ("GNU Lesser General Public License", ["lgpl"]),
    ("# SPDX-License-Identifier: MIT", ["mit"]), ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["mit", "apache"]),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["gpl"]),
    ("SPDX-License-Identifier: Ruby", ["unknown"]), ("Released under the Artistic License.", ["unknown"]),
    ("All rights of way are reserved for trams.", []), ("The MIT license plate was on the blue car.", []),
])
def test_short_reserved_and_unknown_notices(model, line, families):
    assert [n[1] for n in model.notices(line)] == families


def test_several_licences_in_one_line(model):
    def families(text):
        return sorted(n[1] for n in model.notices(text))

    assert families("Dual licensed under the MIT License and the Apache License, Version 2.0.") == ["apache", "mit"]
    assert families("Licensed under either of Apache License, Version 2.0 or MIT License.") == ["apache", "mit"]
    rng = random.Random(2)
    for gap in range(60, 80, 3):
        text = [" ".join(rng.choices(WORDS, k=gap)) for _ in range(4)]
        long = f"{text[0]} Released under the MIT License. {text[1]} Licensed under CC BY 4.0. {text[2]} " \
               f"Released under the MIT License. {text[3]}"
        assert families(long) == ["creative-commons", "mit", "mit"], gap


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
}


@pytest.mark.parametrize("family", WRAPPED)
@pytest.mark.parametrize("sign", ["", "# ", " * "])
def test_a_wrapped_notice_counts_once(model, family, sign):
    notice = "\n".join(sign + x for x in WRAPPED[family].split("\n"))
    assert [n[:2] for n in model.notices(f"A heading\n\n{notice}\n\nMore text.")] == [(2, family)]


def test_unknown_licences_in_other_words(model):
    for line in ("Licensed under the EUPL v1.2 or later", "This may be used under the terms of the Foo Public Licence",
                 "Published under the Quux License, version 4."):
        assert [n[1] for n in model.notices(line)] == ["unknown"], line
    for line in ("Unless required by law, software distributed under the License is distributed as it is.",
                 "The shop is open under the terms of the new owner.", "A licence to fish is sold under the old bridge."):
        assert model.notices(line) == [], line


def test_planted_notices_as_by_plain_search(model):
    """One-line notices among made-up prose, found where a search for their words finds them."""
    rng = random.Random(5)
    planted = [(f, n) for f, notices in NOTICES.items() for n in notices]
    for _ in range(150):
        lines = [" ".join(rng.choices(WORDS, k=rng.randint(3, 60))) + "." for _ in range(rng.randint(1, 12))]
        for _, notice in rng.sample(planted, rng.randint(0, 3)):
            lines.insert(rng.randint(0, len(lines)), notice)
        expected = [(i, f) for i, x in enumerate(lines) for f, n in planted if x == n]
        assert [n[:2] for n in model.notices("\n".join(lines))] == expected
