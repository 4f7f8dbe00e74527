"""Licenses of invented files and pages."""

import math
from collections import Counter

import pytest

from panelcraft.llm.licenses import _templates, match_licenses, scan_licenses

OWN = [
    ("<p>Licensed under <a href='/by'>CC BY 4.0</a></p>", "CC-BY-4.0"),
    ("<footer>© Ann. <b>Text</b> is available under the CC BY-SA 3.0 license.</footer>", "CC-BY-SA-3.0"),
    ("<a rel='license' href='https://creativecommons.org/licenses/by-nc/4.0/'><img src='x.png'></a>", "CC-BY-NC-4.0"),
    ("<!-- SPDX-License-Identifier: MIT --><p>text", "MIT"),
    ("// SPDX-License-Identifier: GPL-3.0-or-later\nint main;", "GPL-3.0"),
    ("        GNU GENERAL PUBLIC LICENSE\n          Version 3, 29 June 2007\n\n Preamble", "GPL-3.0"),
    ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU Lesser General\n"
     "# Public License version 2.1 as published.\n", "LGPL-2.1"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
     "conditions\nare met:\n", "BSD-2-Clause"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
     "conditions\nare met:\n\nNeither the name of Ann nor the names of its contributors may be used\nto endorse or promote products "
     "derived from this software without\nspecific prior written permission.", "BSD-3-Clause"),
    ("a line\nReleased under the MIT License.\nanother line", "MIT"),
    ("All rights reserved.", None), ("Students at MIT need a license to drive.", None),
    ("Licensed under the Apache License, Version 3.0", None), ("<script>/* MIT License */</script><p>text</p>", None),
    ("", None), (None, None), ("license " * 50_000, None),
]


def test_notices_headers_and_tags(spark):
    files = [(i, f"d{i}/f", text) for i, (text, _) in enumerate(OWN)]
    got = {r["id"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "id int, path string, text string")).collect()}
    assert [got[i] for i in range(len(OWN))] == [license for _, license in OWN]


def test_only_license_files_pass_their_license_on(spark):
    files = [("r/LICENSE", "Released under the MIT License"), ("r/src/a.py", "code"),
             ("r/src/b.py", "x\nLicensed under the Apache License, Version 2.0\ny"), ("r/src/deep/c.py", None),
             ("r/lib/COPYING.txt", "GNU General Public License, version 2"), ("r/lib/x/y/z.c", "code"), ("r/lib/x/y/z.c", "code"),
             ("site/license/", "<p>Licensed under CC BY 4.0"), ("site/en/7/", "All rights reserved"), ("other/e", "code"), (None, "code")]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string").selectExpr("*", "1 AS License", "2 AS _dir")).collect()
    assert sorted((r["path"] or "", r["license"] or "", r["inherited_from"] or "") for r in rows) == sorted([
        ("r/LICENSE", "MIT", ""), ("r/src/a.py", "MIT", "r"), ("r/src/b.py", "Apache-2.0", ""), ("r/src/deep/c.py", "MIT", "r"),
        ("r/lib/COPYING.txt", "GPL-2.0", ""), ("r/lib/x/y/z.c", "GPL-2.0", "r/lib"), ("r/lib/x/y/z.c", "GPL-2.0", "r/lib"),
        ("site/license/", "CC-BY-4.0", ""), ("site/en/7/", "CC-BY-4.0", "site"), ("other/e", "", ""), ("", "", "")])


def test_cosine_equals_brute_force(spark):
    templates = [(r["license"], r["name"], Counter(r["words"])) for r in _templates(spark).collect()]
    seen = Counter(word for _, _, words in templates for word in words)
    rarity = {word: 1 + math.log(len(templates) / n) for word, n in seen.items()}

    def vector(words):
        weights = {word: n * rarity.get(word, 1) for word, n in words.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    sentences = ["our texts are licensed under the cc by sa 4 license", "the mit license covers our little program",
                 "this program uses the gnu general public license 2 and the mit license"]
    got = {r["sentence"]: r["cosine"] for r in match_licenses(
        spark.createDataFrame([(s,) for s in sentences], "sentence string"), least_cosine=0.0).collect()}
    for sentence in sentences:
        own = vector(Counter(sentence.split()))
        best = max(sum(own.get(word, 0) * w for word, w in vector(words).items())
                   for _, name, words in templates if f" {name} " in f" {sentence} ")
        assert got[sentence] == pytest.approx(best)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
