"""Licenses of files and pages, from their own text or a license file above them.

Sentences that name a license, or hold the wording by which one is known, are
compared with templates by the cosine of their sparse TF-IDF vectors. The
weights come from the templates alone, so that a text has the same license in
every collection. A file without a license of its own inherits that of the
license file in the nearest directory above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import row_key, without
from panelcraft.session import scratch_table

# License identifiers with the names by which texts call them.
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0"),
    ("MIT", "MIT License"), ("MIT", "MIT Licence"), ("MIT", "under MIT"), ("MIT", "under the MIT"),
    ("ISC", "ISC License"), ("Zlib", "zlib License"), ("Unlicense", "The Unlicense"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-2-Clause", "2-Clause BSD"),
    ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-3-Clause", "3-Clause BSD"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "MPL 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "EPL 2.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"), ("Artistic-2.0", "Artistic License 2.0"), ("CC0-1.0", "CC0 1.0"),
)
# The GNU licenses: identifier, full name and versions.
GNU = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
# The Creative Commons licenses: their terms in short and in full.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# How notices bring in a license's name.
NOTICES = (
    "%s", "Licensed under the %s", "Released under the %s", "This work is licensed under a %s International License",
    "Unless otherwise noted, the content on this site is licensed under the %s", "Text is available under the %s",
    "This file is distributed under the terms of the %s", "This project is open source and uses the %s",
    "Licensed under the %s (the License); you may not use this file except in compliance with the License",
    "This Source Code Form is subject to the terms of the %s",
    "This program is free software: you can redistribute it and/or modify it under the terms of the %s",
)
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the %s as published "
              "by the Free Software Foundation, either version %s of the License, or (at your option) any later version")
# Sentences of license texts that do not name the license: the words that call for a comparison, and the sentence.
WORDINGS = (
    ("MIT", "hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the Software), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("MIT", "hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
     "this software"),
    ("ISC", "use copy modify and or distribute", "Permission to use, copy, modify, and/or distribute this software for any purpose "
     "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all "
     "copies"),
    ("BSD-3-Clause", "neither the name of", "Neither the name of the copyright holder nor the names of its contributors "
     "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("Unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain"),
)
# The opening of both BSD licenses; it decides only where the file holds nothing more telling.
BSD_OPENING = ("BSD-2-Clause", "redistribution and use in source", "Redistribution and use in source and binary forms, with or "
               "without modification, are permitted provided that the following conditions are met")

SPEAKS_OF_LICENSE = (r"(?i)licen[cs]|permission (is hereby|to use)|redistribution and use|public domain|creative ?commons"
                     r"|\bCC[ -]?(BY|0)\b|endorse or promote")
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|licen[cs]ing|copying|copyright|legal|terms)([._-].*)?$"
LEAST_COSINE = 0.5
LONGEST_NAME = 7

INLINE_TAG = r"(?i)</?(a|abbr|b|bdi|cite|code|em|font|i|img|kbd|mark|q|s|small|span|strong|sub|sup|time|tt|u|wbr)(\s[^<>]*)?/?>"
DEED_LINK = r"(?i)<a\s[^<>]*creativecommons\.org/licenses/([a-z-]+)/([0-9.]+)[^<>]*>"
COMMENT_MARK = r"(?m)^[ \t]*(/\*+|\*+/?|//+|#+|;+|--+|%+)?[ \t]*"


def _plain(text: Column) -> Column:
    """Lower-case words parted by one space; versions lose their ".0" and the word before them."""
    steps = (
        (r"[^\p{L}\p{N}.]+", " "), (r"(?<![0-9])\.|\.(?![0-9])", " "), (r"(\b|(?<=gpl))v(ersion)? *(?=[0-9])", " "),
        (r"(?<=[0-9])\.0\b", ""), (r" +", " "))
    text = F.lower(text)
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return F.btrim(text)


def _templates(spark: SparkSession) -> DataFrame:
    """Every template with its words, their number ``n``, and the ``name`` that a sentence must hold to be compared."""
    named = list(NAMES)
    texts = [(*wording, False) for wording in WORDINGS] + [(*BSD_OPENING, True)]
    for short, full, versions in GNU:
        for v in versions:
            major = v.removesuffix(".0")
            named += [(f"{short}-{v}", f"{full}, version {v}"), (f"{short}-{v}", f"{short} {v}"), (f"{short}-{v}", f"GNU {short} {v}"),
                      (f"{short}-{v}", f"version {v} of the {full}")]
            texts.append((f"{short}-{v}", f"{full} as published by", GNU_NOTICE % (full, major), False))
    for v in CREATIVE_COMMONS_VERSIONS:
        for short, full in CREATIVE_COMMONS:
            named += [(f"CC-{short}-{v}", f"CC {short} {v}"), (f"CC-{short}-{v}", f"Creative Commons {full} {v}")]
    texts += [(license, name, notice % name, False) for license, name in named for notice in NOTICES]
    texts += [(i, f"License Identifier {i}", f"SPDX-License-Identifier: {i}", False)
              for i in sorted({license for license, *_ in texts})]
    values = ", ".join(f"({n}, '{i}', '{name}', '{text}', {shared})" for n, (i, name, text, shared) in enumerate(texts))
    rows = spark.sql(f"SELECT * FROM VALUES {values} AS t(template, license, name, text, shared)")
    return rows.select("template", "license", _plain(F.col("name")).alias("name"), "shared",
                       F.split(_plain(F.col("text")), " ").alias("words"), F.lit(len(texts)).alias("n"))


def match_licenses(sentences: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(sentence, license, cosine, shared) for each distinct ``sentence`` that comes near a template.

    A sentence is compared with the templates whose license it names. shared
    marks wordings that another license has too. The templates are a fixed
    table of about a thousand rows, small enough to broadcast.
    """
    templates = _templates(sentences.sparkSession)
    counts = templates.select("template", "n", F.explode("words").alias("term")).groupBy("template", "n", "term").agg(
        F.count("*").alias("tf"))
    rarity = counts.groupBy("n", "term").agg(F.count("*").alias("df")).select("term", (1 + F.log(F.col("n") / F.col("df"))).alias("idf"))
    weights = counts.join(F.broadcast(rarity), "term").select("template", "term", "idf", (F.col("tf") * F.col("idf")).alias("weight"))
    lengths = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))

    words = sentences.where("sentence IS NOT NULL").select("sentence").distinct().withColumn(
        "words", F.split(_plain(F.col("sentence")), " "))
    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.lit(LONGEST_NAME)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: F.array_join(F.slice("words", i, n), " "))))
    near = words.select("sentence", "words", F.explode(F.array_distinct(runs)).alias("name")).join(
        F.broadcast(templates.drop("words", "n")), "name")
    terms = near.select("sentence", "template", "license", "shared", F.explode("words").alias("term")).groupBy(
        "sentence", "template", "license", "shared", "term").agg(F.count("*").alias("tf"))
    # Words that no template has weigh as little as the commonest ones.
    weighed = terms.join(F.broadcast(rarity), "term", "left").withColumn("own", F.col("tf") * F.coalesce("idf", F.lit(1.0))).join(
        F.broadcast(weights.select("template", "term", "weight")), ["template", "term"], "left")
    return weighed.groupBy("sentence", "template", "license", "shared").agg(
        F.sum(F.col("own") * F.col("weight")).alias("dot"), F.sqrt(F.sum(F.col("own") ** 2)).alias("own_length")).join(
        F.broadcast(lengths), "template").withColumn("cosine", F.col("dot") / F.col("own_length") / F.col("length")).where(
        F.col("cosine") >= least_cosine).groupBy("sentence").agg(_nearest("license", "cosine", "shared").alias("best")).select(
        "sentence", "best.*")


def _nearest(*columns: str) -> Column:
    """The match with the greatest cosine, telling ones first, then by name."""
    return F.min_by(F.struct(*columns), F.struct("shared", -F.round("cosine", 9), "license"))


def _sentences(text: Column) -> Column:
    """Sentences and single lines that speak of a license; markup, comment marks and line ends inside sentences are gone."""
    steps = (
        (r"(?is)<(script|style)\b.*?</\1\s*>", "\n\n"), (DEED_LINK, " CC $1 $2 "), (INLINE_TAG, ""), (r"<!--|-->|<[^<>]*>", "\n\n"),
        (r"&nbsp;|&#160;|\r", " "), (COMMENT_MARK, ""))
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    parted = F.split(text, r"\n{2,}|(?<=[.;!?])\s+(?=\p{Lu})")
    joined = F.transform(parted, lambda x: F.btrim(F.regexp_replace(x, r"\s+", " ")))
    lines = F.transform(F.split(text, r"\n|(?<=[.;!?])\s+(?=\p{Lu})"), lambda x: F.btrim(x))
    return F.filter(F.array_union(joined, lines), lambda x: x.rlike(SPEAKS_OF_LICENSE))


def scan_licenses(files: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``files`` (path, text) without text but with license, cosine and inherited_from.

    ``text`` may be plain text, source code or HTML. A file that names several
    licenses takes the one nearest to its template, the first by name among
    equals. inherited_from is the directory whose license file (LICENSE,
    COPYING, a site's /license page) gave the license, NULL where the file has
    its own; ordinary neighbours give nothing. A NULL path has no directory; a
    NULL or empty text names no license; equal rows get equal results.
    """
    own = without(files, ("license", "cosine", "inherited_from", "_sentences", "_dir", "_best", "_from", "_id", "_file"))
    path = F.regexp_replace("path", r"/+$", "")
    slim = own.withColumns({
        "_sentences": F.when(F.col("text").rlike(SPEAKS_OF_LICENSE), _sentences(F.col("text"))),
        "_dir": F.regexp_extract(path, r"^(.*)/[^/]*$", 1), "_file": F.regexp_extract(path, r"([^/]*)$", 1),
        "_id": row_key("path", "text")}).drop("text")
    slim = scratch_table(slim, "license-files")
    named = slim.select("_id", "_dir", "_file", F.explode("_sentences").alias("sentence"))
    matched = scratch_table(match_licenses(named, least_cosine), "license-matches")
    best = scratch_table(named.join(matched, "sentence").groupBy("_id", "_dir", "_file").agg(
        _nearest("license", "cosine").alias("_best")), "file-licenses")

    given = best.where(F.col("_dir").isNotNull() & F.col("_file").rlike(LICENSE_FILE)).groupBy(F.col("_dir").alias("above")).agg(
        F.min("_best.license").alias("given"))
    steps = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = slim.where("_dir IS NOT NULL").select("_dir").distinct().select("_dir", F.explode(above).alias("above"))
    nearest = directories.join(given, "above").groupBy("_dir").agg(
        F.max_by(F.struct("above", "given"), F.length("above")).alias("_from"))
    joined = slim.join(best.select("_id", "_best"), "_id", "left").join(nearest, "_dir", "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in own.columns if c != "text"], F.coalesce("_best.license", "_from.given").alias("license"),
        "_best.cosine", F.when(F.col("_best").isNull(), F.col("_from.above")).alias("inherited_from"))
