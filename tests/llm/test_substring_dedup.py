"""Repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

from panelcraft.llm.substring_dedup import WINDOW, drop_repeats


def searched(docs):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    seen = Counter(tuple(w[i:i + WINDOW]) for _, w in split for i in range(len(w) - WINDOW + 1))
    found = []
    for d, w in split:
        gone = {i + k for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i:i + WINDOW])] > 1 for k in range(WINDOW)}
        found.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(found, key=str)


def test_equals_count_of_windows(spark):
    pick = random.Random(2)
    text = lambda n: "".join(pick.choice(["wört", "a", "the", "Long-word,", "x1", "b"]) + pick.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))
    shared = [text(n) for n in (34, 35, 36, 60, 200)]
    docs = [(i, text(pick.randrange(120)) + pick.choice(shared) + text(pick.randrange(90))) for i in range(60)]
    docs += [(100, text(40) * 3), (101, "a " * 300), (102, None), (103, ""), (104, " \n"), (105, docs[0][1]), (0, docs[0][1]),
             (106, "one" * 5000 + " " + shared[3]), (None, shared[4])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("*", "0 AS KEPT", "1 AS lang")
    got = drop_repeats(frame)
    assert got.columns == ["doc_id", "lang", "n_words", "n_removed", "kept"]
    rows = sorted((tuple(r) for r in got.drop("lang").collect()), key=str)
    assert rows == searched(docs)


def test_texts_that_differ_only_between_long_runs_keep_their_own_words(spark):
    docs = [(10 * n + i, f"{n} " * 60 + own + f" {n}" * 60) for n in range(10) for i, own in enumerate(("one", "two", "three"))]
    got = drop_repeats(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    assert sorted((tuple(r) for r in got.collect()), key=str) == searched(docs)
    assert {r["kept"] for r in got.collect()} == {"one", "two", "three"}


def test_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
