"""Repeating passages against a plain search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from panelcraft.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def searched(words):
    """Every run by comparing each word with the one each period later."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((i, end - i, p) for (i, end), p in found.items())


def looping(pick, letters):
    """Invented words: random ones, loops, and loops of loops, cut anywhere."""
    words = []
    for _ in range(pick.randrange(1, 6)):
        unit = [pick.randrange(letters) for _ in range(pick.randrange(1, 70))]
        if pick.random() < 0.4:
            unit = unit[:5] * pick.randrange(2, 12) + unit[:pick.randrange(1, 9)]
        words += (unit * 6)[:int(len(unit) * pick.choice((1, 2.9, 3, 3.1, 4.5)))]
    return words


def test_finds_the_runs_of_a_plain_search():
    pick = random.Random(5)
    total = 0
    for letters in (1, 2, 2, 3, 5) * 60:
        words = looping(pick, letters)
        runs = searched(words)
        assert find_runs(np.unique(words, return_inverse=True)[1]) == runs
        total += len(runs)
    assert total > 300


def test_texts_of_one_table_do_not_mix(spark):
    pick = random.Random(6)
    docs = [(i, " ".join(f"wört{w}" for w in looping(pick, 3))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, " \n"), (103, "la " * 23), (104, "la\x0b" * 24), (105, docs[0][1]), (0, docs[0][1]),
             (None, "x " * 40), (106, "verse one " * 2000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 AS RUNS", "2 AS lang")
    got = collapse_runs(frame)
    assert got.columns == ["doc_id", "lang", "runs", "longest", "collapsed"]
    expected = []
    for doc, text in docs:
        words = (text or "").encode().split()
        runs = searched(words) if doc != 106 else [(0, 4000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        expected.append((doc, runs, longest, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    rows = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["longest"] and tuple(r["longest"]), r["collapsed"]) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_summary_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c " + "d e " * 15), (2, None)], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    looped, empty = summarise_runs(docs).orderBy("doc_id").collect()
    assert tuple(looped) == (1, 1, 3, 30, 2, 15000, digest("3,30,2\n"), digest("a b c d e"))
    assert tuple(empty) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert summarise_runs(docs.limit(0)).count() == 0
