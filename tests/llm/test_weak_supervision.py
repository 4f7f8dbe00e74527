"""Text counts against plain Python, and votes against known answers."""

import random
import re
from collections import Counter

from panelcraft.llm.weak_supervision import COUNTS, fit_votes, judge_quality


def counted(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_counts(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(["a", "b ", "é\t", "\n", " ", "|", "🙂 ", "$", "\r\n", "\x0b", "a a a "]) for _ in range(n))
             for n in [*range(40), 200, 900]]
    texts += [None, "", " \n ", "x", "one two", "one two one two one two", "same\nsame\n \nsame"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS N_Words", "2 AS kept")
    got = {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in judge_quality(rows).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_votes_find_the_reliable_rules():
    """Made-up votes: three good rules and one that guesses."""
    pick = random.Random(1)
    patterns, right = Counter(), {}
    for _ in range(5000):
        good = pick.random() < 0.8
        say = lambda p: (1 if good else -1) * (1 if pick.random() < p else -1)
        pattern = (say(0.9), say(0.9), say(0.85), say(0.5))
        patterns[pattern] += 1
        right[pattern] = right.get(pattern, 0) + good
    prior, odds = fit_votes(patterns, 4)
    assert prior > 0.8
    assert min(odds[0][1], odds[1][1]) > 0.8 > 0.3 > abs(odds[3][1])
    assert max(odds[0][-1], odds[1][-1]) < -1 < -0.3 < odds[3][-1]


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id int, text string")).count() == 0
