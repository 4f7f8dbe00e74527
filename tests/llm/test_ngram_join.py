"""Links between near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from panelcraft.llm import ngram_join
from panelcraft.llm.ngram_join import link_near_copies


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def searched(docs):
    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), d), d)
    return {d: (len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets))}


def near_copies(seed):
    """Invented texts: chains of edited copies, common passages and very short texts."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefghij") + str(pick.randrange(60))
    passage = [word() for _ in range(25)]
    docs = []
    for _ in range(12):
        base = [word() for _ in range(pick.choice([1, 2, 4, 5, 6, 8, 30, 80, 400]))] + passage * (pick.random() < 0.4)
        for _ in range(pick.choice([1, 2, 9])):
            copy = list(pick.choice([base, copy]) if docs and pick.random() < 0.5 and len(copy) > 3 else base) if docs else list(base)
            for _ in range(pick.randrange(1 + len(copy) // 40 + (pick.random() < 0.5))):
                copy[pick.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    docs += [None, "", " ", "One", "one", docs[0], " ".join(passage), " ".join(passage) + " end"]
    return list(enumerate(docs))


@pytest.mark.parametrize("seed, frequent, block", [(1, 20, 4_000_000), (2, 2, 4_000_000), (3, 3, 900)])
def test_equals_comparison_of_all_pairs(spark, seed, frequent, block):
    docs = near_copies(seed)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS Node")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_copies(frame, frequent, block).collect()} == searched(docs)


def test_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_of_common_passages_form_no_cluster(spark):
    # Made-up texts of ten passages each out of a hundred: all share some with others, no two share most.
    pick = random.Random(5)
    passages = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(20)) for _ in range(100)]
    docs = [(i, " ".join(pick.sample(passages, 10))) for i in range(400)]
    docs += [(400 + i, docs[i][1] + " end") for i in range(5)]
    own = spark.createDataFrame(docs, "doc_id long, text string")
    texts = ngram_join._describe(own).withColumnRenamed("doc_id", "least_id")
    assert ngram_join._clusters(own, texts, ngram_join.FREQUENT).count() == 5
    assert link_near_copies(own).where("doc_id <> component_id").count() == 5


def test_sketches_never_rule_out_a_link():
    pick = np.random.default_rng(2)
    for n in (1, 4, 60, 127, 130, 1000):
        one = pick.integers(0, 2**63, n, np.uint64)
        sets = [np.sort(x) for x in (one, one[:-(-n * 4 // 5)], np.append(one, pick.integers(0, 2**63, n // 4, np.uint64)),
                                     pick.integers(0, 2**63, n, np.uint64))]
        size = np.array([len(x) for x in sets])
        words, begin = ngram_join.set_sketches(np.concatenate(sets), np.append(0, np.cumsum(size)))
        got = ngram_join.may_link(np.zeros(4, int), np.arange(4), size, words, begin)
        assert got[:3].all() and (n < 60 or not got[3])
