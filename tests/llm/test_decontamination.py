"""Benchmark overlap against a plain search for every window."""

import random
import re

from panelcraft.llm.decontamination import drop_contaminated, measure_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs, items):
    """doc_id -> (n_words, n_hit, sorted ids of the items found)."""
    found = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            b = words(item)
            size = min(10, len(b))
            windows = {tuple(b[i:i + size]) for i in range(len(b) - size + 1)} if b else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
        found[doc_id] = (len(w), len(hit), sorted(ids))
    return found


def made_up_texts():
    """Invented texts: few different words, so that windows and short items repeat often."""
    pick = random.Random(5)
    word = lambda: pick.choice(["a", "B", "c7", "ä", "x-y", "É", "the", "of"])
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(pick.choice([1, 3, 5, 9, 10, 11, 30]) + 3 * (i > 3))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "!!"), (93, items[5][1])]
    docs = [(i, text(pick.randrange(0, 80))) for i in range(60)]
    docs += [(100 + i, text(20) + ", " + items[i][1].upper() + ". " + text(9)) for i in range(12)]
    docs += [(200, None), (201, ""), (202, " \n "), (203, "one " * 3000 + items[7][1])]
    return docs, items


def test_overlap_equals_search(spark):
    docs, items = made_up_texts()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS N_hit", "2 AS item_id")
    got = measure_overlap(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == searched(docs, items)
    assert all(r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["item_ids"]) for r in got)


def test_clean_documents_stay(spark):
    docs, items = made_up_texts()
    frame = spark.createDataFrame(docs + docs[:3], "doc_id long, text string")
    kept = drop_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    want = [d for d, (_, hit, _) in searched(docs, items).items() if not hit]
    assert {r[0] for r in kept.collect()} == set(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in measure_overlap(docs, items).select("doc_id", "n_words", "n_hit").collect()] == [(1, 2, 0)]
    assert measure_overlap(docs.limit(0), items).count() == 0
