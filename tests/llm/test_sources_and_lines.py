"""Source mixing and boilerplate lines on small invented tables."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelcraft.llm.curriculum import mix_sources, training_order
from panelcraft.llm.line_dedup import drop_boilerplate
from panelcraft.llm.ngram_join import drop_near_copies


def shared_out(sizes, weights=(3, 1, 2), volume=1.5, most=2):
    """Targets by sharing again and again what capped sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = volume * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def sourced():
    pick = random.Random(6)
    rows = [(i, "w " * pick.randrange(1, 40), pick.choice(["a", "a", "a", "a", "b", "B", "é", "", None])) for i in range(700)]
    return rows + [(800, None, "a"), (801, "", "empty"), (None, "w w", "b"), (5, *rows[5][1:])]


def test_mix_meets_targets(spark):
    rows = sourced()
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0 AS Taken")
    got = mix_sources(frame).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    target = shared_out(sizes)
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert sorted(map(str, mix_sources(frame.repartition(7)).collect())) == sorted(map(str, got))
    order = training_order(frame.drop("Taken")).collect()
    assert sum(len(r["text"].split()) for r in order) == sum(taken.values())
    assert [r["position"] for r in order] == sorted(r["position"] for r in order)


def cleaned_pages(spark, pages):
    """What line dedup and the search for near copies leave of pages of one site."""
    frame = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").withColumn("source", F.lit("x"))
    return [r["text"] for r in drop_near_copies(drop_boilerplate(frame, "source").select("doc_id", "text", "source")).orderBy("doc_id").collect()]


def test_pages_with_more_boilerplate_than_text_keep_their_own(spark):
    pick = random.Random(2)
    words = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    shared = [words(50) for _ in range(10)]
    own = [words(40) for _ in range(40)]
    assert cleaned_pages(spark, ["\n".join([*shared[:5], text, *shared[5:]]) for text in own]) == own


def test_footer_goes_from_a_site_of_copies_and_one_of_each_article_stays(spark):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    articles = [[words(30) for _ in range(6)] for _ in range(10)]

    def edited(article, i):
        lines = [list(line) for line in article]
        if i:
            lines[i % 6][i % 30] = f"edit{i}"
        return "\n".join([*map(" ".join, lines), "About us | Contact | Terms"])

    left = cleaned_pages(spark, [edited(article, i // 4) for i in range(200) for article in articles])
    assert left == ["\n".join(map(" ".join, article)) for article in articles]


def test_lines_common_on_one_site_go(spark):
    pages = [(i, "x", f"own {i}\n Footer \n\nmore {i}") for i in range(20)] + [(20 + i, None, f"own {i}\nFooter") for i in range(2)]
    pages += [(30, "x", None), (31, "x", ""), (32, "x", "Footer"), (33, "y", "Footer\na")] + [(40 + i, "z", f"t{i}\nt") for i in range(4)]
    got = {r["doc_id"]: r for r in drop_boilerplate(
        spark.createDataFrame(pages, "doc_id long, source string, text string").selectExpr("*", "9 AS N_lines"), "source").collect()}
    assert (got[3]["text"], got[3]["n_lines"], got[3]["n_dropped"]) == ("own 3\n\nmore 3", 3, 1)
    assert all(got[i]["text"] == text and got[i]["n_dropped"] == 0 for i, _, text in pages[20:])


def test_lines_on_a_small_part_of_a_site_go(spark):
    pages = [(i, "x", f"own {i} text {i} here\nFooter" if i % 50 == 0 else f"own {i} text {i} here") for i in range(600)]
    got = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), "source").collect()
    assert all(r["text"] == f"own {r['doc_id']} text {r['doc_id']} here" for r in got)


def test_near_copies_keep_the_lines_they_share(spark):
    article = [" ".join(f"w{line}x{k}" for k in range(9)) for line in range(20)]
    copies = ["\n".join([*article[:i], f"changed {i}", *article[i + 1:], "Footer"]) for i in range(6)]
    others = [f"page {i} has {i} words {i} of {i} its own\nFooter" for i in range(20)]
    pages = [(i, "x", text) for i, text in enumerate(copies + others)]
    got = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), "source").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: text.removesuffix("\nFooter") for i, _, text in pages}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, path string")
    assert mix_sources(none).count() == training_order(none).count() == 0
    assert drop_boilerplate(none, "source").count() == 0
