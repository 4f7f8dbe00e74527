"""Toxicity learnt from document labels, on invented words."""

import random

from panelcraft.llm.toxicity import fit_toxicity, score_toxicity


def made_up(n):
    """Made-up documents; the toxic ones hide one sentence with an invented slur."""
    pick = random.Random(8)
    sentence = lambda: " ".join(f"w{pick.randrange(400)}" for _ in range(8)) + "."
    docs, labels = [], []
    for i in range(n):
        lines = [sentence() for _ in range(pick.randrange(1, 9))]
        if i % 4 == 0:
            lines.insert(pick.randrange(len(lines) + 1), f"you Grobnak{pick.choice('abcdef')} w1.")
        docs.append((i, " ".join(lines)))
        labels.append((i, int(i % 4 == 0)))
    return docs, labels


def test_held_out_documents_and_sentences(spark):
    docs, labels = made_up(600)
    texts = spark.createDataFrame(docs + [(900, None), (901, ""), (902, " \n ")], "doc_id long, text string").selectExpr("*", "1 AS SCORE")
    model = fit_toxicity(texts, spark.createDataFrame(labels[:400] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in score_toxicity(texts, model).collect()}
    assert all(got[i]["score"] == 0 and not got[i]["offending"] for i in (900, 901, 902))
    right = sum((got[i]["score"] >= 0.5) == bool(toxic) for i, toxic in labels[400:])
    assert right >= 0.97 * 200
    found = [s for i, toxic in labels[400:] if toxic for s in got[i]["offending"]]
    assert sum("Grobnak" in s for s in found) >= 0.95 * len(found) > 40


def test_length_makes_no_text_toxic(spark):
    docs, labels = made_up(600)
    model = fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    book = "\n".join(text for (_, text), (_, toxic) in zip(docs, labels) if not toxic) * 20
    rows = spark.createDataFrame([(1, book), (2, book + " You Grobnakc w1.")], "doc_id long, text string")
    clean, toxic = score_toxicity(rows, model).orderBy("doc_id").collect()
    assert clean["score"] < 0.5 <= toxic["score"] and toxic["offending"] == ["You Grobnakc w1."]


def test_without_labels(spark):
    texts = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_toxicity(texts, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(texts, model).head()["score"] < 0.01
    assert score_toxicity(texts.limit(0), model).count() == 0
