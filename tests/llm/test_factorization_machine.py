"""The factorisation machine: accuracy on unseen texts, the pair sum, and odd rows."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from panelcraft.llm import factorization_machine as machine
from panelcraft.llm.jobs import text_quality


def test_pairs_equal_a_plain_sum():
    pick = np.random.default_rng(2)
    size = (1 << machine.TABLE_BITS) + machine.N_STATISTICS
    model = machine.QualityModel(0.1, pick.normal(size=size), pick.normal(size=(size, machine.FACTORS)) / 9,
                                 np.zeros(machine.N_STATISTICS), np.ones(machine.N_STATISTICS))
    text = pa.array(["One two. One, three!\nFour # 5", ""])
    (*_, of, place, statistics), = machine._features(text)
    for i, score in enumerate(machine.score_arrays(text, np.zeros((2, 0)), model)):
        x = {int(p): (of == i).sum() ** -0.5 for p in place[of == i]}
        x |= {(1 << machine.TABLE_BITS) + k: v for k, v in enumerate(np.clip(statistics[i], -4, 4) / 2)}
        z = 0.1 + sum(model.weights[p] * v for p, v in x.items())
        z += sum(model.factors[p] @ model.factors[q] * x[p] * x[q] for p, q in combinations(x, 2))
        np.testing.assert_allclose(score, 1 / (1 + np.exp(-z)), rtol=1e-9)


def test_learns_what_only_pairs_tell(spark):
    # Made-up texts: either word alone is fine, both together are bad.
    pick = random.Random(1)
    docs = []
    for i in range(1200):
        red, blue = pick.random() < 0.5, pick.random() < 0.5
        words = ["red"] * red + ["blue"] * blue + [pick.choice("abcdefgh") for _ in range(6)]
        docs.append((i, " ".join(pick.sample(words, len(words))), 1 - (red == blue)))
    docs += [(None, "red", 1), (2000, None, None), (2001, "", 7)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, quality int").selectExpr("*", "0 AS SCORE", "IF(doc_id % 2 = 0, NULL, 3) AS size")
    model = machine.fit_quality(frame, frame.where("doc_id < 800 OR doc_id IS NULL").select("doc_id", "quality"), ["size"])
    rows = machine.score_quality(frame, model, ["size"]).where("doc_id >= 800").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "quality", "size", "score"}
    unseen = [r for r in rows if r["quality"] in (0, 1)]
    assert sum((r["score"] >= 0.5) == r["quality"] for r in unseen) >= 0.95 * len(unseen) == 380
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_labels(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = machine.fit_quality(texts, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in machine.score_quality(texts, model).collect()] == [0.5, 0.5]
    assert machine.score_quality(texts.limit(0), model).count() == 0


def test_held_out_documents_of_the_tables(spark, data_dir):
    scored = text_quality(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 50
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").count()
