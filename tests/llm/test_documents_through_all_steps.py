"""Every step of the corpus pipeline on small tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def root(spark, tmp_path):
    """Made-up documents: clean ones, toxic ones, copies, a benchmark passage, a footer, and rows with nothing in them."""
    pick = random.Random(5)
    words = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    passage = words(30)
    docs = [(i, f"{words(60)}\n{'you Grobnak w1.' if i % 4 == 0 else words(5)}\nAbout us") for i in range(400)]
    docs += [(1000 + i, docs[1][1]) for i in range(5)] + [(2000, f"{words(40)} {passage} {words(10)}"), (2001, None), (2002, ""), (2003, " \n")]
    rows = [(i, t, "en", "ab"[i % 2] if i != 7 else None, len(t or "")) for i, t in docs] + [(3, docs[3][1], "en", "b", len(docs[3][1]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_step_takes_odd_rows_and_clashing_names(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "'mine' AS score", "doc_id AS n_dropped", "7 AS offending")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        kept[name] = {r["doc_id"]: r for r in after.collect()}
        assert all((r["score"], r["n_dropped"], r["offending"]) == ("mine", i, 7) for i, r in kept[name].items())
        assert stage(spark, docs.limit(0), root).count() == 0
    clean = {i for i in range(400) if i % 4}
    assert len(clean - kept["toxicity"].keys()) == 0 and sum(i in kept["toxicity"] for i in range(0, 400, 4)) <= 5
    assert all("About us" not in r["text"] and r["n_chars"] == len(r["text"]) for i, r in kept["line dedup"].items() if i < 400 and i != 7)
    # The one document without a source is a site of its own.
    assert "About us" in kept["line dedup"][7]["text"]
    assert clean <= kept["near copies"].keys() and not any(1000 + i in kept["near copies"] for i in range(5))
    assert 2000 not in kept["benchmark decontamination"] and {2001, 2002, 2003} <= kept["benchmark decontamination"].keys()


def test_whole_pipeline(spark, root):
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, root).collect()}
    assert 2000 not in left and 1 in left and not any(1000 + i in left for i in range(5))
    assert not any("Grobnak" in t or "About us" in t for i, t in left.items() if i != 7) and len(left) > 200
