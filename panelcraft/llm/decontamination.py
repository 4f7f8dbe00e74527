"""Benchmark passages in documents, found by winnowing.

Of every window of ten words only one five-word run is kept, the one with
the lowest hash. Two texts that share ten words in a row keep the same run
from them, so joining the kept runs of documents and benchmark items misses
no shared window. Each kept run carries the words around it, and a joined
pair is extended over them to the passage that both texts have in common.

Items of fewer than ten words are matched whole: documents also offer their
runs of those lengths, of which there are nine at most.

A bit table of fixed size, set from the benchmark's runs, spares documents
from sending runs that no item has. It grows full on very large benchmarks,
which costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import row_key, without
from panelcraft.llm.hashfilter import filled_places, may_have
from panelcraft.llm.wordarrays import (
    NOT_ALNUM, Words, find_words, mix, run_hashes, texts_in_slices, whole_runs,
)
from panelcraft.session import scratch_table

WINDOW = 10
RUN = 5
SIDE = WINDOW - RUN
FILTER_BITS = 22
MARKS = "array<struct<print: bigint, at: int, length: int, around: array<bigint>>>"
_FOUND = ("n_words", "n_hit", "n_items", "item_ids", "contaminated")


def _kept_runs(words: Words, runs: np.ndarray) -> np.ndarray:
    """The first word of the lowest-hashed run of each window; the leftmost of equals."""
    windows = whole_runs(words, WINDOW)
    lowest, at = runs[windows + SIDE], windows + SIDE
    for step in range(SIDE - 1, -1, -1):
        other = runs[windows + step]
        better = other <= lowest
        lowest, at = np.where(better, other, lowest), np.where(better, windows + step, at)
    return np.unique(at)


def winnow(column: pa.Array, lengths: list[int], wanted: np.ndarray | None, items: bool) -> pa.Array:
    """Each text's number of words and its marks, one for each kept or whole run.

    lengths: WINDOW for the kept runs, smaller numbers for whole runs of so
    many words. wanted: the bit table that marks must pass. items: the texts
    are benchmark items, where a whole run must be all of the item.
    """
    none = np.zeros(0, np.int64)
    counts, sizes = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    parts = [(none.astype(np.uint64), none, none, np.zeros((0, WINDOW + SIDE), np.uint64))]
    for low, high, data, limits in texts_in_slices(column):
        words = find_words(data, limits, NOT_ALNUM, lower=True)
        counts[low:high] = words.per_text
        if not len(words.start):
            continue
        h, text = words.hashes(), words.text_of_word()
        found = [(none, none.astype(np.uint64), none)]
        for length in lengths:
            runs = run_hashes(h, RUN if length == WINDOW else length)
            at = _kept_runs(words, runs) if length == WINDOW else whole_runs(words, length)
            if items and length < WINDOW:
                at = at[words.per_text[text[at]] == length]
            found.append((at, mix(runs[at] + np.uint64(length)), np.full(len(at), length)))
        at, prints, length = map(np.concatenate, zip(*found))
        if wanted is not None:
            passed = may_have(wanted, prints)
            at, prints, length = at[passed], prints[passed], length[passed]
        order = np.argsort(at, kind="stable")
        at, prints, length = at[order], prints[order], length[order]
        sizes[low:high] = np.bincount(text[at], minlength=high - low)
        first, end = words.first[text[at]], words.first[text[at] + 1]
        near = at[:, None] + np.arange(-SIDE, WINDOW)
        own = (near >= first[:, None]) & (near < end[:, None])
        # Places outside the text differ between documents and items, so that they never agree.
        around = np.where(own, h[np.clip(near, 0, len(h) - 1)], np.uint64(items))
        parts.append((prints, at - first, length, around))
    prints, at, length, around = map(np.concatenate, zip(*parts))
    marks = pa.StructArray.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(length.astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (WINDOW + SIDE)),
                                  pa.array(around.ravel().view(np.int64)))],
        ["print", "at", "length", "around"])
    limits = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.ListArray.from_arrays(pa.array(limits), marks)], ["n_words", "marks"])


def _marked(texts: DataFrame, lengths: list[int], wanted: np.ndarray | None, items: bool) -> DataFrame:
    """``texts`` with the column text replaced by n_words and marks."""
    @F.arrow_udf(f"struct<n_words: bigint, marks: {MARKS}>")
    def mark(text: pa.Array) -> pa.Array:
        return winnow(text, lengths, wanted, items)

    marked = texts.withColumn("text", mark.asNondeterministic()("text"))
    return marked.select(*[c for c in texts.columns if c != "text"], "text.n_words", "text.marks")


def _agreeing(places: range) -> Column:
    """How many of these places in a row have the same word in both texts."""
    result = F.lit(len(places))
    for n, place in reversed(list(enumerate(places))):
        result = F.when(F.col("d.around")[place] != F.col("b.around")[place], n).otherwise(result)
    return result


def find_passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``benchmark`` (item_id, text) occur in ``docs`` (_key, text and more).

    Returns every document with n_words in place of its text, and the passages
    as (_key, first, last, item_id): places of words in the document, both
    included.
    """
    item_marks = scratch_table(
        _marked(benchmark.select("item_id", "text"), list(range(1, WINDOW + 1)), None, True)
        .select("item_id", F.explode("marks").alias("m")).select("item_id", "m.*"), "benchmark-marks")
    lengths = sorted(r[0] for r in item_marks.select("length").distinct().collect())
    wanted = filled_places(item_marks, "print", FILTER_BITS)

    marked = scratch_table(_marked(docs, lengths, wanted, False), "document-marks")
    d = marked.select("_key", F.explode("marks").alias("m")).select("_key", "m.*").alias("d")
    joined = d.join(item_marks.alias("b"), (F.col("d.print") == F.col("b.print")) & (F.col("d.length") == F.col("b.length")))
    before = F.when(F.col("d.length") < WINDOW, 0).otherwise(_agreeing(range(SIDE - 1, -1, -1)))
    after = F.when(F.col("d.length") < WINDOW, F.col("d.length")).otherwise(_agreeing(range(SIDE, SIDE + WINDOW)))
    passages = joined.select("_key", (F.col("d.at") - before).alias("first"), (F.col("d.at") + after - 1).alias("last"),
                             "item_id", "d.length").where("last - first + 1 >= length").drop("length")
    return marked.drop("marks"), passages


def measure_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without text but with its overlap with the benchmark.

    Adds n_words, n_hit (words inside any shared window), n_items, item_ids
    (sorted as text) and contaminated. NULL and empty texts have no words and
    no hits. Repeated rows get equal results. Items without an id count as
    hits but are not listed. Input columns of the added names are replaced.
    """
    keyed = without(docs, (*_FOUND, "_key", "marks")).withColumn("_key", row_key("doc_id", "text"))
    counted, passages = find_passages(keyed, benchmark)
    places = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    hits = passages.groupBy("_key").agg(
        F.size(places).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return counted.join(hits, "_key", "left").drop("_key").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", none)}).withColumns({
            "n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    _, passages = find_passages(keyed.select("_key", "text"), benchmark)
    hit = scratch_table(passages.select("_key").distinct(), "contaminated-keys")
    return keyed.join(hit, "_key", "left_anti").select(*[f"`{c}`" for c in docs.columns])
