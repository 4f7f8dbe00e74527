"""Toxicity by multiple-instance learning.

Labels say only whether a whole document is toxic. The model gives each
sentence a probability of its own and joins them by noisy-or: a document is
clean only if every sentence is. Trained against document labels, the blame
settles on the sentences that toxic documents have and clean ones lack, so
the same model also points at the offending sentences.

Every harmless sentence keeps a small chance of being toxic. Joined over a
book these chances would add up to certainty, so of the sentences that are
likelier clean than toxic only the worst one counts, save for close calls.

A sentence's features are its words and their first four, five and six bytes
(case of A-Z ignored), hashed into a table of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without
from panelcraft.llm.wordarrays import Words, find_words, texts_in_slices

TABLE_BITS = 20
OPENINGS = (4, 5, 6, None)
# Labelled documents of each class that the model is fitted on, at most.
MOST_PER_CLASS = 4000
# Least chi-square between a feature and the label for the feature to count.
LEAST_CHI_SQUARE = 11.0
STEPS = 400
# Log odds of a sentence between which its say in the document's score rises from none to all.
BACKGROUND = (-1.0, 0.0)

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?")] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _features(words: Words) -> np.ndarray:
    """One row for each opening length, one column for each word."""
    shift = np.uint64(64 - TABLE_BITS)
    kinds = [(words.hashes(size) + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) >> shift
             for k, size in enumerate(OPENINGS)]
    return np.stack(kinds).astype(np.int32)


def _sentences(words: Words) -> np.ndarray:
    """The first word of each sentence; sentences end at . ! ? a line's end and a text's end."""
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.cumsum(words.data == 10)
    begins = np.ones(n, bool)
    begins[1:] = _SENTENCE_END[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.start[:-1]])
    begins[words.first[:-1][words.per_text > 0]] = True
    return np.flatnonzero(begins)


def fit_arrays(column: pa.Array, toxic: np.ndarray, share: float | None = None) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    The toxic texts weigh ``share`` of all, by default as many as there are.
    Without both classes nothing can be learnt and every text scores 0.
    """
    size = 1 << TABLE_BITS
    model = ToxicityModel(np.zeros(size, np.float32), -30.0)
    if toxic.all() or not toxic.any():
        return model
    seen = [np.zeros(size), np.zeros(size)]
    kept: list[tuple[int, Words, np.ndarray]] = []
    for low, _, data, limits in texts_in_slices(column):
        words = find_words(data, limits, lower=True)
        found = _features(words)
        text = words.text_of_word()
        once = np.unique(np.tile(text, len(found)) * size + found.ravel())
        for label in (0, 1):
            seen[label] += np.bincount((once % size)[toxic[low + once // size] == label], minlength=size)
        kept.append((low, words, found))
    ill, well = toxic.sum(), (~toxic.astype(bool)).sum()
    a, b = seen[1], seen[0]
    all_docs, with_it = ill + well, seen[0] + seen[1]
    chi = all_docs * (a * (well - b) - b * (ill - a)) ** 2 / np.maximum(ill * well * with_it * (all_docs - with_it), 1)
    number = np.full(size, -1, np.int32)
    chosen = np.flatnonzero((chi >= LEAST_CHI_SQUARE) & (with_it >= 2))
    number[chosen] = np.arange(len(chosen))

    doc_of_sentence, feature, place, sentences = [], [], [], 0
    for low, words, found in kept:
        first = _sentences(words)
        doc_of_sentence.append(low + words.text_of_word()[first])
        which = np.zeros(len(words.start), np.int64)
        which[first[1:]] = 1
        which = np.cumsum(which) + sentences
        used = number[found]
        kind, word = np.nonzero(used >= 0)
        feature.append(used[kind, word])
        place.append(which[word])
        sentences += len(first)
    doc, feature, place = map(np.concatenate, (doc_of_sentence, feature, place))
    w, bias = np.zeros(len(chosen)), -4.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    n = len(toxic)
    share = ill / n if share is None else share
    weight = np.where(toxic == 1, share / ill, (1 - share) / well)
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(place, w[feature], minlength=sentences)
        log_clean = -np.logaddexp(0, z)
        all_clean = np.exp(np.bincount(doc, log_clean, minlength=n))
        pull = np.where(toxic == 1, all_clean / np.maximum(1 - all_clean, 1e-9), -1.0)
        slope = pull[doc] * np.exp(-np.logaddexp(0, -z)) * weight[doc]
        change = np.append(np.bincount(feature, slope[place], minlength=len(chosen)) - 1e-5 * w, slope.sum())
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w + move[:-1], bias + move[-1]
    model.weights[chosen] = w
    model.bias = float(bias)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) with labels (doc_id, toxic 0/1).

    At most ``most_per_class`` documents of each class are used, those whose
    id hashes lowest, so reruns choose the same; the fit is one bounded task.
    Each class keeps the weight that it has among all labels, so tables of any
    size give alike scores. Labels or ids that are NULL are left out.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).head()[0]
    order = [F.xxhash64("doc_id"), "doc_id", "toxic"]
    chosen = [known.where(F.col("toxic") == label).orderBy(*order).limit(most_per_class) for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def fit(parts):
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *parts]).sort_values(["doc_id", "toxic"])
        model = fit_arrays(pa.array(rows["text"], pa.string(), from_pandas=True), rows["toxic"].to_numpy(np.int64), share)
        where = np.flatnonzero(model.weights).astype(np.int32)
        yield pd.DataFrame({"place": [where.tobytes()], "weight": [model.weights[where].tobytes()], "bias": [model.bias]})

    row = sample.repartition(1).mapInPandas(fit, "place binary, weight binary, bias double").head()
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if row is None:
        return ToxicityModel(weights, -30.0)
    weights[np.frombuffer(row["place"], np.int32)] = np.frombuffer(row["weight"], np.float32)
    return ToxicityModel(weights, row["bias"])


def score_arrays(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[str]]]:
    """Each text's probability of being toxic, and its sentences that are likelier toxic than not."""
    scores = np.zeros(len(column))
    offending: list[list[str]] = [[] for _ in range(len(column))]
    for low, high, data, limits in texts_in_slices(column):
        words = find_words(data, limits, lower=True)
        first = _sentences(words)
        if not len(first):
            continue
        z = model.bias + np.add.reduceat(model.weights[_features(words)].sum(0), first)
        doc = words.text_of_word()[first]
        evidence = np.logaddexp(0, z)
        worst = np.zeros(high - low)
        np.maximum.at(worst, doc, evidence)
        heard = np.clip((z - BACKGROUND[0]) / (BACKGROUND[1] - BACKGROUND[0]), 0, 1)
        scores[low:high] = -np.expm1(-np.maximum(worst, np.bincount(doc, evidence * heard, minlength=high - low)))
        last = np.append(first[1:], len(words.start)) - 1
        for s in np.flatnonzero(z >= 0):
            offending[low + doc[s]].append(bytes(data[words.start[first[s]]:words.end[last[s]]]).decode())
    return np.clip(scores, 0, 1), offending


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``offending``, the sentences at fault.

    Whole texts are scored. NULL texts and texts without words score 0;
    repeated rows score alike; input columns named score or offending are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<score: double, offending: array<string>>"

    @F.arrow_udf(kind)
    def score(text: pa.Array) -> pa.Array:
        scores, offending = score_arrays(text, shared.value)
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["score", "offending"])

    own = without(docs, ("score", "offending", "_scored"))
    scored = own.withColumn("_scored", score.asNondeterministic()("text"))
    return scored.select(*own.columns, "_scored.score", "_scored.offending")
