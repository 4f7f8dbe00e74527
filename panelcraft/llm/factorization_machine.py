"""Text quality by a factorisation machine.

A text is described by its words, hashed into a table of fixed size, by
statistics of its structure (symbols, capitals, lines, repeated words) and by
numeric columns that travel with it. Beside a weight for each feature the
machine learns a short vector for each, and the product of two vectors says
how the two features act together: a bar between words means little in prose
and much in a text without sentences. All pairs are summed in time linear in
the features, since the sum over pairs is half of (sum)**2 - sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without
from panelcraft.llm.wordarrays import Words, find_words, texts_in_slices

TABLE_BITS = 17
FACTORS = 8
# Labelled texts of each class that the machine is fitted on, at most.
MOST_PER_CLASS = 4000
# Least chi-square between a word and the label for the word to count.
LEAST_CHI_SQUARE = 6.6
STEPS = 80
DECAY = 1e-3

# Bytes whose share of a text tells of its structure.
KINDS = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"\n", b"()[]{}=_/\\")
N_STATISTICS = len(KINDS) + 4


@dataclass
class QualityModel:
    """Table places from 0 on are words, the last ones statistics and metadata, scaled by mean and spread."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _structure(data: np.ndarray, limits: np.ndarray, words: Words, distinct: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; a text without words has zeros."""
    size = np.diff(limits)
    n_words = words.per_text
    least_one = lambda x: np.maximum(x, 1)
    found = []
    for kind in KINDS:
        listed = np.zeros(256, bool)
        listed[list(kind)] = True
        found.append(np.diff(np.append(0, np.cumsum(listed[data]))[limits]) / least_one(size))
    letters = np.diff(np.append(0, np.cumsum(words.end - words.start))[words.first])
    found += [np.log1p(n_words), letters / least_one(n_words), distinct / least_one(n_words),
              n_words / least_one(found[KINDS.index(b"\n")] * size + 1) / 100]
    return np.where(n_words > 0, np.array(found), 0.0).T


def _features(column: pa.Array) -> Iterable[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, text after the last, text of each distinct word, its place, statistics) for each slice."""
    for low, high, data, limits in texts_in_slices(column):
        words = find_words(data, limits)
        place = (words.hashes() >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        text, place = np.divmod(np.unique((words.text_of_word() << TABLE_BITS) + place), 1 << TABLE_BITS)
        distinct = np.bincount(text, minlength=high - low)
        yield low, high, text, place, _structure(data, limits, words, distinct)


def _known(metadata: np.ndarray) -> np.ndarray:
    """Numbers of any size on one scale; NULL and what is not finite stay unknown."""
    with np.errstate(all="ignore"):
        return np.where(np.isfinite(metadata), np.sign(metadata) * np.log1p(np.abs(metadata)), np.nan)


def _scaled(statistics: np.ndarray, metadata: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Statistics and metadata around their means; unknown ones stand at the mean."""
    dense = np.column_stack([statistics, _known(metadata)])
    return np.nan_to_num(np.clip((dense - mean) / spread, -4, 4) / 2)


def fit_arrays(column: pa.Array, metadata: np.ndarray, good: np.ndarray, share: float) -> QualityModel:
    """Fit to labels (1 good, 0 bad), the good ones weighing ``share`` in all.

    Without both classes nothing can be learnt and every text scores 0.5.
    """
    size, n_dense = 1 << TABLE_BITS, N_STATISTICS + metadata.shape[1]
    model = QualityModel(0.0, np.zeros(size + n_dense, np.float32), np.zeros((size + n_dense, FACTORS), np.float32),
                         np.zeros(n_dense), np.ones(n_dense))
    if good.all() or not good.any():
        return model
    slices = list(_features(column))
    text = np.concatenate([low + t for low, _, t, _, _ in slices])
    place = np.concatenate([p for *_, p, _ in slices])
    statistics = np.concatenate([s for *_, s in slices])
    dense = np.column_stack([statistics, _known(metadata)])
    known = np.isfinite(dense)
    counted = np.maximum(known.sum(0), 1)
    model.mean = np.where(known, dense, 0).sum(0) / counted
    model.spread = np.maximum(np.sqrt((np.where(known, dense - model.mean, 0) ** 2).sum(0) / counted), 1e-6)

    n, well, ill = len(good), good.sum(), (1 - good).sum()
    a, b = (np.bincount(place[good[text] == label], minlength=size) for label in (1, 0))
    with_it = a + b
    chi = n * (a * (ill - b) - b * (well - a)) ** 2 / np.maximum(1.0 * well * ill * with_it * (n - with_it), 1)
    chosen = np.flatnonzero((chi >= LEAST_CHI_SQUARE) & (with_it >= 3))
    number = np.full(size, -1)
    number[chosen] = np.arange(len(chosen))

    value = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1))
    used = number[place] >= 0
    row = np.concatenate([text[used], np.repeat(np.arange(n), n_dense)])
    feature = np.concatenate([number[place[used]], np.tile(len(chosen) + np.arange(n_dense), n)])
    x = np.concatenate([value[text[used]], _scaled(statistics, metadata, model.mean, model.spread).ravel()])
    # Every text and every feature has an entry, so both sums can run over sorted entries.
    by_row = np.argsort(row, kind="stable")
    row, feature, x = row[by_row], feature[by_row], x[by_row]
    row_start = np.searchsorted(row, np.arange(n))
    by_feature = np.argsort(feature, kind="stable")
    feature_start = np.searchsorted(feature[by_feature], np.arange(len(chosen) + n_dense))

    weight = np.where(good == 1, share / well, (1 - share) / ill)
    x = x.astype(np.float32)[:, None]
    row_of, x_of = row[by_feature], x[by_feature]
    table = np.random.default_rng(0).normal(0, 0.05, (len(chosen) + n_dense, 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    bias, mean, square = np.log(share / (1 - share)), np.zeros_like(table), np.zeros_like(table)
    for step in range(1, STEPS + 1):
        parts = table[feature] * x
        sums = np.add.reduceat(parts, row_start)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(parts[:, 1:] ** 2, row_start)).sum(1) / 2
        pull = (weight * (good - 1 / (1 + np.exp(-(bias + sums[:, 0] + pairs))))).astype(np.float32)
        # The slope of a pair is the other features' sum: all of the text's less the feature's own part.
        around = sums * pull[:, None]
        around[:, 0] = pull
        slope = np.add.reduceat(around[row_of] * x_of, feature_start)
        own = np.add.reduceat(pull[row_of] * x_of[:, 0] ** 2, feature_start)
        slope[:, 1:] -= table[:, 1:] * own[:, None]
        slope -= DECAY * table / len(table) ** 0.5
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        table = table + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias += pull.sum()
    where = np.append(chosen, size + np.arange(n_dense))
    model.weights[where], model.factors[where], model.bias = table[:, 0], table[:, 1:], float(bias)
    return model


def score_arrays(column: pa.Array, metadata: np.ndarray, model: QualityModel) -> np.ndarray:
    """Each text's probability of being good."""
    scores = np.zeros(len(column))
    dense_weights, dense_factors = model.weights[1 << TABLE_BITS:], model.factors[1 << TABLE_BITS:]
    for low, high, text, place, statistics in _features(column):
        x = _scaled(statistics, metadata[low:high], model.mean, model.spread)
        single = model.bias + x @ dense_weights
        sums, squares = x @ dense_factors, x**2 @ dense_factors**2
        value = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=high - low), 1))[text]
        # Words without a weight add nothing.
        used = model.weights[place] != 0
        text, place, value = text[used], place[used], value[used]
        total = lambda numbers: np.bincount(text, numbers, minlength=high - low)
        single += total(model.weights[place] * value)
        for k in range(FACTORS):
            part = model.factors[place, k] * value
            sums[:, k] += total(part)
            squares[:, k] += total(part**2)
        scores[low:high] = 1 / (1 + np.exp(-np.clip(single + (sums**2 - squares).sum(1) / 2, -500, 500)))
    return scores


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), most_per_class: int = MOST_PER_CLASS) -> QualityModel:
    """Fit the machine on documents (doc_id, text, metadata columns) with labels (doc_id, quality 0/1).

    At most ``most_per_class`` documents of each class are used, those whose id
    hashes lowest, so reruns choose the same; the fit is one bounded task. Each
    class keeps the weight that it has among all labels. Labels or ids that are
    NULL are left out.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = known.agg(F.avg("quality")).head()[0]
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("quality") == label).orderBy(*order).limit(most_per_class) for label in (0, 1)]
    numbers = [F.col(f"`{c}`").cast("double").alias(f"_{i}") for i, c in enumerate(metadata)]
    sample = docs.select("doc_id", "text", *numbers).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    names = [f"_{i}" for i in range(len(metadata))]

    def fit(parts):
        rows = pd.concat([pd.DataFrame({c: [] for c in ("doc_id", "text", "quality", *names)}), *parts])
        rows = rows.sort_values(["doc_id", "quality", "text"])
        model = fit_arrays(pa.array(rows["text"], pa.string(), from_pandas=True), rows[names].to_numpy(float).reshape(len(rows), -1),
                           rows["quality"].to_numpy(np.int64), share)
        where = np.flatnonzero(model.weights).astype(np.int32)
        yield pd.DataFrame({"bias": [model.bias], "place": [where.tobytes()], "weights": [model.weights[where].tobytes()],
                            "factors": [model.factors[where].tobytes()], "mean": [model.mean.tobytes()], "spread": [model.spread.tobytes()]})

    kind = "bias double, place binary, weights binary, factors binary, mean binary, spread binary"
    row = sample.repartition(1).mapInPandas(fit, kind).head()
    n_dense = N_STATISTICS + len(metadata)
    size = (1 << TABLE_BITS) + n_dense
    model = QualityModel(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), np.zeros(n_dense), np.ones(n_dense))
    if row is not None:
        where = np.frombuffer(row["place"], np.int32)
        model.weights[where] = np.frombuffer(row["weights"], np.float32)
        model.factors[where] = np.frombuffer(row["factors"], np.float32).reshape(-1, FACTORS)
        model.bias, model.mean, model.spread = row["bias"], np.frombuffer(row["mean"]), np.frombuffer(row["spread"])
    return model


def score_quality(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that its text is good.

    Whole texts are scored. NULL and empty texts are judged by their (empty)
    structure and metadata; unknown metadata count as average; repeated rows
    score alike. ``metadata`` names the columns the model was fitted with. An
    input column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, numbers: pa.Array) -> pa.Array:
        table = np.array(numbers.flatten().to_numpy(zero_copy_only=False), float).reshape(len(text), -1)
        return pa.array(score_arrays(text, table, shared.value))

    own = without(docs, ("score",))
    numbers = F.array(*[F.col(f"`{c}`").cast("double") for c in metadata]).cast("array<double>")
    return own.withColumn("score", score.asNondeterministic()("text", numbers))
