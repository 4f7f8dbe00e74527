"""Passages that repeat themselves: words, phrases or paragraphs looped three times or more.

A run is a stretch of words that equal the words one period earlier. To find
all of them without comparing every word with every other, texts are cut into
dyadic blocks (8, 16, 32, ... words). A run of period p holds a whole block of
at least p / 2 words whose copy p words later lies in the run too, so it is
enough to ask where each block occurs next in its neighbourhood:

* a suffix array puts all occurrences of a block into one interval;
* a wavelet matrix over that array finds the next occurrence after a place;
* occurrences that follow one another at equal steps form a progression, of
  which only the two ends matter: their distances to the ends of the block's
  own progression are the candidate periods.

Each candidate is then extended word by word to both sides, so results are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without
from panelcraft.llm.wordarrays import covered, find_words, mix, ranges, run_hashes, texts_in_slices, whole_runs

# A run has at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words of the smallest block. A run of 24 words holds a whole block of 8 and its next copy.
LEAST_BLOCK_BITS = 3


class WaveletMatrix:
    """Answers order questions about any range of an array of numbers below 2**bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(low, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[low], values[~low]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of each range [low, high) are less than ``value``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (value >> bit) & 1 == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def at_rank(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number that stands at ``rank`` (from 0) when each range is sorted."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            found |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``ids`` and, for k = 0, 1, ..., each place's rank by its first 2**k words.

    Places that share their first 2**k words share the rank, which is the first
    place of their interval in the suffix array. The last ranks are all different.
    """
    n = len(ids)
    ranks, key = [], ids.astype(np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        new = np.append(True, np.diff(key[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        ranks.append(rank)
        if new.all():
            return order, ranks
        ahead = np.zeros(n, np.int64)
        step = 1 << (len(ranks) - 1)
        ahead[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + ahead


def candidate_periods(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs among which every run has one: a place in the run and its smallest period."""
    order, ranks = suffix_order(ids)
    n = len(ids)
    matrix = WaveletMatrix(order, n.bit_length())
    suffix_rank = ranks[-1]
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    for bits in range(LEAST_BLOCK_BITS, len(ranks)):
        block = 1 << bits
        size = np.bincount(ranks[bits], minlength=n)
        start = np.arange(0, n - block + 1, block)
        low = ranks[bits][start]
        high = low + size[low]
        repeated = high - low > 1
        start, low, high = start[repeated], low[repeated], high[repeated]

        def next_occurrence(after: np.ndarray) -> np.ndarray:
            """The block's first occurrence behind ``after``, or a place no window reaches."""
            rank = matrix.count_below(low, high, np.minimum(after + 1, n))
            there = rank < high - low
            return np.where(there, matrix.at_rank(low, high, np.where(there, rank, 0)), 4 * n)

        def end_of_progression(place: np.ndarray, step: np.ndarray) -> np.ndarray:
            """The last occurrence reached from ``place`` at equal steps; far ones are cut off at three blocks.

            Two occurrences less than a block apart have all steps between them, so each leap is found by halving.
            """
            most = np.where(step != 0, (block - np.abs(step)) // np.maximum(np.abs(step), 1), 0)
            for _ in range(7):
                least, above = np.zeros(len(place), np.int64), most + 1
                while (above - least > 1).any():
                    middle = (least + above) // 2
                    at = place + middle * step
                    inside = (at >= 0) & (at < n)
                    rank = suffix_rank[np.where(inside, at, 0)]
                    good = inside & (rank >= low) & (rank < high)
                    least, above = np.where(good, middle, least), np.where(good, above, middle)
                place = place + least * step
            return place

        following = next_occurrence(start)
        near = following - start < 2 * block
        start, low, high, following = start[near], low[near], high[near], following[near]
        if not len(start):
            continue
        earlier = matrix.count_below(low, high, start) - 1
        before = np.where(earlier >= 0, matrix.at_rank(low, high, np.maximum(earlier, 0)), -4 * n)
        step = np.minimum(following - start, start - before)
        step = np.where(step <= block // 2, step, 0)
        first, last = end_of_progression(start, -step), end_of_progression(start, step)
        places.append(start)
        periods.append(following - start)
        occurrence = next_occurrence(last)
        while True:
            near = occurrence - start < 2 * block
            if not near.any():
                break
            start, low, high, first, last, occurrence = (x[near] for x in (start, low, high, first, last, occurrence))
            step = next_occurrence(occurrence) - occurrence
            final = end_of_progression(occurrence, np.where(step <= block // 2, step, 0))
            places += [start, start]
            periods += [occurrence - first, final - last]
            occurrence = next_occurrence(final)

    place, period = np.concatenate(places), np.concatenate(periods)
    real = (period > 0) & (place + period < n)
    return place[real], period[real]


def _stretch(ids: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``place`` whose words equal those one period later, with these later words."""
    end, size = place, 64
    while True:
        here = ids[end:min(end + size, len(ids) - period)]
        differs = np.flatnonzero(here != ids[end + period:end + period + len(here)])
        if len(differs) or not len(here):
            end += int(differs[0]) if len(differs) else 0
            break
        end, size = end + len(here), 2 * size
    begin, size = place, 64
    while begin:
        low = max(begin - size, 0)
        differs = np.flatnonzero(ids[low:begin] != ids[low + period:begin + period])
        if len(differs):
            begin = low + int(differs[-1]) + 1
            break
        begin, size = low, 2 * size
    return begin, end + period


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``ids``, ordered by start and period."""
    if len(ids) < LEAST_WORDS:
        return []
    place, period = candidate_periods(ids)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    smallest: dict[tuple[int, int], int] = {}
    at = 0
    while at < len(place):
        p = int(period[at])
        begin, end = _stretch(ids, int(place[at]), p)
        if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * p):
            # Periods rise, so a multiple of the smallest one comes later and is passed over.
            smallest.setdefault((begin, end), p)
        # Later places of this period in the same stretch would only find it again.
        of_period = int(np.searchsorted(period, p, "right"))
        at = max(at + 1, at + int(np.searchsorted(place[at:of_period], end - p)))
    return sorted((begin, end - begin, p) for (begin, end), p in smallest.items())


def runs_of_texts(column: pa.Array) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. Texts without eight words that occur again are settled by one sort for all."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    block = 1 << LEAST_BLOCK_BITS
    for low, _, data, limits in texts_in_slices(column):
        words = find_words(data, limits)
        hashes = words.hashes()
        at = whole_runs(words, block)
        text = words.text_of_word()[at]
        key = run_hashes(hashes, block)[at] ^ mix(text.astype(np.uint64)) if len(at) else at
        order = np.argsort(key)
        again = key[order[1:]] == key[order[:-1]]
        chosen = np.unique(text[order[1:]][again])
        if not len(chosen):
            continue
        # All these texts are searched as one, with a word of its own behind each so that no run crosses over.
        length = words.per_text[chosen]
        first = np.append(0, np.cumsum(length + 1))
        own = ranges(first[:-1], length)
        _, number = np.unique(hashes[ranges(words.first[chosen], length)], return_inverse=True)
        ids = np.arange(first[-1]) + len(number)
        ids[own] = number
        for start, size, period in find_runs(ids):
            i = int(np.searchsorted(first, start, "right")) - 1
            found[low + chosen[i]].append((start - int(first[i]), size, period))
    return found


def _longest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equals the one that starts first, then the shortest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without text but with its runs, and with what is left when each is said once.

    A run is a stretch of at least 24 words and three periods that cannot be
    extended; words are parted by white space and numbered from 0. Adds runs
    (start, length, period), ordered by start and period; longest, the run with
    the most periods, or NULL; and collapsed, the words joined by single spaces
    without those behind any run's first period. NULL, empty and short texts
    have no runs. Every text is judged by itself, so repeated rows agree; a
    text is never cut, and memory grows with the longest one. Input columns
    named runs, longest or collapsed are replaced.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    kind = f"struct<runs: array<{run}>, longest: {run}, collapsed: string>"
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    named = lambda values: dict(zip(("start", "length", "period"), values))

    @F.arrow_udf(kind)
    def collapse(texts: pa.Array) -> pa.Array:
        runs = runs_of_texts(texts)
        longest = [_longest(of_text) for of_text in runs]
        left = []
        for text, of_text in zip(texts, runs):
            words = (text.as_py() or "").encode().split()
            if of_text:
                start, length, period = np.array(of_text).T
                words = compress(words, ~covered(start + period, start + length, len(words)))
            left.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array([[named(r) for r in of_text] for of_text in runs], pa.list_(run_type)),
             pa.array([None if r is None else named(r) for r in longest], run_type),
             pa.array(left, pa.string())], ["runs", "longest", "collapsed"])

    own = without(docs, ("runs", "longest", "collapsed", "_found"))
    found = own.withColumn("_found", collapse.asNondeterministic()("text"))
    return found.select(*[f"`{c}`" for c in own.columns if c != "text"], "_found.*")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row for each document (doc_id, text): how often it loops, its longest loop, and digests.

    start, length, period and exponent_milli (1000 times the periods in it,
    rounded down) tell of the run with the most periods and are NULL without
    runs. runs_sha256 covers every run as a line ``start,length,period``, and
    collapsed_sha256 the text with each run's first period only. Equal digests
    mean equal runs or texts, so results of two days can be compared cheaply.
    """
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))
