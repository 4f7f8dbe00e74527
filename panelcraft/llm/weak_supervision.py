"""Document quality by weak supervision.

Several rough rules each vote that a document is good or poor, or abstain.
No rule decides alone: expectation-maximisation compares the votes of all
documents, finds from their agreement how far each rule can be trusted, and
gives every document the probability that it is good.

Documents with equal votes are equal to the model, so it is fitted on counts
of vote patterns, of which there are 3 to the number of rules at most.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without
from panelcraft.session import scratch_table

WHITE = " \t\n\x0b\f\r"
PARTING = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Frequent short words of the languages that the documents are written in.
FUNCTION_WORDS = """
the of and to in is that for with was as it on are this by from be or an
der die das und den dem ist mit von zu im ein eine für auf nicht sich des
le la les des et de un une est pour dans que par avec sur au il en du
el los las y en que por con una un del se es para su al lo como
""".split()

GOOD, POOR, ABSTAIN = 1, -1, 0
ROUNDS = 60

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _vote(good: Column, poor: Column) -> Column:
    return F.when(poor, POOR).when(good, GOOD).otherwise(ABSTAIN)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; NULL counts as empty.

    n_words; word_chars: characters inside words; n_symbols; n_lines: lines
    with a word; n_dup_lines: those equal to an earlier one; n_repeat_words:
    words inside three-word runs that the text has twice or more; n_function,
    n_capitals, n_exclaims: frequent short words, A to Z, exclamation marks.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(WHITE))
    no_words = F.array().cast("array<string>")
    words = F.when(trimmed == "", no_words).otherwise(F.split(trimmed, PARTING))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern)).cast("long")
    listed = docs.withColumns({"_words": words, "_lines": lines})
    known = F.array(*[F.lit(w) for w in dict.fromkeys(FUNCTION_WORDS)])
    return _repeated_runs(listed).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count(SYMBOLS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(F.transform(
            "_repeated", lambda i: F.array(i, i + 1, i + 2))))).cast("long"),
        "n_function": F.size(F.array_intersect("_words", known)).cast("long"),
        "n_capitals": count("[A-Z]"),
        "n_exclaims": count("!"),
    }).drop("_words", "_lines", "_runs", "_placed", "_repeated")


def _repeated_runs(listed: DataFrame) -> DataFrame:
    """``listed`` with ``_repeated``: where in ``_words`` three-word runs start that occur twice or more.

    Most texts repeat no run, which their number of distinct hashes tells;
    only the others have their runs sorted to find which ones repeat.
    """
    run = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    runs = F.slice(F.transform("_words", run), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("run"), i.alias("place"))))
    beside = lambda x, j: (F.get("_placed", j - 1)["run"] == x["run"]) | (F.get("_placed", j + 1)["run"] == x["run"])
    return listed.withColumn("_runs", runs).withColumn(
        "_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)).withColumn(
        "_repeated", F.coalesce(F.transform(F.filter("_placed", beside), lambda x: x["place"]), F.array().cast("array<int>")))


def quality_votes() -> dict[str, Column]:
    """The rules: each a vote from the columns of ``measure_text``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.col(c) / words
    mean_length = F.col("word_chars") / words
    return {
        "word_length": _vote(mean_length.between(3.5, 9), ~mean_length.between(2.5, 12)),
        "symbols": _vote(share("n_symbols") < 0.02, share("n_symbols") > 0.15),
        "repeated_words": _vote(share("n_repeat_words") < 0.15, share("n_repeat_words") > 0.4),
        "repeated_lines": _vote((F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0),
                                F.col("n_dup_lines") > 0.4 * F.col("n_lines")),
        "function_words": _vote(F.col("n_function") >= 4, (F.col("n_words") >= 50) & (F.col("n_function") < 2)),
        "capitals": _vote(F.col("n_capitals") < 0.15 * F.col("word_chars"), F.col("n_capitals") > 0.5 * F.col("word_chars")),
        "exclamations": _vote(share("n_exclaims") < 0.02, share("n_exclaims") > 0.2),
    }


def fit_votes(patterns: Mapping[tuple[int, ...], int], rules: int) -> tuple[float, list[dict[int, float]]]:
    """The log odds of a good document, and for each rule those that each of its votes adds.

    The rules are written so that a vote for poor is a rare alarm in good
    documents while a vote for good says little; the fit starts there. A rule
    may turn out worthless but never counts against its own vote, or else the
    two kinds of document could change places. Abstaining tells nothing.
    """
    prior, odds = 1.0, [{GOOD: 0.3, POOR: -3.0, ABSTAIN: 0.0} for _ in range(rules)]
    total = sum(patterns.values())
    for _ in range(ROUNDS if total else 0):
        good_total, votes = 0.0, [{GOOD: [1.0, 1.0], POOR: [1.0, 1.0]} for _ in range(rules)]
        for pattern, n in patterns.items():
            score = prior + sum(o[v] for o, v in zip(odds, pattern))
            good = n / (1 + math.exp(-max(-500.0, min(500.0, score))))
            good_total += good
            for seen, v in zip(votes, pattern):
                if v != ABSTAIN:
                    seen[v][0] += good
                    seen[v][1] += n - good
        prior = math.log((good_total + 1) / (total - good_total + 1))
        odds = []
        for seen in votes:
            by_kind = [seen[GOOD][k] + seen[POOR][k] for k in (0, 1)]
            adds = {v: math.log(seen[v][0] / by_kind[0]) - math.log(seen[v][1] / by_kind[1]) for v in (GOOD, POOR)}
            odds.append({GOOD: max(adds[GOOD], 0.0), POOR: min(adds[POOR], 0.0), ABSTAIN: 0.0})
    return prior, odds


def judge_quality(docs: DataFrame, votes: Mapping[str, Column] | None = None) -> DataFrame:
    """``docs`` without text but with its counts, ``quality`` (0 to 1), base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated runs.
    The rules are fitted on the others, which are kept if they are at least as likely good as poor. NULL and
    empty texts fail the base rule; equal rows get equal results; input
    columns of the added names are replaced.
    """
    rules = votes or quality_votes()
    added = (*COUNTS, "n_lines", "n_function", "n_capitals", "n_exclaims", "base_failed", "quality", "kept",
             "_votes", "_words", "_lines", "_runs", "_placed", "_repeated")
    measured = measure_text(without(docs, added)).drop("text")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    voted = scratch_table(measured.withColumns({
        "base_failed": base_failed, "_votes": F.array(*[v.cast("int") for v in rules.values()])}), "quality-votes")
    counted = voted.where("NOT base_failed").groupBy("_votes").count().collect()
    prior, odds = fit_votes({tuple(r["_votes"]): r["count"] for r in counted}, len(rules))
    score = F.lit(prior)
    for i, adds in enumerate(odds):
        vote = F.col("_votes")[i]
        score = score + F.when(vote == GOOD, adds[GOOD]).when(vote == POOR, adds[POOR]).otherwise(adds[ABSTAIN])
    return voted.withColumn("quality", 1 / (1 + F.exp(-score))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(
        "_votes", "n_lines", "n_function", "n_capitals", "n_exclaims")
