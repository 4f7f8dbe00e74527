"""Mixing sources to target weights over the course of a training run.

Every source has a weight and a schedule by which its share rises or falls
while training goes on. The schedule's integral says how many of the source's
words are due by any moment; its inverse turns the place of a document in its
source into the moment at which it is due. Sorting by that moment gives the
training order of the whole mix.

Places within a source are running totals of document sizes. They are taken
in two steps, within blocks of documents and over the blocks' totals, so no
task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.columns import without, word_count
from panelcraft.session import scratch_table

WEIGHTS = (3.0, 1.0, 2.0)
# Share of a source's mean rate at the start of training; the rate runs in a
# straight line to 2 minus this at the end.
RATES_AT_START = (1.5, 1.0, 0.5)
VOLUME = 1.5
MOST_PASSES = 2
BLOCK_ROWS = 50_000

_ADDED = ("size", "source_size", "target", "taken", "positions")
_OWN = ("_source", "_order", "_block", "_before", "_block_before", "_rate")


def source_targets(sized: DataFrame, weights: Sequence[float], volume: float, most_passes: int,
                   rates: Sequence[float]) -> DataFrame:
    """(_source, source_size, target, _rate) for each source of ``sized`` (_source, size).

    Sources in order of their names, NULL last, take ``weights`` and ``rates``
    in turn. They share ``volume`` times all words by weight; no target passes
    ``most_passes`` times its source, and what is over is shared by the others.
    There is one row for each source, so ranking them takes one small task.
    """
    cycle = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("_n") % len(values))
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size")).withColumn(
        "_n", F.row_number().over(Window.orderBy(F.col("_source").startswith("n"), "_source")) - 1)
    sources = sources.withColumns({"_weight": cycle(weights), "_rate": cycle(rates), "_most": F.col("source_size") * float(most_passes)})
    # In order of most / weight the capped sources come first. A source is capped
    # if its share of what the earlier ones leave would pass its most.
    ahead = Window.orderBy(F.col("_most") / F.col("_weight"), "_n").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = volume * F.sum("source_size").over(whole) - F.coalesce(F.sum("_most").over(ahead), F.lit(0.0))
    rest = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(ahead), F.lit(0.0))
    level = sources.withColumn("_level", left / rest)
    open_level = F.max(F.when(F.col("_most") > F.col("_weight") * F.col("_level"), F.col("_level"))).over(whole)
    return level.withColumn("_open", open_level).select(
        "_source", "source_size", "_rate",
        F.least("_most", F.coalesce(F.col("_weight") * F.col("_open"), F.col("_most"))).alias("target"))


def due_moment(share: Column, rate: Column) -> Column:
    """When the given share of a source's words is due, from 0 to 1.

    By moment t a source that starts at ``rate`` times its mean has given the
    share rate * t + (1 - rate) * t^2; this is the inverse.
    """
    share = F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    root = F.sqrt(F.greatest(rate * rate + 4 * (1 - rate) * share, F.lit(0.0)))
    return F.when(share == 0, 0.0).otherwise(2 * share / (rate + root))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                most_passes: int = MOST_PASSES, rates: Sequence[float] = RATES_AT_START) -> DataFrame:
    """``docs`` without text but with the part that each document has in the mix.

    Adds size (words), source_size and target (words of its source), taken
    (words that the mix takes, repeats counted) and positions: the moments of
    training, from 0 to 1, at which a copy of the document is due.

    Documents are taken whole, in an order set by a hash of their id and text,
    pass after pass until the source's target is met as nearly as whole
    documents allow. NULL and empty texts have size 0 and are never taken; a
    NULL source is a source of its own; equal rows are taken one by one.
    """
    own = without(docs, (*_ADDED, *_OWN))
    order = F.xxhash64("doc_id", "text")
    rows = own.withColumns({
        "_source": F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("n")),
        "_order": order, "size": word_count(F.col("text"))}).drop("text")
    rows = scratch_table(rows, "sized-documents")
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = rows.withColumn("_block", F.floor((F.shiftrightunsigned("_order", 32)) * F.lit(blocks) / F.lit(2.0**32)))

    targets = source_targets(rows, weights, volume, most_passes, rates)
    totals = rows.groupBy("_source", "_block").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_block_before"))
    within = Window.partitionBy("_source", "_block").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts.join(targets, "_source"), ["_source", "_block"])
    middle = F.col("_block_before") + F.col("_before") + F.col("size") / 2
    passes = F.filter(F.sequence(F.lit(0), F.lit(most_passes - 1)),
                      lambda p: (F.col("size") > 0) & (middle + p * F.col("source_size") <= F.col("target")))
    positions = F.transform(passes, lambda p: due_moment((middle + p * F.col("source_size")) / F.col("target"), F.col("_rate")))
    return placed.withColumn("positions", positions).withColumn(
        "taken", F.size("positions") * F.col("size")).drop(*_OWN)


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mix as it is read in training: one row for each copy, sorted by ``position``.

    Keeps all columns of ``docs``; documents that the mix leaves out are gone.
    Options are those of ``mix_sources``.
    """
    own = without(docs, ["position", "_id", "_due", "_copy"])
    keyed = own.withColumn("_id", F.xxhash64(*own.columns))
    taken = mix_sources(keyed.select("doc_id", "text", "source", "_id"), **options).where("taken > 0")
    due = taken.groupBy("_id").agg(F.flatten(F.collect_list("positions")).alias("_due"))
    # Wholly equal rows share a key: one of them stands for the copies of all.
    one = keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("_id").orderBy("_id"))).where("_copy = 1")
    copies = one.join(due, "_id").withColumn("position", F.explode("_due")).drop("_id", "_due", "_copy")
    return copies.orderBy("position", "doc_id")
