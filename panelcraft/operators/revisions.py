"""Published figures over time: their versions, and what a new pull changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, key: Sequence[str], value: str, published: str) -> DataFrame:
    """Every version of each figure with the time span in which it was valid.

    A figure is one ``key``. Rows published at one time are one version, the
    greatest trimmed text; a version equal to the one before is left out.
    ``valid_to`` is NULL for the latest. NULL is a value like any other.
    """
    in_order = Window.partitionBy(*key).orderBy("valid_from")
    versions = rows.groupBy(*key, F.col(published).alias("valid_from")).agg(F.max(F.trim(value)).alias(value))
    changes = versions.withColumns({
        "_first": F.row_number().over(in_order) == 1, "_before": F.lag(value).over(in_order),
    }).where(F.col("_first") | ~F.col(value).eqNullSafe(F.col("_before")))
    return changes.select(*key, value, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str], value: str, published: str) -> DataFrame:
    """Each figure of either side as added, withdrawn, unchanged or revised.

    The new side counts with its latest publication. Where rows repeat, the
    greatest trimmed text counts. Both sides are appended and grouped once, so
    figures with NULL in their key meet too.
    """
    sides = old.select(*key, F.trim(value).alias("_old"), F.lit(None).alias("_new"), F.lit(True).alias("_is_old")).unionByName(
        new.select(*key, F.lit(None).alias("_old"), F.struct(F.col(published), F.trim(value).alias(value)).alias("_new"),
                   F.lit(False).alias("_is_old")))
    figures = sides.groupBy(*key).agg(F.max("_old").alias("old_value"), F.max("_new").alias("_new"),
                                      F.bool_or("_is_old").alias("_in_old"), F.bool_and("_is_old").alias("_only_old"))
    change = F.when(~F.col("_in_old"), "added").when(F.col("_only_old"), "withdrawn").when(
        F.col("old_value").eqNullSafe(F.col(f"_new.{value}")), "unchanged").otherwise("revised")
    return figures.select(*key, "old_value", f"_new.{value}", f"_new.{published}", change.alias("change"))


def latest_rows(rows: DataFrame, key: Sequence[str], published: str) -> DataFrame:
    """The rows of each figure's latest publication, exact repeats once; ``published`` is left out."""
    # Sorted by a number first, as figures are told apart late in their key and text is slow to compare.
    newest = F.max(published).over(Window.partitionBy("_figure", *key))
    latest = rows.withColumn("_figure", F.xxhash64(*key)).withColumn("_newest", newest).where(F.col(published).eqNullSafe(F.col("_newest")))
    return latest.drop("_newest", published).distinct().drop("_figure")


def compare_rows(before: DataFrame, after: DataFrame, group: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """(group, n_rows, change) for each group of rows on either side.

    n_rows counts the rows after. change is added, removed, unchanged (the same
    rows in any order, repeats counted, numbers equal within ``tolerance``,
    absolute or relative) or changed. Rows are put in order on both sides and
    compared pair by pair, so a group should fit a task: a state's year, not a
    state.
    """
    real = [f.name for f in before.schema if f.dataType.typeName() in ("double", "float")]
    exact = [c for c in before.columns if c not in real]
    both = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1))).repartition(*group)
    placed = both.withColumn("_place", F.row_number().over(Window.partitionBy(*group, "_after").orderBy(*exact, *real)))

    def alike(column: str) -> Column:
        low, high = F.min(column), F.max(column)
        same = low == high
        if column in real:
            same |= F.abs(high - low) <= tolerance * F.greatest(F.lit(1.0), F.abs(high))
        return F.when(F.count(column) == 0, True).otherwise((F.count(column) == F.count(F.lit(1))) & same)

    measured = [c for c in before.columns if c not in group]
    pairs = placed.groupBy(*group, "_place").agg(
        F.sum("_after").alias("_n_after"), (F.count(F.lit(1)) - F.sum("_after")).alias("_n_before"),
        reduce(lambda a, b: a & b, map(alike, measured), F.lit(True)).alias("_alike"))
    groups = pairs.groupBy(*group).agg(
        F.sum("_n_after").alias("n_rows"), F.sum("_n_before").alias("_before"),
        F.bool_and(F.col("_alike") & (F.col("_n_after") == F.col("_n_before"))).alias("_same"))
    change = F.when(F.col("_before") == 0, "added").when(F.col("n_rows") == 0, "removed").when(
        F.col("_same"), "unchanged").otherwise("changed")
    return groups.select(*group, "n_rows", change.alias("change"))


def changed_groups(before: DataFrame, after: DataFrame, group: Sequence[str]) -> DataFrame:
    """The groups whose rows differ, found by one aggregate over hashes that no group has to fit a task for."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        rows = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
        return df.select(*group, (rows.cast("decimal(20,0)") * sign).alias("_hash"), F.lit(sign).alias("_sign"))
    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy(*group).agg(
        F.sum("_hash").alias("_hash"), F.sum("_sign").alias("_sign"))
    return sums.where("_hash <> 0 OR _sign <> 0").select(*group)
