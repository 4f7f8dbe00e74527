"""Exact order statistics within groups: positions, medians, MAD, ranks.

Two strategies give identical results:

* ``window``: each group is sorted (or held as value counts) inside one task.
  Fast when every group is small.
* ``distributed``: rows are range-partitioned on (group, value), so a group
  larger than any task is spread over many partitions in sorted order. Each
  row's position inside its group is its offset in its partition plus the
  rows of the group in earlier partitions; the per-(partition, group) counts
  form a table of at most partitions + groups rows. The sorted rows are
  checkpointed to the shared checkpoint folder so every later step sees one
  fixed order, even after an executor is lost.

``auto`` counts the largest group first and picks ``window`` only when it is
at most ``max_group_rows``; nothing is approximated on either path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.align import broadcast_if_small, join_null_safe
from panelcraft.session import scratch_table

# Largest group the window strategy sorts inside one task.
MAX_GROUP_ROWS = 2_000_000


def largest_group(df: DataFrame, by: Sequence[str]) -> int:
    """Row count of the largest group (0 for empty input). Runs one aggregate job."""
    top = df.groupBy(*by).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def choose_method(df: DataFrame, by: Sequence[str], method: str = "auto",
                  max_group_rows: int = MAX_GROUP_ROWS) -> str:
    if method not in ("auto", "window", "distributed"):
        raise ValueError(f"unknown method {method!r}")
    if method != "auto":
        return method
    return "window" if largest_group(df, by) <= max_group_rows else "distributed"


def ascending_positions(df: DataFrame, by: Sequence[str], value: str | Sequence[str],
                        pos_out: str = "_pos", size_out: str = "_n") -> DataFrame:
    """0-based position of each row in its group's ascending order of ``value``.

    ``value`` may be several columns (NULLs sort last). Also adds
    ``size_out``, the group's row count. Ties take an arbitrary but fixed
    order. Work is spread by value inside each group, so one group may hold
    any share of the rows.
    """
    by = list(by)
    order = [value] if isinstance(value, str) else list(value)
    # A row id ends the range key so a run of equal values can be split
    # across partitions instead of landing in one task. The rows are stored
    # first, so that a repeated task gives each row the same id again.
    keyed = scratch_table(df, "positions").withColumn("_row", F.monotonically_increasing_id())
    key = [F.col(c).asc_nulls_last() for c in (*by, *order)] + [F.col("_row")]
    ordered = keyed.repartitionByRange(*key).sortWithinPartitions(*key).drop("_row")
    tagged = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    blocks = tagged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_block_rows"), F.min("_seq").alias("_block_start")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({
        "_before": F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0)),
        size_out: F.sum("_block_rows").over(Window.partitionBy(*by)),
    }).drop("_block_rows")
    positioned = join_null_safe(tagged, broadcast_if_small(blocks), ["_part", *by])
    return positioned.withColumn(
        pos_out, F.col("_before") + F.col("_seq") - F.col("_block_start")
    ).drop("_part", "_seq", "_before", "_block_start")


def _median_from_positions(positioned: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    n = F.col("_n")
    middle = (F.col("_pos") == F.floor((n - 1) / 2)) | (F.col("_pos") == F.floor(n / 2))
    picked = positioned.where(middle).groupBy(*by).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    # Same interpolation as Spark's exact percentile: halfway between the middles.
    return picked.select(*by, (F.lit(0.5) * F.col("_lo") + F.lit(0.5) * F.col("_hi")).alias(out))


def group_median(df: DataFrame, by: Sequence[str], value: str, out: str,
                 method: str = "auto", max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middles for an even count).

    NULL values are skipped; a group with no values has no row.
    """
    present = df.where(F.col(value).isNotNull()).select(*by, value)
    if choose_method(present, by, method, max_group_rows) == "window":
        return present.groupBy(*by).agg(F.median(value).alias(out))
    return _median_from_positions(ascending_positions(present, by, value), by, value, out)


def median_and_mad(df: DataFrame, by: Sequence[str], value: str, median_out: str, mad_out: str,
                   method: str = "auto", max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Exact median per group and the (unscaled) median absolute deviation from it."""
    by = list(by)
    present = df.where(F.col(value).isNotNull()).select(*by, value)
    chosen = choose_method(present, by, method, max_group_rows)
    if chosen == "window":
        deviations = present.withColumn(
            median_out, F.median(value).over(Window.partitionBy(*by))
        ).withColumn("_dev", F.abs(F.col(value) - F.col(median_out)))
        return deviations.groupBy(*by).agg(
            F.first(median_out).alias(median_out), F.median("_dev").alias(mad_out)
        )
    medians = _median_from_positions(ascending_positions(present, by, value), by, value, median_out)
    deviations = join_null_safe(present, broadcast_if_small(medians), by).select(
        *by, F.abs(F.col(value) - F.col(median_out)).alias("_dev")
    )
    mads = _median_from_positions(ascending_positions(deviations, by, "_dev"), by, "_dev", mad_out)
    return join_null_safe(medians, mads, by)


def rank_and_percentile(df: DataFrame, by: Sequence[str], value: str,
                        rank_out: str | None, percentile_out: str | None,
                        method: str = "auto", max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Descending rank with gaps, and ascending percentile rank, within each group.

    rank = 1 + rows of the group with a strictly greater value; percentile =
    rows with a strictly smaller value / (n - 1), 0 for a lone row. Rows with
    a NULL value must be removed by the caller.
    """
    by = list(by)
    if choose_method(df, by, method, max_group_rows) == "window":
        cols = {}
        if rank_out:
            cols[rank_out] = F.rank().over(
                Window.partitionBy(*by).orderBy(F.col(value).desc())).cast("bigint")
        if percentile_out:
            cols[percentile_out] = F.percent_rank().over(
                Window.partitionBy(*by).orderBy(F.col(value).asc()))
        return df.withColumns(cols)
    positioned = ascending_positions(df, by, value)
    ties = positioned.groupBy(*by, value).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_ties"), F.first("_n").alias("_size")
    )
    ranked = join_null_safe(positioned.drop("_pos", "_n"), ties, [*by, value])
    cols = {}
    if rank_out:
        cols[rank_out] = (F.col("_size") - F.col("_first") - F.col("_ties") + 1).cast("bigint")
    if percentile_out:
        cols[percentile_out] = F.when(
            F.col("_size") > 1, F.col("_first") / (F.col("_size") - 1)
        ).otherwise(F.lit(0.0))
    return ranked.withColumns(cols).drop("_first", "_ties", "_size").select(*df.columns, *cols)
