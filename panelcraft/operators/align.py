"""Aligning series on a shared grain, and joins against small lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.values import quoted, ratio

# Lookup tables at most this many rows are broadcast; larger ones are joined
# by shuffle. A row count is checked first, so the broadcast never grows with
# the data unnoticed.
BROADCAST_MAX_ROWS = 200_000
# About how many rows one task of a clustered layout holds at most.
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs a job; callers pass small derived tables (one row per group
    or per parameter), for which the count is cheap.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def pick(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to ``columns`` in one SQL select."""
    return df.selectExpr(*[quoted(c) for c in columns])


def key_spine(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Distinct union of the key and descriptor columns of several series.

    NULLs compare equal for distinctness, so one code with two spellings of its
    name in one period gives two spine rows.
    """
    parts = [pick(f, columns).distinct() for f in frames]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.distinct()


def align_series(
    spine: DataFrame,
    series: Sequence[tuple[DataFrame, str]],
    keys: Sequence[str],
) -> DataFrame:
    """Left-join each (frame, measure) to the spine on ``keys``.

    A missing series gives NULL and never drops a spine row; repeated rows of a
    series multiply the spine row, as an equi-join does. NULL keys never match.
    """
    panel = spine
    for frame, measure in series:
        panel = panel.join(pick(frame, [*keys, measure]), on=list(keys), how="left")
    return panel


def cluster(frames: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> list[DataFrame]:
    """Hash-partition each frame by ``keys``.

    Distinct keys and equi-joins whose columns include all of ``keys`` then
    run on the same partitioning, so later steps add no shuffle of their own.
    Pass the join grain (entity and period), not the entity alone: an entity
    alone gives only as many busy tasks as there are entities, and one large
    entity would sit in a single task.

    The rows are counted first: where the session's shuffle partitions would
    hold more than ``rows_per_task`` each, there are more of them, so that the
    memory of a task does not grow with the input.
    """
    rows = reduce(DataFrame.unionAll, [f.select(F.lit(1)) for f in frames]).count()
    parts = -(-rows // rows_per_task)
    more = [parts] if parts > int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return [f.repartition(*more, *keys) for f in frames]


def attach_ratio(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    attach: str,
    out: str,
    numerator: str,
    denominator: str,
) -> DataFrame:
    """Left-join one column of ``right`` on ``keys`` and add numerator / denominator.

    The ratio is NULL when the denominator is 0 or NULL or the numerator NULL.
    """
    joined = left.join(right.select(*keys, attach), on=list(keys), how="left")
    return joined.withColumn(out, ratio(numerator, denominator))


def attach_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-group lookup table (one row per key).

    The lookup's rows are counted first, so pass a stored one: a small lookup
    is broadcast and ``df`` stays where it is, however many of its rows share
    a key; a large one is joined by shuffle. Keys compare with SQL equality,
    so a NULL key never matches.
    """
    return df.join(broadcast_if_small(lookup), on=list(keys), how=how)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    renamed = right.withColumnsRenamed({k: f"_r_{i}" for i, k in enumerate(keys)})
    cond = [left[k].eqNullSafe(renamed[f"_r_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_r_{i}" for i in range(len(keys))])


def latest_period(df: DataFrame, period: str, where: Column | None = None) -> DataFrame:
    """All rows of the latest ``period`` among the rows meeting ``where``.

    The latest period is one aggregate row, so the semi join broadcasts a
    single value; no rows pass through the driver.
    """
    candidates = df if where is None else df.where(where)
    latest = candidates.agg(F.max(period).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(period) == F.col("_latest"), "left_semi")
