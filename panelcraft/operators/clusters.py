"""Groups of similar rows by k-means, the same on every run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.session import scratch_table

# The first centres come from at most this many rows, those whose keys hash lowest.
SAMPLE_ROWS = 20_000
STARTS = 20
# Rounds over all rows end when at most this share of them changes sides.
MOST_MOVED = 0.001
MOST_ROUNDS = 100


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _first_centres(points: np.ndarray, k: int) -> np.ndarray:
    """The best centres of several seeded starts, each begun with rows that lie far apart."""
    k = min(k, len(np.unique(points, axis=0)))
    best, least = points[:k], np.inf
    for seed in range(STARTS):
        random = np.random.default_rng(seed)
        centres = points[[random.integers(len(points))]]
        while len(centres) < k:
            far = _squared(points, centres).min(axis=1)
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        for _ in range(MOST_ROUNDS):
            nearest = _squared(points, centres).argmin(axis=1)
            moved = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        spread = _squared(points, centres).min(axis=1).sum()
        if spread < least * (1 - 1e-9):
            best, least = centres, spread
    return best


def _nearest(columns: list[str], centres: np.ndarray) -> Column:
    """The number of the nearest centre, the first among equals."""
    distances = [" + ".join(f"pow({c} - {float(x)!r}D, 2)" for c, x in zip(columns, centre, strict=True)) for centre in centres]
    return F.expr(f"array_min(array({', '.join(f'struct({d} AS d, {i} AS i)' for i, d in enumerate(distances))})).i")


def cluster_rows(df: DataFrame, key: str, measures: list[str], k: int = 5) -> DataFrame:
    """``df`` with ``cluster``, 1 to ``k``; 1 has the greatest mean of the first measure.

    Each measure is divided by its standard deviation, so that all count
    alike; one that never varies is ignored. Rows with a NULL measure get no
    cluster. There are fewer clusters where fewer than ``k`` rows differ. The
    result does not depend on the order of the rows. Every round is one small
    aggregate over all rows; only the centres reach the driver.
    """
    stored = scratch_table(df.drop("cluster"), "cluster-rows")
    known = stored.dropna(subset=measures)
    spread = known.agg(*[F.stddev_pop(m).alias(m) for m in measures]).head()
    scaled = [f"_m{i}" for i in range(len(measures))]
    scale = {s: F.col(m).cast("double") * (0.0 if not spread[m] or spread[m] < 1e-12 else 1 / float(f"{spread[m]:.12g}"))
             for s, m in zip(scaled, measures, strict=True)}
    points = known.withColumns(scale)
    sample = points.orderBy(F.xxhash64(key), key, *scaled).limit(SAMPLE_ROWS).select(*scaled).collect()
    if not sample:
        return stored.withColumn("cluster", F.lit(None).cast("int"))
    centres, before = _first_centres(np.array(sample, dtype=float), k), None
    for _ in range(MOST_ROUNDS):
        changed = F.lit(1) if before is None else (_nearest(scaled, before) != F.col("_nearest")).cast("int")
        rows = points.withColumn("_nearest", _nearest(scaled, centres)).groupBy("_nearest").agg(
            F.count(F.lit(1)).alias("n"), F.sum(changed).alias("moved"), *[F.avg(s).alias(s) for s in scaled]).collect()
        if before is not None and sum(r["moved"] for r in rows) <= MOST_MOVED * sum(r["n"] for r in rows):
            break
        before, centres = centres, centres.copy()
        for r in rows:
            # Rounded, as sums differ in their last digits with the order of the rows.
            centres[r["_nearest"]] = [round(r[s], 10) for s in scaled]
    # Rows belong to the centres before the last step, whose means the last ones are.
    order = sorted(range(len(centres)), key=lambda i: tuple(-centres[i]))
    number = F.element_at(F.array(*[F.lit(order.index(i) + 1) for i in range(len(centres))]), F.col("_nearest") + 1)
    complete = F.lit(True)
    for m in measures:
        complete &= F.col(m).isNotNull()
    return stored.withColumns(scale).withColumn("_nearest", _nearest(scaled, before)).withColumn(
        "cluster", F.when(complete, number).cast("int")).drop("_nearest", *scaled)
