"""Rolling periods up to a coarser grain, with completeness counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.values import MONTH_LABELS
from panelcraft.operators.align import join_null_safe


def _measures(sums: dict[str, str], means: dict[str, str]) -> list:
    return [F.sum(src).alias(out) for out, src in sums.items()] + [
        F.avg(src).alias(out) for out, src in means.items()
    ]


def annual_rollup(
    monthly: DataFrame, keys: Sequence[str], sums: dict[str, str], means: dict[str, str]
) -> DataFrame:
    """Sum and average measures per group. NULLs are skipped; all-NULL gives NULL.

    ``sums`` and ``means`` map output names to input columns. Repeated rows
    count each time. The aggregate is computed partially on each partition
    before the shuffle.
    """
    return monthly.groupBy(*keys).agg(*_measures(sums, means))


def period_completeness(
    monthly: DataFrame, keys: Sequence[str], expected: int = 12,
    count_out: str = "months_reported", flag_out: str = "is_complete_year",
) -> DataFrame:
    """Count rows (not values) per group and flag groups with exactly ``expected``."""
    counted = monthly.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_out))
    return counted.withColumn(flag_out, F.col(count_out) == F.lit(expected))


def rollup_with_completeness(
    monthly: DataFrame, keys: Sequence[str], sums: dict[str, str], means: dict[str, str],
    expected: int = 12, count_out: str = "months_reported", flag_out: str = "is_complete_year",
) -> DataFrame:
    """``annual_rollup`` and ``period_completeness`` in one aggregate (one shuffle)."""
    rolled = monthly.groupBy(*keys).agg(
        *_measures(sums, means), F.count(F.lit(1)).alias(count_out)
    )
    return rolled.withColumn(flag_out, F.col(count_out) == F.lit(expected))


def quarterly_figures(df: DataFrame, entity: str, year: str, label: str, measure: str, total: str, out: str) -> DataFrame:
    """Each entity's figure per quarter, and its share of the ``total`` entity's.

    A quarter's own figure comes first, else the sum of its three months, NULL
    unless all three are known; ``basis`` tells which. Where rows repeat, the
    greatest measure counts. Rows with other labels are ignored.
    """
    place = {name: (n // 3 + 1, n % 3 + 1) for n, name in enumerate(MONTH_LABELS)}
    place |= {f"{MONTH_LABELS[n]} THRU {MONTH_LABELS[n + 2]}": (n // 3 + 1, 0) for n in (0, 3, 6, 9)}
    places = F.create_map(*[F.lit(x) for name, (quarter, part) in place.items() for x in (name, quarter * 4 + part)])
    placed = df.withColumn("_place", F.try_element_at(places, F.col(label))).where("_place IS NOT NULL")
    figures = placed.groupBy(entity, year, F.floor(F.col("_place") / 4).cast("int").alias("quarter")).agg(
        *[F.max(F.when(F.col("_place") % 4 == part, F.col(measure))).alias(f"_{part}") for part in range(4)])
    months = F.col("_1") + F.col("_2") + F.col("_3")
    figures = figures.select(
        entity, year, "quarter", F.coalesce("_0", months).alias(out),
        F.when(F.col("_0").isNotNull(), "quarterly").when(months.isNotNull(), "monthly").alias("basis"))
    totals = figures.where(F.col(entity) == total).select(year, "quarter", F.col(out).alias("_total"))
    share = F.when(F.col("_total") != 0, F.col(out) / F.col("_total"))
    return join_null_safe(figures, totals, [year, "quarter"], "left").withColumn("us_share", share).drop("_total")
