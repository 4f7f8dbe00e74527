"""Scoring entities against their peers: benchmarks, scores, ranks and flags.

A peer group is every eligible entity sharing the ``by`` columns (one year by
default). Moments are plain aggregates; medians and ranks are exact and use
``order_stats``, which spreads a large group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators import order_stats
from panelcraft.operators.align import attach_lookup, join_null_safe

# Iglewicz and Hoaglin's constant: the 0.75 quantile of the standard normal,
# which makes the modified z-score comparable with the classical one.
MAD_CONSTANT = 0.6745
OUTLIER_THRESHOLD = 2.0


def eligible_peers(annual: DataFrame, measure: str, national: str = "is_us_total",
                   complete: str = "is_complete_year") -> DataFrame:
    """Rows that may act as peers: not national, a complete period, a known measure.

    A NULL national flag drops the row. Completeness counts rows, so a year
    with one suppressed month stays eligible.
    """
    return annual.where(
        (F.col(national) == F.lit(False)) & (F.col(complete) == F.lit(True)) & F.col(measure).isNotNull()
    )


def peer_moments(peers: DataFrame, by: Sequence[str], measure: str, count_out: str,
                 mean_out: str, stddev_out: str) -> DataFrame:
    """Peer count, unweighted mean and sample standard deviation (NULL for one peer)."""
    return peers.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_out),
        F.avg(measure).alias(mean_out),
        F.stddev_samp(measure).alias(stddev_out),
    )


def peer_median_mad(peers: DataFrame, by: Sequence[str], measure: str, median_out: str,
                    mad_out: str, method: str = "auto") -> DataFrame:
    """Exact median and unscaled median absolute deviation per peer group."""
    return order_stats.median_and_mad(peers, by, measure, median_out, mad_out, method=method)


def peer_benchmark(peers: DataFrame, by: Sequence[str], measure: str, names: dict[str, str],
                   method: str = "auto") -> DataFrame:
    """One row per peer group: count, mean, stddev, median and MAD of ``measure``.

    ``names`` maps ``count``, ``mean``, ``stddev``, ``median`` and ``mad`` to
    output column names.
    """
    moments = peer_moments(peers, by, measure, names["count"], names["mean"], names["stddev"])
    robust = peer_median_mad(peers, by, measure, names["median"], names["mad"], method=method)
    joined = join_null_safe(moments, robust, list(by))
    return joined.select(*by, names["count"], names["mean"], names["stddev"], names["median"], names["mad"])


def attach_benchmark(peers: DataFrame, benchmark: DataFrame, by: Sequence[str]) -> DataFrame:
    """Inner-join each peer to its group's benchmark; groups without one drop out."""
    return attach_lookup(peers, benchmark, by, how="inner")


def zscore(df: DataFrame, value: str, mean: str, stddev: str, out: str) -> DataFrame:
    """(x - mean) / stddev; NULL unless stddev > 0."""
    return df.withColumn(
        out, F.when(F.col(stddev) > 0, (F.col(value) - F.col(mean)) / F.col(stddev))
    )


def modified_zscore(df: DataFrame, value: str, median: str, mad: str, out: str,
                    k: float = MAD_CONSTANT) -> DataFrame:
    """k x (x - median) / MAD; NULL unless MAD > 0."""
    return df.withColumn(
        out, F.when(F.col(mad) > 0, (F.lit(k) * (F.col(value) - F.col(median))) / F.col(mad))
    )


def flag_outliers(df: DataFrame, score: str, out: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """True when abs(score) >= threshold; a NULL score gives a NULL flag."""
    return df.withColumn(out, F.abs(F.col(score)) >= F.lit(threshold))


def peer_rank(df: DataFrame, by: Sequence[str], value: str, out: str, method: str = "auto") -> DataFrame:
    """Rank within the group, highest first; ties share a rank and leave gaps."""
    return order_stats.rank_and_percentile(df, by, value, out, None, method=method)


def peer_percentile(df: DataFrame, by: Sequence[str], value: str, out: str, method: str = "auto") -> DataFrame:
    """(ascending rank - 1) / (n - 1) within the group; 0 for a lone peer."""
    return order_stats.rank_and_percentile(df, by, value, None, out, method=method)
