"""Monthly figures for entities that publish by quarter."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QuarterSplitter:
    """Splits quarterly totals into months that follow a monthly indicator.

    The ratio of estimate to indicator shall change as little as possible from
    month to month (least squares), while the months of each quarter add up to
    its total. The solution is linear in the totals, so entities with the same
    quarters share one matrix.
    """

    def __init__(self, indicator: Mapping[datetime.date, float]):
        """``indicator`` holds values by first day of the month; missing months are interpolated per day."""
        known = sorted((12 * d.year + d.month - 1, v / _days(12 * d.year + d.month - 1)) for d, v in indicator.items())
        self.months, self.daily = np.array(known or [(0, 1.0)], float).T
        self.matrices: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def _matrix(self, quarters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(months x quarters weights, indicator) for these quarters, numbered 4 * year + quarter - 1."""
        key = quarters.tobytes()
        if key not in self.matrices:
            months = (quarters[:, None] * 3 + np.arange(3)).ravel()
            p = np.interp(months, self.months, self.daily) * [_days(int(m)) for m in months]
            p /= p.mean()
            n, n_months = len(quarters), len(months)
            steps = np.diff(np.eye(n_months), axis=0)
            sums = np.repeat(np.eye(n), 3, axis=1) * p
            system = np.block([[steps.T @ steps, sums.T], [sums, np.zeros((n, n))]])
            solved = np.linalg.solve(system, np.vstack([np.zeros((n_months, n)), np.eye(n)]))
            self.matrices[key] = solved[:n_months] * p[:, None], p
        return self.matrices[key]

    def split(self, quarters: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The three months of each quarter, one after another."""
        weights, p = self._matrix(quarters)
        months, p = (weights @ totals).reshape(-1, 3), p.reshape(-1, 3)
        plain = totals[:, None] * p / p.sum(1, keepdims=True)
        # Where the smoothest path dips below zero, the quarter follows the indicator alone.
        return np.where((months < 0).any(1, keepdims=True), plain, months).ravel()


def _days(month: int) -> int:
    """Days of the month numbered 12 * year + month - 1."""
    first = datetime.date(month // 12, month % 12 + 1, 1) if month >= 12 else datetime.date(2001, 1, 1)
    return ((first.replace(day=28) + datetime.timedelta(4)).replace(day=1) - first).days


def monthly_from_quarters(quarterly: DataFrame, entity: str, total: str, indicator: Mapping[datetime.date, float],
                          month_out: str = "month_date", out: str = "estimate") -> DataFrame:
    """Three rows for each (entity, year, quarter) with a known ``total``: the month and its estimate.

    Each quarter must occur once. An entity's quarters go to one task
    together; the calendar bounds them.
    """
    splitter = QuarterSplitter(indicator)

    @F.arrow_udf("array<double>")
    def split(quarters: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array([splitter.split(np.array(q.as_py(), np.int64), np.array(t.as_py(), float)) for q, t in zip(quarters, totals)],
                        pa.list_(pa.float64()))

    number = (F.col("year") * 4 + F.col("quarter") - 1).cast("long")
    series = quarterly.where(F.col(total).isNotNull() & number.isNotNull()).groupBy(entity).agg(
        F.sort_array(F.collect_list(F.struct(number.alias("quarter"), F.col(total).cast("double").alias("total")))).alias("_series"))
    months = series.select(entity, "_series", F.posexplode(split("_series.quarter", "_series.total")).alias("_at", out))
    month = F.col("_series.quarter")[F.floor(F.col("_at") / 3).cast("int")] * 3 + F.col("_at") % 3
    return months.select(entity, F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias(month_out), out)


def open_months(figures: DataFrame, entity: str, total: str, value: str) -> DataFrame:
    """Estimates for the months that a published year lacks.

    ``figures`` has one row per entity, year and month_num, with month 0 for
    the yearly figure; ``value`` is NULL where it was withheld. For years with
    a yearly figure and 1 to 11 known months, each other month gets an equal
    part, weighted by the ``total`` entity's months, of what the known ones
    leave open. Returns the entity, year, month_num, is_suppressed (withheld,
    not absent), open_lb and estimate_lb, which is NULL if less than nothing is
    open or a weight is missing or not above 0.
    """
    months = F.sequence(F.lit(1), F.lit(12))
    by_month = lambda c: F.map_from_entries(F.collect_list(F.struct("month_num", F.col(c).alias("v"))))
    years = figures.groupBy(entity, "year").agg(by_month(value).alias("_known"))
    # The total entity has one row for each year of the calendar.
    weights = F.broadcast(years.where(F.col(entity) == total).select("year", F.col("_known").alias("_weights")))
    at = lambda column, m: F.try_element_at(column, m)
    split = years.where(F.col(entity) != total).join(weights, "year", "left").select(
        entity, "year", "_known", "_weights",
        F.filter(months, lambda m: at("_known", m).isNull()).alias("_open"),
        F.aggregate(months, F.lit(0.0), lambda sum_, m: sum_ + F.coalesce(at("_known", m), F.lit(0.0))).alias("_sum"))
    left = split.where(at("_known", F.lit(0)).isNotNull() & F.size("_open").between(1, 11)).select(
        "*", (at("_known", F.lit(0)) - F.col("_sum")).alias("open_lb"),
        # NULL as soon as one weight is unknown or not above 0.
        F.aggregate("_open", F.lit(0.0), lambda sum_, m: sum_ + F.when(at("_weights", m) > 0, at("_weights", m))).alias("_weight"))
    each = left.select("*", F.explode("_open").alias("month_num"))
    estimate = F.when(F.col("open_lb") >= 0, F.col("open_lb") * at("_weights", F.col("month_num")) / F.col("_weight"))
    return each.select(entity, "year", "month_num", F.map_contains_key("_known", F.col("month_num")).alias("is_suppressed"),
                       "open_lb", estimate.alias("estimate_lb"))
