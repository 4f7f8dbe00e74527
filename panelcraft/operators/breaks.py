"""Months in which a series shifts or changes its trend."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_VALUES = 12
PENALTY = 20.0
# Squared differences below this are rounding, not variation.
_ROUNDING = 1e-20


def split_series(t: np.ndarray, y: np.ndarray, least: int = LEAST_VALUES, penalty: float = PENALTY) -> list[tuple[int, int, float, float]]:
    """(first, end, slope, level at t = 0) of the straight pieces that fit ``y`` best.

    Minimises the squared residuals plus ``penalty`` times the noise for each
    piece of at least ``least`` values, by dynamic programming over all cuts;
    of equal solutions the one with fewer pieces counts. The noise is half the
    mean squared difference of neighbours.
    """
    n = len(y)
    origin, level = t.mean(), y.mean()
    x, v = t - origin, y - level
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, v, x * x, x * v, v * v], axis=1)], axis=1)

    def fit(first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = end - first
        sx, sv, sxx, sxv, svv = sums[:, [end]] - sums[:, first]
        spread, both = sxx - sx * sx / size, sxv - sx * sv / size
        slope = both / spread
        return np.maximum(svv - sv * sv / size - slope * both, 0), slope, (sv - slope * sx) / size

    cost = penalty * max(float((np.diff(y) ** 2).mean()) / 2, _ROUNDING)
    best, pieces, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0] = 0
    for end in range(least, n + 1):
        first = np.flatnonzero(np.isfinite(best[:end - least + 1]))
        total = best[first] + fit(first, end)[0] + cost
        near = np.flatnonzero(total <= total.min() * (1 + 1e-12))
        chosen = first[near[np.argmin(pieces[first[near]])]]
        best[end], pieces[end], cut[end] = total.min(), pieces[chosen] + 1, chosen
    found, end = [], n
    while end:
        first = int(cut[end])
        _, slope, at_origin = fit(np.array([first]), end)
        found.append((first, end, float(slope[0]), float(at_origin[0] + level - slope[0] * origin)))
        end = first
    return found[::-1]


def series_breaks(values: DataFrame, entity: str, month: str, value: str) -> DataFrame:
    """One row for each entity and straight piece of the logarithm of ``value``.

    Columns: first_month, last_month, n_months (values in the piece),
    yearly_growth, and shift, the step from the piece before at first_month
    (NULL for the first piece), both as fractions. ``value`` must be above 0
    and each month occur once; entities with fewer than 12 months are left
    out. A series goes to one task as a whole; the calendar bounds it.
    """
    piece = "struct<first: int, last: int, n_months: bigint, yearly_growth: double, shift: double>"
    kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("n_months", pa.int64()),
                      ("yearly_growth", pa.float64()), ("shift", pa.float64())])

    @F.arrow_udf(f"array<{piece}>")
    def split(months: pa.Array, logs: pa.Array) -> pa.Array:
        found = []
        for of_months, of_logs in zip(months, logs):
            t, before, rows = np.array(of_months.as_py(), float), None, []
            for first, end, slope, level in split_series(t, np.array(of_logs.as_py(), float)):
                line = lambda at, slope=slope, level=level: slope * at + level
                rows.append((int(t[first]), int(t[end - 1]), end - first, float(np.expm1(12 * slope)),
                             None if before is None else float(np.expm1(line(t[first]) - before(t[first])))))
                before = line
            found.append([dict(zip(kind.names, row)) for row in rows])
        return pa.array(found, pa.list_(kind))

    number = (F.year(month) * 12 + F.month(month) - 1).alias("month")
    series = values.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct(number, F.ln(value).alias("log")))).alias("_series"))
    pieces = series.where(F.size("_series") >= LEAST_VALUES).select(entity, F.inline(split("_series.month", "_series.log")))
    date = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1))
    return pieces.select(entity, date("first").alias("first_month"), date("last").alias("last_month"), "n_months", "yearly_growth", "shift")
