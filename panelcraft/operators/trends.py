"""Changes over time within each entity's series: lags, trailing sums, indexes.

Offsets are positional: the row ``n`` back in the entity's ordered series,
whatever its date. A gap therefore compares with an older period; this is the
published definition and is kept.

``method="window"`` makes each entity's series one window partition, sorted
inside one task; a series is normally bounded by the calendar (one row per
period), so this is the fast plan. ``method="distributed"`` spreads each
entity over many tasks (see ``positional``) for series with huge runs of
repeated rows, and ``method="auto"`` counts the longest series first and
picks between the two. Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.values import quoted
from panelcraft.operators import order_stats
from panelcraft.operators.positional import offset_frame


def _window(entity: str, period: str, tiebreak: Sequence[str] = (), frame: str = "") -> str:
    # Ties on the period are ordered by ``tiebreak`` so repeated periods give
    # the same result whatever the partitioning. Built as SQL text: one call
    # into the JVM per derived column.
    order = ", ".join(f"{quoted(c)} ASC NULLS LAST" for c in (period, *tiebreak))
    return f"OVER (PARTITION BY {quoted(entity)} ORDER BY {order}{(' ' + frame) if frame else ''})"


def _change_sql(current: str, earlier: str) -> str:
    return f"CASE WHEN {earlier} != 0 THEN try_divide({current} - {earlier}, {earlier}) END"


def positional_changes(
    df: DataFrame,
    entity: str,
    period: str,
    lags: dict[str, tuple[str | None, str | None]] | None = None,
    offset: int = 1,
    sums: dict[str, str] | None = None,
    n: int = 12,
    firsts: dict[str, str] | None = None,
    base: float = 100.0,
    tiebreak: Sequence[str] = (),
    method: str = "window",
) -> DataFrame:
    """Lag changes, trailing sums and first-row indexes in one pass over each series.

    ``lags`` maps a measure to its (absolute, relative) change columns against
    the row ``offset`` back; ``sums`` maps a measure to its trailing ``n``-row
    sum column (NULL until ``n`` rows exist); ``firsts`` maps a measure to its
    index column, ``base`` x value / the entity's first value.
    """
    lags, sums, firsts = lags or {}, sums or {}, firsts or {}
    if method == "auto":
        method = order_stats.choose_method(df, [entity], "auto")
    cols: dict[str, object] = {}
    if method == "window":
        w = _window(entity, period, tiebreak)
        wn = _window(entity, period, tiebreak, f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")
        lag_of = {m: f"lag({quoted(m)}, {offset}) {w}" for m in lags}
        sum_of = {m: f"sum({quoted(m)}) {wn}" for m in sums}
        rows = f"count(1) {wn}"
        first_of = {m: f"first_value({quoted(m)}) {w}" for m in firsts}
        source = df
    elif method == "distributed":
        measures = sorted({*lags, *sums, *firsts})
        source = offset_frame(df, entity, (period, *tiebreak), measures, lag=offset if lags else None,
                              window=n if sums else None, first=bool(firsts))
        lag_of = {m: f"`_lag_{m}`" for m in lags}
        sum_of = {m: f"`_sum_{m}`" for m in sums}
        rows = "_rows"
        first_of = {m: f"`_first_{m}`" for m in firsts}
    else:
        raise ValueError(f"unknown method {method!r}")
    for measure, (abs_out, rel_out) in lags.items():
        m = quoted(measure)
        if abs_out:
            cols[abs_out] = F.expr(f"{m} - {lag_of[measure]}")
        if rel_out:
            cols[rel_out] = F.expr(_change_sql(f"CAST({m} AS DOUBLE)", f"CAST({lag_of[measure]} AS DOUBLE)"))
    for measure, out in sums.items():
        cols[out] = F.expr(f"CASE WHEN {rows} >= {n} THEN {sum_of[measure]} END")
    for measure, out in firsts.items():
        cols[out] = F.expr(
            f"try_divide(CAST({base!r} AS DOUBLE) * {quoted(measure)}, CAST({first_of[measure]} AS DOUBLE))")
    return source.withColumns(cols).select(*df.columns, *cols)


def lag_change(
    df: DataFrame,
    entity: str,
    period: str,
    measures: dict[str, tuple[str | None, str | None]],
    offset: int,
    tiebreak: Sequence[str] = (),
    method: str = "window",
) -> DataFrame:
    """Absolute and relative change against the row ``offset`` positions earlier.

    ``measures`` maps each input column to (absolute-change column, relative-
    change column); either may be None to skip it. Relative change is a
    fraction over the signed earlier value, NULL for a NULL or 0 base.
    """
    return positional_changes(df, entity, period, lags=measures, offset=offset, tiebreak=tiebreak, method=method)


def yoy_monthly(df: DataFrame, entity: str, period: str, measures: dict[str, tuple[str, str]],
                tiebreak: Sequence[str] = (), method: str = "window") -> DataFrame:
    """Change against the same month a year earlier: 12 rows back."""
    return lag_change(df, entity, period, measures, 12, tiebreak, method)


def yoy_annual(df: DataFrame, entity: str, period: str, measures: dict[str, tuple[str | None, str | None]],
               tiebreak: Sequence[str] = (), method: str = "window") -> DataFrame:
    """Change against the previous row of the entity's yearly series."""
    return lag_change(df, entity, period, measures, 1, tiebreak, method)


def trailing_sum(
    df: DataFrame, entity: str, period: str, measures: dict[str, str], n: int = 12,
    tiebreak: Sequence[str] = (), method: str = "window",
) -> DataFrame:
    """Sum over the current and ``n - 1`` preceding rows, NULL until ``n`` rows exist.

    The gate counts rows, so a frame spanning a gap or holding NULLs still
    sums (skipping NULLs; all NULL gives NULL). ``measures`` maps input to
    output columns.
    """
    return positional_changes(df, entity, period, sums=measures, n=n, tiebreak=tiebreak, method=method)


def baseline_index(df: DataFrame, entity: str, period: str, measure: str, out: str, base: float = 100.0,
                   tiebreak: Sequence[str] = (), method: str = "window") -> DataFrame:
    """``base`` x value / the entity's first value (its first row, whatever the period).

    A NULL or zero first value makes the whole entity's index NULL.
    """
    return positional_changes(df, entity, period, firsts={measure: out}, base=base, tiebreak=tiebreak,
                              method=method)


def calendar_changes(df: DataFrame, entity: str, period: str, measures: dict[str, tuple[str, str]], months: int = 12) -> DataFrame:
    """One row per entity and month, with changes against the same entity exactly ``months`` earlier.

    ``measures`` maps each input column to its (absolute, relative) change.
    Where rows repeat, the greatest value counts. Unlike the positional
    changes, no other month ever stands in for a missing one.
    """
    figures = df.where(F.col(period).isNotNull()).groupBy(entity, period).agg(*[F.max(c).alias(c) for c in measures])
    number = F.year(period) * 12 + F.month(period)
    earlier = Window.partitionBy(entity).orderBy(number).rangeBetween(-months, -months)
    before = figures.select("*", *[F.max(c).over(earlier).alias(f"_{i}") for i, c in enumerate(measures)])
    changes = []
    for i, (measure, (absolute, relative)) in enumerate(measures.items()):
        change = F.col(measure) - F.col(f"_{i}")
        changes += [change.alias(absolute), F.try_divide(change, F.col(f"_{i}")).alias(relative)]
    return before.select(entity, period, *measures, *changes)
