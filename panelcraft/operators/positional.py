"""Positional offsets within entity series that may be too long for one task.

A window partitioned by entity sorts each entity's rows inside one task.
That is the right plan while series are bounded by the calendar, but one
entity holding a large share of all rows (for example a run of copies)
would pin that share to a single task. Here rows first get their position in
their entity's order (``order_stats.ascending_positions``, spread by range
partitioning); each row then sends its values to the positions it
contributes to, and one aggregate keyed by (entity, position) collects
them, so every step is spread over (entity, position) and no entity is held
by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.values import quoted
from panelcraft.operators.align import join_null_safe
from panelcraft.operators.order_stats import ascending_positions


def offset_frame(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    columns: Sequence[str],
    lag: int | None = None,
    window: int | None = None,
    first: bool = False,
) -> DataFrame:
    """Add per-row positional values computed without an entity-wide window.

    For each column ``c``: ``_lag_c`` is its value ``lag`` rows earlier,
    ``_sum_c`` the sum (NULLs skipped) over the current and ``window - 1``
    earlier rows, and ``_first_c`` the value of the entity's first row.
    ``_rows`` is the number of rows in the trailing frame. Rows follow
    ``order`` with NULLs last.
    """
    positioned = ascending_positions(df, [entity], list(order))
    offsets = sorted({*(range(window) if window else ()), *((lag,) if lag else ())})
    out = positioned
    if offsets:
        sources = positioned.selectExpr(
            quoted(entity), f"explode(array({', '.join(map(str, offsets))})) AS _j", "_pos",
            *[quoted(c) for c in columns])
        targets = sources.selectExpr(quoted(entity), "_pos + _j AS _pos", "_j", *[quoted(c) for c in columns])
        aggs = []
        if window:
            aggs.append(f"count_if(_j < {window}) AS _rows")
            aggs += [f"sum(CASE WHEN _j < {window} THEN {quoted(c)} END) AS `_sum_{c}`" for c in columns]
        if lag:
            aggs += [f"max(CASE WHEN _j = {lag} THEN {quoted(c)} END) AS `_lag_{c}`" for c in columns]
        collected = targets.groupBy(entity, "_pos").agg(*[F.expr(a) for a in aggs])
        out = join_null_safe(out, collected, [entity, "_pos"], "left")
    if first:
        heads = positioned.where(F.col("_pos") == 0).selectExpr(
            quoted(entity), *[f"{quoted(c)} AS `_first_{c}`" for c in columns])
        out = join_null_safe(out, heads, [entity], "left")
    return out.drop("_pos", "_n")
