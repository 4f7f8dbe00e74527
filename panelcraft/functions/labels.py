"""Display labels for reports: weights, counts, signed percentages, months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in place of a missing value.
MISSING = "—"

# Magnitude steps of the weight label: threshold, divisor and suffix.
WEIGHT_STEPS = ((1e12, "T lb"), (1e9, "B lb"), (1e6, "M lb"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed(value: Column, digits: int) -> Column:
    # Rounds the exact binary value (as a browser's toFixed does) and drops
    # the grouping commas format_number adds.
    return F.regexp_replace(F.format_number(value, digits), ",", "")


def _grouped_integer(value: Column) -> Column:
    # Rounds half up (towards +infinity), then groups thousands with commas.
    return F.format_number(F.floor(value + F.lit(0.5)), 0)


def weight_label(value: str | Column) -> Column:
    """``1.5M lb`` style label: one decimal above a million, grouped integer below."""
    value = _col(value)
    magnitude = F.abs(value)
    expr = F.when(value.isNull(), F.lit(MISSING))
    for threshold, suffix in WEIGHT_STEPS:
        expr = expr.when(
            magnitude >= threshold,
            F.concat(_fixed(value / F.lit(threshold), 1), F.lit(suffix)),
        )
    return expr.otherwise(F.concat(_grouped_integer(value), F.lit(" lb")))


def count_label(value: str | Column) -> Column:
    """Grouped integer such as ``1,234``."""
    value = _col(value)
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(_grouped_integer(value))


def signed_percent_label(fraction: str | Column, digits: int = 1) -> Column:
    """A fraction shown as a percentage, ``+`` when positive: 0.052 -> ``+5.2%``."""
    pct = _col(fraction) * F.lit(100.0)
    return F.when(pct.isNull(), F.lit(MISSING)).otherwise(
        F.concat(
            F.when(pct > 0, F.lit("+")).otherwise(F.lit("")),
            _fixed(pct, digits),
            F.lit("%"),
        )
    )


def month_label(date: str | Column) -> Column:
    """``Mar 2024`` style label of a date."""
    date = _col(date)
    return F.when(date.isNull(), F.lit(MISSING)).otherwise(F.date_format(date, "MMM yyyy"))
