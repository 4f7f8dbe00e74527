"""Parsing and arithmetic expressions for published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period labels of the twelve months, in calendar order (January is 1).
MONTH_LABELS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. Anything else (suppression codes, NaN, inf, hex, type suffixes) is
# not a figure.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parsed_number_sql(column: str) -> str:
    """SQL text of ``parsed_number`` for a named column."""
    cleaned = f"trim(replace({quoted(column)}, ',', ''))"
    return f"CASE WHEN {cleaned} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({cleaned} AS DOUBLE) END"


def month_number_sql(column: str) -> str:
    """SQL text of ``month_number`` for a named column."""
    branches = " ".join(f"WHEN '{name}' THEN {number}" for number, name in enumerate(MONTH_LABELS, start=1))
    return f"CAST(CASE {quoted(column)} {branches} END AS INT)"


def parsed_number(text: str | Column) -> Column:
    """Published text measure -> double.

    Grouping commas are removed and surrounding spaces trimmed. Codes such as
    ``(D)``, ``(NA)`` or ``(Z)`` become NULL, never 0.
    """
    if isinstance(text, str):
        return F.expr(parsed_number_sql(text))
    cleaned = F.trim(F.regexp_replace(text, ",", ""))
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def month_number(label: str | Column) -> Column:
    """Exact upper-case month label -> 1..12; any other label -> NULL."""
    if isinstance(label, str):
        # One SQL expression: a single call into the JVM however many branches.
        return F.expr(month_number_sql(label))
    expr = None
    for number, name in enumerate(MONTH_LABELS, start=1):
        expr = (F.when(label == name, F.lit(number)) if expr is None
                else expr.when(label == name, F.lit(number)))
    return expr.cast("int")


def first_of_month(year: str | Column, month: str | Column) -> Column:
    """Day 1 of the month; NULL when the month is NULL."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def relative_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous as a fraction; NULL for a NULL or 0 base."""
    current, previous = _col(current), _col(previous)
    return F.when(previous != 0, ratio(current - previous, previous))
