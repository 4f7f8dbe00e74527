"""Cleaning published rows: measures, periods, rollup flags and grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.values import (
    MONTH_LABELS, first_of_month, month_number, month_number_sql, parsed_number, parsed_number_sql, quoted,
)


def parse_measure(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the double parsed from the text column ``text``.

    Suppression codes and other non-numbers become NULL; the row stays.
    """
    return df.withColumn(out, parsed_number(text))


def parse_period(
    df: DataFrame,
    year: str = "year",
    label: str = "reference_period_desc",
    month_out: str = "month_num",
    date_out: str = "month_date",
) -> DataFrame:
    """Add the month number (exact ``JAN``..``DEC``) and the first day of that month."""
    return df.withColumn(month_out, month_number(label)).withColumn(
        date_out, first_of_month(year, month_out)
    )


def flag_rollup_rows(
    df: DataFrame,
    entity: str = "state_alpha",
    total: str = "US",
    residual: str = "OT",
    total_flag: str = "is_us_total",
    residual_flag: str = "is_other_states",
) -> DataFrame:
    """Flag the national-total and residual rows that sit among the entities.

    The comparison is exact and case-sensitive; a NULL code gives NULL flags.
    """
    return df.withColumns(
        {total_flag: F.col(entity) == F.lit(total), residual_flag: F.col(entity) == F.lit(residual)}
    )


def filter_grain(df: DataFrame, grain: str, label: str = "reference_period_desc") -> DataFrame:
    """Keep one grain: ``monthly`` keeps the twelve month labels, ``annual`` keeps ``YEAR``."""
    if grain == "monthly":
        return df.where(F.expr(_month_filter(label)))
    if grain == "annual":
        return df.where(F.col(label) == F.lit("YEAR"))
    raise ValueError(f"unknown grain {grain!r}")


def _month_filter(label: str) -> str:
    return f"{quoted(label)} IN ({', '.join(repr(m) for m in MONTH_LABELS)})"


def _flags(entity: str, total: str, residual: str) -> list[str]:
    return [f"{quoted(entity)} = '{total}' AS is_us_total", f"{quoted(entity)} = '{residual}' AS is_other_states"]


def stage_monthly(
    raw: DataFrame,
    measure: str,
    value: str = "value",
    keep: Sequence[str] = ("short_desc", "unit_desc"),
    label: str = "reference_period_desc",
    total: str = "US",
    residual: str = "OT",
) -> DataFrame:
    """Stage one monthly series: parse, map months, flag rollups, keep monthly rows.

    Rows are never merged or dropped for a NULL measure; quarterly and yearly
    rows are dropped because they carry no month. The label filter is stated
    directly so it reaches the Parquet scan, and the projection is one SQL
    select.
    """
    month = month_number_sql(label)
    return raw.where(F.expr(_month_filter(label))).selectExpr(
        "year", f"{month} AS month_num", f"make_date(year, {month}, 1) AS month_date",
        "state_alpha", "state_name", "state_fips", *_flags("state_alpha", total, residual),
        f"{parsed_number_sql(value)} AS {quoted(measure)}", *[quoted(k) for k in keep],
    )


def stage_annual(
    raw: DataFrame,
    measure: str,
    value: str = "value",
    keep: Sequence[str] = ("short_desc", "unit_desc"),
    label: str = "reference_period_desc",
    total: str = "US",
    residual: str = "OT",
) -> DataFrame:
    """Stage one yearly series: keep ``YEAR`` rows, parse, flag rollups."""
    return raw.where(F.expr(f"{quoted(label)} = 'YEAR'")).selectExpr(
        "year", "state_alpha", "state_name", "state_fips", *_flags("state_alpha", total, residual),
        f"{parsed_number_sql(value)} AS {quoted(measure)}", *[quoted(k) for k in keep],
    )
