"""Small hand-built inputs for the operator tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from panelcraft.sources.tables import RAW_SCHEMA

PANEL_SCHEMA = ("state_alpha string, state_name string, state_fips string, month_date date, month_num int, "
                "year int, is_us_total boolean, milk_production_lb double, milk_per_cow_lb double, "
                "milk_cow_head double")
HERD_SCHEMA = ("state_alpha string, state_name string, state_fips string, year int, is_us_total boolean, "
               "is_other_states boolean, licensed_herds double, avg_milk_cow_head double, cows_per_herd double")
ANNUAL_SCHEMA = ("state_alpha string, state_name string, state_fips string, year int, is_us_total boolean, "
                 "annual_production_lb double, annual_milk_per_cow_lb double, avg_milk_cow_head double, "
                 "months_reported bigint, is_complete_year boolean")


def raw(spark: SparkSession, rows) -> DataFrame:
    """Raw rows as (year, period label, state code, value); other columns filled in."""
    full = [(y, "MONTHLY", p, f"STATE {s}", s, "06" if s not in ("US", None) else None,
             "MILK - OUTPUT, MEASURED IN LB", "LB", v) for y, p, s, v in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def month(y: int, m: int) -> datetime.date:
    return datetime.date(y, m, 1)


def panel(spark: SparkSession, rows) -> DataFrame:
    """Panel rows as (state, date, production, yield, inventory)."""
    full = [(s, f"STATE {s}", "01", d, d.month, d.year, s == "US", p, y, i) for s, d, p, y, i in rows]
    return spark.createDataFrame(full, PANEL_SCHEMA)


def herds(spark: SparkSession, rows) -> DataFrame:
    """Herd-count rows as (state, year, herds, cows per herd)."""
    full = [(s, f"STATE {s}", "01", y, s == "US", s == "OT", h, None if c is None else c * (h or 0), c)
            for s, y, h, c in rows]
    return spark.createDataFrame(full, HERD_SCHEMA)


def annual(spark: SparkSession, rows) -> DataFrame:
    """Annual-panel rows as (state, year, yield, national, complete)."""
    full = [(s, f"STATE {s}", "01", y, us, 1000.0, v, 10.0, 12 if done else 11, done)
            for s, y, v, us, done in rows]
    return spark.createDataFrame(full, ANNUAL_SCHEMA)
