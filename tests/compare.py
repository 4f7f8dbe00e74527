"""Helpers comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from panelcraft.sources.tables import SCHEMAS


def duckdb_with_tables(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` as a view under its name."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples, doubles rounded to ``digits`` decimals."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in SQL) after normalization; both empty when equal."""
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(con.execute(sql).fetchall(), digits)
    return got - want, want - got
