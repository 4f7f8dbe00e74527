"""Small column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns of these names, in whatever case they are written.

    Operators call it before they add columns, so that an input column of the
    same name is replaced and no name is ambiguous.
    """
    gone = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values, never NULL; equal rows share a key."""
    return F.xxhash64(*[F.coalesce(F.hash(c), F.lit(0)) for c in columns], *columns)


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of the value written as text, modulo ``divisor``; a NULL counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def word_count(text: Column) -> Column:
    """Words parted by spaces and 0x09 to 0x0D; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
