"""Small mergeable profiles of single pulls, and running totals made from them.

A profile holds a row count, a HyperLogLog sketch of the area codes and a KLL
sketch of the values. Its size does not grow with the pull, and profiles merge
in any order, so a total over all pulls never reads old rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Accuracy of the sketches: a standard error of 0.8 % in distinct codes, and
# ranks of the quantiles within about 0.3 % of the values.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1_000

PROFILE_SCHEMA = "series_name string, n_rows bigint, codes binary, measures binary"


def profile_rows(rows: DataFrame, code: Column, measure: Column, *keys: str) -> DataFrame:
    """One profile per series_name and ``keys``; NULL codes and measures count as rows only."""
    return rows.select("series_name", *keys, code.alias("_code"), measure.cast("double").alias("_measure")).groupBy(
        "series_name", *keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("_code", DISTINCT_BITS).alias("codes"),
        F.kll_sketch_agg_double("_measure", QUANTILE_SIZE).alias("measures"))


class ProfileStore:
    """Profiles in ``path``, one folder for each month's pull."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, rows: DataFrame, loaded: Column, code: Column, measure: Column) -> None:
        """Profile all pulls of ``rows`` in one pass; a pull is what was ``loaded`` in one calendar month."""
        monthly = rows.withColumn("load_month", F.trunc(loaded, "month"))
        profile_rows(monthly, code, measure, "load_month").write.mode("overwrite").partitionBy("load_month").parquet(self.path)

    def put(self, month: dt.date, pull: DataFrame, code: Column, measure: Column) -> None:
        """Add or replace the profile of one month, reading only its ``pull``; an empty pull leaves none."""
        profile_rows(pull, code, measure).write.mode("overwrite").parquet(f"{self.path}/load_month={month.replace(day=1)}")

    def totals(self) -> DataFrame:
        """Per series and pull, what all rows loaded up to the end of that month hold.

        Columns: series_name, load_month, n_rows, n_states, median_value and
        p95_value; the quantiles are NULL where no row has a value.
        """
        stored = self.spark.read.schema(f"{PROFILE_SCHEMA}, load_month date").parquet(self.path)
        # A series has one profile a month, so its window stays small whatever the pulls hold.
        so_far = Window.partitionBy("series_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = stored.select(
            "series_name", "load_month", F.sum("n_rows").over(so_far).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("codes").over(so_far)).alias("n_states"),
            F.kll_merge_agg_double("measures", QUANTILE_SIZE).over(so_far).alias("_measures"))
        known = F.kll_sketch_get_n_double("_measures") > 0
        return merged.select("series_name", "load_month", "n_rows", "n_states", *[
            F.when(known, F.kll_sketch_get_quantile_double("_measures", F.lit(rank))).alias(name)
            for name, rank in (("median_value", 0.5), ("p95_value", 0.95))])
