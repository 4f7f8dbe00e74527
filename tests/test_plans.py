"""Plan shape: no Python in the hot path, pushdown, and shuffle reuse."""

import re

import pytest
from pyspark.sql import functions as F

from panelcraft.operators.align import cluster
from panelcraft.plans import jobs

QUERIES = ["align_monthly", "annual_panel", "yoy_monthly", "productivity_ranking", "kpi_snapshot",
           "extract_series", "labelled_report", "check_total_reconciles"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_filter_reaches_the_scan(spark, data_dir):
    plan = jobs.stage_production(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(reference_period_desc" in plan


def test_panel_distinct_and_joins_reuse_the_state_month_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.align_monthly(spark, f"{data_dir}/sf0.001")
        exchanges = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
                     if "Exchange hashpartitioning" in line]
        # One shuffle per series for the spine and one per series for its join; none for the
        # distinct or the joins themselves.
        assert len(exchanges) == 6
        assert all("state_alpha" in line and "month_date" in line for line in exchanges)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_trend_windows_partition_by_state(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.yoy_monthly(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().sparkPlan().toString()
        exchanges = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
                     if "Exchange" in line]
        assert all("state_alpha" in line for line in exchanges if "hashpartitioning" in line)
        assert "Window" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_peers_stay_in_place_when_their_benchmark_is_joined(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.attach_benchmark(spark, f"{data_dir}/sf0.001"))
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name, code", [("pivot_series", "In(state_alpha"), ("national_series", "EqualTo(state_alpha,US)")])
def test_state_filter_reaches_every_scan(spark, data_dir, name, code):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        assert scans and all(code in line.split("PushedFilters")[1] for line in scans)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_published_figures_are_not_broadcast(spark, data_dir):
    for name in ("monthly_from_quarters", "forecast_production"):
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin", name


def test_clustered_layout_has_more_parts_for_more_rows(spark):
    rows = spark.range(1000).withColumn("k", F.col("id") % 500)
    few, many = cluster([rows, rows], ["k"]), cluster([rows, rows], ["k"], rows_per_task=50)
    assert [f.rdd.getNumPartitions() for f in many] == [40, 40]
    assert all(f.rdd.getNumPartitions() < 40 for f in few)
