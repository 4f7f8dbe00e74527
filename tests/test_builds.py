"""Whole builds over small raw tables that the tests make up."""

import pytest
from pyspark.sql import functions as F

from panelcraft.plans import build
from panelcraft.sources.layers import PublicationBlocked
from tests.frames import raw


def _tables(spark, production):
    """One state with one month of each series; only the production rows differ."""
    rows = {"raw_milk_production": (production, "LB"), "raw_milk_per_cow": ([(2020, "JAN", "CA", "2,000")], "LB / HEAD"),
            "raw_cow_inventory": ([(2020, "JAN", "CA", "10")], "HEAD"),
            "raw_licensed_herds": ([(2020, "YEAR", "CA", "2")], "OPERATIONS")}
    return {name: raw(spark, r).withColumn("unit_desc", F.lit(unit)) for name, (r, unit) in rows.items()}


GOOD = [(2020, "JAN", "CA", "20,000")]
REPEATED = [(2020, "JAN", "CA", "30,000"), (2020, "JAN", "CA", "30,000")]


def test_full_build_tallies_planted_faults(spark, tmp_path):
    result = build.full_build(spark, _tables(spark, REPEATED), str(tmp_path))
    failed = {(r.relation, r.check): r.violations for r in result.checks.where("status = 'fail'").collect()}
    grain = ("raw_milk_production", "stage_production", "align_monthly", "build_trends_mart")
    assert failed == {(relation, "unique_combination"): 1 for relation in grain}
    listed = {r.relation: (r.layer, r.n_rows) for r in result.listing.collect()}
    assert len(listed) == 15 and listed["align_monthly"] == ("intermediate", 2)


def test_failed_check_leaves_the_published_tables(spark, tmp_path):
    out = str(tmp_path)
    first = build.guarded_build(spark, _tables(spark, GOOD), out)
    assert first.checks.where("status = 'fail'").count() == 0
    with pytest.raises(PublicationBlocked):
        build.guarded_build(spark, _tables(spark, REPEATED), out)
    for table in ("intermediate/align_monthly", "marts/build_trends_mart"):
        assert [r.milk_production_lb for r in spark.read.parquet(f"{out}/{table}").collect()] == [20000.0]
    assert [r.value for r in spark.read.parquet(f"{out}/raw/raw_milk_production").collect()] == ["20,000"]


def test_gated_build_keeps_what_rests_on_a_failed_check(spark, tmp_path):
    def run(unit):
        tables = _tables(spark, GOOD if unit == "LB" else [(2020, "JAN", "CA", "30,000")])
        tables["raw_milk_production"] = tables["raw_milk_production"].withColumn("unit_desc", F.lit(unit))
        rows = build.gated_build(spark, tables, str(tmp_path)).collect()
        assert len(rows) == len({r.relation for r in rows}) == 15
        return {r.relation: (r.status, r.rules_failed, r.n_rows) for r in rows}

    good = run("LB")
    assert good["stage_production"] == good["align_monthly"] == good["build_trends_mart"] == ("published", 0, 1)
    bad = run("GALLONS")
    assert bad["raw_milk_production"] == bad["stage_yield"] == ("published", 0, 1)
    assert bad["stage_production"] == ("failed", 1, None)
    assert bad["align_monthly"] == bad["build_trends_mart"] == bad["build_consolidation_mart"] == ("skipped", None, None)
    kept = spark.read.parquet(f"{tmp_path}/intermediate/align_monthly").collect() + spark.table("stage_production").collect()
    assert [r.milk_production_lb for r in kept] == [20000.0, 20000.0]


def test_profile_has_a_row_for_each_value(spark):
    written = raw(spark, [(2020, "JAN", "CA", "1"), (2021, "JAN", None, "2")]).withColumn("series_name", F.lit("s"))
    got = {(r.kind, r.value): r.n_rows for r in build.profile_written(written).collect()}
    assert got == {("year", "2020"): 1, ("year", "2021"): 1, ("state", "CA"): 1, ("state", None): 1,
                   ("period", "JAN"): 2, ("label", "MILK - OUTPUT, MEASURED IN LB"): 2}
