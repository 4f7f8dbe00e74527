from pyspark.sql import functions as F

from panelcraft.operators import align, clean
from panelcraft.plans import dairy
from tests.frames import month, raw


def test_staging_keeps_monthly_rows_and_flags_rollups(spark):
    rows = [(2020, "FEB", "AA", "1,000"), (2020, "feb", "AA", "5"), (2020, "JAN THRU MAR", "AA", "9"),
            (2020, "YEAR", "AA", "9"), (2020, "FEB", "US", "(D)"), (2020, "FEB", "OT", "3"),
            (2020, "FEB", "AA", "1,000")]
    staged = dairy.stage_production(raw(spark, rows)).orderBy("state_alpha", "milk_production_lb").collect()
    assert [(r.state_alpha, r.month_num, r.month_date, r.is_us_total, r.is_other_states, r.milk_production_lb)
            for r in staged] == [
        ("AA", 2, month(2020, 2), False, False, 1000.0),
        ("AA", 2, month(2020, 2), False, False, 1000.0),
        ("OT", 2, month(2020, 2), False, True, 3.0),
        ("US", 2, month(2020, 2), True, False, None),
    ]


def test_flags_are_exact_and_null_for_null_codes(spark):
    df = spark.createDataFrame([("US",), ("us",), (" US",), ("OT",), (None,)], "state_alpha string")
    got = [(r.is_us_total, r.is_other_states) for r in clean.flag_rollup_rows(df).collect()]
    assert got == [(True, False), (False, False), (False, False), (False, True), (None, None)]


def test_grain_filters(spark):
    df = raw(spark, [(2020, p, "AA", "1") for p in ("FEB", "feb", "JAN THRU MAR", "YEAR")])
    assert [r.reference_period_desc for r in clean.filter_grain(df, "monthly").collect()] == ["FEB"]
    assert [r.reference_period_desc for r in clean.filter_grain(df, "annual").collect()] == ["YEAR"]


def test_missing_series_gives_nulls_and_repeats_multiply(spark):
    production = dairy.stage_production(raw(spark, [(2020, "JAN", "AA", "10"), (2020, "JAN", "AA", "10")]))
    yields = dairy.stage_yield(raw(spark, [(2020, "JAN", "AA", "2")]))
    inventory = dairy.stage_inventory(raw(spark, [(2020, "JAN", "AA", "5"), (2020, "FEB", "AA", "6")]))
    panel = dairy.monthly_panel(production, yields, inventory).orderBy("month_date").collect()
    assert [(r.month_date, r.milk_production_lb, r.milk_per_cow_lb, r.milk_cow_head) for r in panel] == [
        (month(2020, 1), 10.0, 2.0, 5.0), (month(2020, 1), 10.0, 2.0, 5.0), (month(2020, 2), None, None, 6.0)]


def test_spine_keeps_name_variants(spark):
    a = dairy.stage_production(raw(spark, [(2020, "JAN", "AA", "10")]))
    b = dairy.stage_yield(raw(spark, [(2020, "JAN", "AA", "2")]).withColumn("state_name", F.lit("STATE AA ")))
    empty = dairy.stage_inventory(raw(spark, []))
    assert dairy.key_spine(a, b, empty).count() == 2
    assert dairy.monthly_panel(a, b, empty).count() == 2


def test_herd_size_keeps_zero_and_uninventoried_rows(spark):
    herds = dairy.stage_herds(spark.createDataFrame(
        [(2020, "ANNUAL", "YEAR", "A", "AA", "01", "H", "OPERATIONS", "0"),
         (2020, "ANNUAL", "YEAR", "B", "BB", "02", "H", "OPERATIONS", "10"),
         (2020, "ANNUAL", "YEAR", "C", "CC", "03", "H", "OPERATIONS", "4")], dairy_raw_schema()))
    annual = spark.createDataFrame(
        [("AA", "A", "01", 2020, False, 1.0, 1.0, 50.0, 12, True),
         ("CC", "C", "03", 2020, False, 1.0, 1.0, 100.0, 7, False)],
        "state_alpha string, state_name string, state_fips string, year int, is_us_total boolean, "
        "annual_production_lb double, annual_milk_per_cow_lb double, avg_milk_cow_head double, "
        "months_reported bigint, is_complete_year boolean")
    got = {r.state_alpha: (r.avg_milk_cow_head, r.cows_per_herd)
           for r in dairy.herd_counts(herds, annual).collect()}
    assert got == {"AA": (50.0, None), "BB": (None, None), "CC": (100.0, 25.0)}


def test_latest_period_uses_a_broadcast_semi_join(spark):
    df = spark.createDataFrame([(2019, 1.0), (2020, None), (2020, 2.0), (2021, None)], "year int, v double")
    out = align.latest_period(df, "year", F.col("v").isNotNull())
    assert sorted(r.v or 0 for r in out.collect()) == [0, 2.0]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def dairy_raw_schema():
    from panelcraft.sources.tables import RAW_SCHEMA
    return RAW_SCHEMA
