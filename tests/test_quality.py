from pyspark.sql import functions as F

from panelcraft.operators import quality
from panelcraft.operators.quality import Rule
from panelcraft.plans import dairy
from tests.frames import herds, month, panel, raw


def test_each_check_passes_clean_data_and_catches_planted_faults(spark):
    clean = dairy.stage_production(raw(spark, [(2020, "JAN", "AA", "1"), (2020, "FEB", "AA", "2")]))
    dirty = dairy.stage_production(raw(spark, [(2020, "JAN", "AA", "1"), (2020, "JAN", "AA", "1"),
                                               (2020, "FEB", None, "2"), (2020, "MAR", "ZZ", "3")])
                                   .withColumn("unit_desc", F.when(F.col("state_alpha") == "ZZ", "KG")
                                               .otherwise(F.col("unit_desc"))))
    parent = clean
    assert quality.check_not_null(clean, "state_alpha").count() == 0
    assert quality.check_not_null(dirty, "state_alpha").count() == 1
    assert quality.check_unique_grain(clean, ["state_alpha", "month_date"]).count() == 0
    assert [tuple(r) for r in quality.check_unique_grain(dirty, ["state_alpha", "month_date"]).collect()] == [
        ("AA", month(2020, 1), 2)]
    assert quality.check_accepted_values(clean, "unit_desc", ["LB"]).count() == 0
    assert [tuple(r) for r in quality.check_accepted_values(dirty, "unit_desc", ["LB"]).collect()] == [("KG", 1)]
    assert quality.check_relationships(clean, "state_alpha", parent, "state_alpha").count() == 0
    assert [r.state_alpha for r in quality.check_relationships(dirty, "state_alpha", parent, "state_alpha")
            .collect()] == ["ZZ"]
    assert quality.check_unique(clean, "month_num").count() == 0
    assert quality.check_unique(dirty, "month_num").collect()[0].n_rows == 2


def test_range_and_herd_size_rules_differ_on_zero(spark):
    mart = dairy.consolidation_mart(herds(spark, [("AA", 2020, 10.0, 0.0), ("BB", 2020, 10.0, 5000.0),
                                                  ("CC", 2020, 10.0, 5001.0), ("DD", 2020, 10.0, None)]))
    assert [r.state_alpha for r in quality.check_accepted_range(mart, "cows_per_herd", 0, 5000).collect()] == ["CC"]
    assert sorted(r.state_alpha for r in dairy.check_herd_size(mart).collect()) == ["AA", "CC"]


def test_yield_band_is_inclusive(spark):
    rows = [("AA", month(2020, m), 1.0, y, 1.0) for m, y in ((1, 1199.0), (2, 1200.0), (3, 2600.0), (4, 2601.0),
                                                             (5, None))]
    got = [r.milk_per_cow_lb for r in dairy.check_yield_band(dairy.trends_mart(panel(spark, rows))).collect()]
    assert sorted(got) == [1199.0, 2601.0]


def test_reconciliation_reports_out_of_band_and_zero_totals(spark):
    rows = []
    for m, parts, total in ((1, 89.0, 100.0), (2, 90.0, 100.0), (3, 100.0, 100.0), (4, 101.0, 100.0),
                            (5, 5.0, 0.0), (6, 50.0, None)):
        rows.append(("AA", month(2020, m), parts, 1.0, 1.0))
        if total is not None:
            rows.append(("US", month(2020, m), total, 1.0, 1.0))
    rows.append(("US", month(2020, 7), 100.0, 1.0, 1.0))
    got = {r.month_date.month: (r.states_production_lb, r.coverage_ratio)
           for r in dairy.check_total_reconciles(panel(spark, rows)).collect()}
    assert got == {1: (89.0, 0.89), 4: (101.0, 1.01), 5: (5.0, None)}


def test_summary_tallies_each_rule(spark):
    df = spark.createDataFrame([(1, "LB", 5.0), (1, "KG", None), (None, "KG", 50.0)], "k int, unit string, v double")
    rules = [Rule("t", "not_null", ("k",)), Rule("t", "accepted_values", ("unit",), values=("LB",)),
             Rule("t", "accepted_range", ("v",), lo=0, hi=10), Rule("t", "unique", ("k",)),
             Rule("t", "unique_combination", ("k", "unit")),
             Rule("t", "rule", ("v",), name="big", violations=lambda r: r["t"].where("v > 1"))]
    got = {r.rule_id: (r.violations, r.status) for r in quality.check_summary(rules, {"t": df}).collect()}
    assert got == {1: (1, "fail"), 2: (1, "fail"), 3: (1, "fail"), 4: (1, "fail"), 5: (0, "pass"),
                   6: (2, "fail")}


def test_declared_rule_set_is_complete():
    rules = dairy.declared_rules()
    kinds = [r.kind for r in rules]
    assert len(rules) == 66
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("unique_combination"),
            kinds.count("accepted_values"), kinds.count("accepted_range"), kinds.count("relationships")) == \
        (39, 1, 14, 4, 4, 4)
    assert len(dairy.business_rules()) == 3
