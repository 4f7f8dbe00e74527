from panelcraft.plans import dairy
from tests.frames import herds, month, panel


def test_rollup_counts_rows_not_values(spark):
    rows = [("AA", month(2020, m), 10.0, None if m == 5 else 10.0, float(m)) for m in range(1, 13)]
    annual = dairy.annual_panel(panel(spark, rows)).collect()
    assert len(annual) == 1
    a = annual[0]
    assert (a.annual_production_lb, a.annual_milk_per_cow_lb, a.avg_milk_cow_head) == (120.0, 110.0, 6.5)
    assert (a.months_reported, a.is_complete_year) == (12, True)


def test_thirteen_rows_are_not_complete_and_all_null_sums_are_null(spark):
    rows = [("AA", month(2020, m), None, None, None) for m in range(1, 13)] + [("AA", month(2020, 1), None, None, None)]
    a = dairy.annual_panel(panel(spark, rows)).collect()[0]
    assert (a.months_reported, a.is_complete_year, a.annual_production_lb) == (13, False, None)


def test_positional_yoy_and_trailing_after_a_gap(spark):
    rows = []
    for i in range(1, 15):
        if i == 6:
            continue
        d = month(2020 + (i - 1) // 12, (i - 1) % 12 + 1)
        rows.append(("AA", d, float(i), float(i), 1.0))
    mart = {r.month_date: r for r in dairy.trends_mart(panel(spark, rows)).collect()}
    m14, m13 = mart[month(2021, 2)], mart[month(2021, 1)]
    assert (m14.production_lb_yoy, m14.rolling_12m_production_lb) == (13.0, 98.0)
    assert m14.production_yoy_pct == 13.0
    assert (m13.production_lb_yoy, m13.rolling_12m_production_lb) == (None, 85.0)
    assert mart[month(2020, 12)].rolling_12m_production_lb is None


def test_yoy_base_of_zero_or_null_gives_null_fraction(spark):
    rows = [("AA", month(2019, m), 0.0 if m == 1 else None, 5.0, 1.0) for m in range(1, 13)]
    rows += [("AA", month(2020, m), 10.0, 6.0, 1.0) for m in range(1, 3)]
    mart = {r.month_date: r for r in dairy.trends_mart(panel(spark, rows)).collect()}
    jan, feb = mart[month(2020, 1)], mart[month(2020, 2)]
    assert (jan.production_lb_yoy, jan.production_yoy_pct) == (10.0, None)
    assert (feb.production_lb_yoy, feb.production_yoy_pct) == (None, None)
    assert jan.per_cow_yoy_pct == 0.2


def test_baseline_index_uses_the_first_row(spark):
    rows = [("AA", 2016, 200.0, 1.0), ("AA", 2017, 150.0, 2.0),
            ("BB", 2015, None, 1.0), ("BB", 2016, 150.0, 1.0),
            ("CC", 2015, 0.0, None), ("CC", 2016, 150.0, 1.0)]
    mart = {(r.state_alpha, r.year): r for r in dairy.consolidation_mart(herds(spark, rows)).collect()}
    assert (mart[("AA", 2016)].herds_index_2015, mart[("AA", 2017)].herds_index_2015) == (100.0, 75.0)
    assert mart[("BB", 2016)].herds_index_2015 is None and mart[("CC", 2016)].herds_index_2015 is None
    aa = mart[("AA", 2017)]
    assert (aa.licensed_herds_yoy, aa.licensed_herds_yoy_pct, aa.cows_per_herd_yoy_pct) == (-50.0, -0.25, 1.0)
    assert mart[("CC", 2016)].licensed_herds_yoy_pct is None


def test_results_do_not_depend_on_partition_count(spark):
    rows = [("AA", month(2019 + i // 12, i % 12 + 1), float(i % 7), float(i % 5), 1.0) for i in range(30)]
    rows += rows[:5]
    df = panel(spark, rows)
    one = sorted(map(tuple, dairy.trends_mart(df.repartition(1)).collect()), key=repr)
    many = sorted(map(tuple, dairy.trends_mart(df.repartition(7)).collect()), key=repr)
    assert one == many


def test_distributed_series_match_window_series_on_a_hot_entity(spark):
    import random
    rng = random.Random(11)
    rows = []
    for i in range(600):
        d = month(2015 + i // 12 % 10, i % 12 + 1)
        value = None if i % 17 == 0 else float(rng.randint(0, 5))
        rows.append(("HOT", d, value, float(rng.randint(1, 3)), 1.0))
    rows += [("HOT", month(2016, 3), 7.0, 1.0, 1.0)] * 40
    rows += [(s, month(2020, m), float(m), None, 1.0) for s in ("AA", "BB") for m in range(1, 13) if m != 6]
    df = panel(spark, rows).repartition(5)
    window = sorted(map(tuple, dairy.trends_mart(df, method="window").collect()), key=repr)
    spread = sorted(map(tuple, dairy.trends_mart(df, method="distributed").collect()), key=repr)
    assert window == spread

    herd_rows = [("HOT", 2000 + i % 20, float(rng.randint(0, 4)) if i % 7 else None, float(i % 3)) for i in range(300)]
    herd_rows += [("CC", 2015, 0.0, None), ("CC", 2016, 5.0, 2.0)]
    h = herds(spark, herd_rows).repartition(4)
    window = sorted(map(tuple, dairy.consolidation_mart(h, method="window").collect()), key=repr)
    spread = sorted(map(tuple, dairy.consolidation_mart(h, method="distributed").collect()), key=repr)
    assert window == spread
