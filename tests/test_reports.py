import datetime

from panelcraft.operators import reports
from panelcraft.plans import dairy
from tests.frames import herds, month, panel


def test_movers_are_empty_when_the_latest_year_is_national_only(spark):
    mart = dairy.consolidation_mart(herds(spark, [("AA", 2020, 10.0, 1.0), ("US", 2021, 100.0, 1.0)]))
    assert reports.consolidation_movers(mart).count() == 0


def test_movers_order_lowest_index_first_nulls_last(spark):
    rows = [("AA", 2020, 10.0, 1.0), ("AA", 2021, 5.0, 1.0), ("BB", 2020, 10.0, 1.0), ("BB", 2021, 9.0, 1.0),
            ("CC", 2020, None, 1.0), ("CC", 2021, 3.0, 1.0), ("OT", 2021, 1.0, 1.0)]
    got = [r.state_alpha for r in reports.consolidation_movers(dairy.consolidation_mart(herds(spark, rows))).collect()]
    assert got == ["AA", "BB", "CC"]


def test_kpi_keeps_a_null_change_of_the_latest_row(spark):
    rows = [("US", month(2019 + i // 12, i % 12 + 1), 10.0, 1.0, 1.0) for i in range(12)]
    rows.append(("US", month(2020, 1), 10.0, 1.0, 1.0))
    trends = dairy.trends_mart(panel(spark, rows[:12] + [("US", month(2020, 1), None, 1.0, 1.0)]))
    trends = trends.union(dairy.trends_mart(panel(spark, rows[:12])))
    cons = dairy.consolidation_mart(herds(spark, [("US", 2019, 100.0, 1.0), ("US", 2020, 90.0, 1.0)]))
    kpi = reports.kpi_snapshot(trends, cons).collect()
    assert len(kpi) == 1
    k = kpi[0]
    assert k.month_date == month(2020, 1) and k.production_yoy_pct is None
    assert (k.herds_year, k.licensed_herds, k.licensed_herds_yoy_pct) == (2020, 90.0, -0.1)


def test_kpi_is_empty_without_herds(spark):
    rows = [("US", month(2019 + i // 12, i % 12 + 1), 10.0, 1.0, 1.0) for i in range(12)]
    cons = dairy.consolidation_mart(herds(spark, [("AA", 2020, 1.0, 1.0)]))
    assert reports.kpi_snapshot(dairy.trends_mart(panel(spark, rows)), cons).count() == 0


def test_pivot_has_every_chosen_column_and_orders_months(spark):
    rows = [("AA", month(2020, 2), 1.0, 1.0, 1.0), ("AA", month(2020, 2), 3.0, 1.0, 1.0),
            ("BB", month(2020, 1), None, 1.0, 1.0), ("US", month(2019, 1), 9.0, 1.0, 1.0)]
    out = reports.pivot_series(dairy.trends_mart(panel(spark, rows)), ["AA", "BB", "ZZ"], "milk_production_lb")
    assert out.columns == ["month_date", "AA", "BB", "ZZ"]
    assert [tuple(r) for r in out.collect()] == [(month(2020, 1), None, None, None), (month(2020, 2), 3.0, None, None)]


def test_entity_list_and_national_series_are_sorted(spark):
    rows = [(s, month(2020, 1), 1.0, 1.0, 1.0) for s in ("b", "B", "a", "US")]
    assert [r.state_alpha for r in reports.list_entities(dairy.trends_mart(panel(spark, rows))).collect()] == \
        ["B", "a", "b"]
    cons = dairy.consolidation_mart(herds(spark, [("US", 2021, 5.0, 1.0), ("US", 2020, 6.0, None),
                                                  ("US", 2019, None, 1.0)]))
    assert [tuple(r) for r in reports.national_series(cons).collect()] == [(2020, 6.0, None), (2021, 5.0, 1.0)]


def test_leaderboard_orders_by_rank_then_code(spark):
    rank = spark.createDataFrame(
        [("BB", "B", 2021, 1, 9.0, 8.0, 1.0, False), ("AA", "A", 2021, 1, 9.0, 8.0, 1.0, False),
         ("CC", "C", 2021, 3, 7.0, 8.0, -1.0, False), ("DD", "D", 2020, 1, 9.0, 8.0, 1.0, False)],
        "state_alpha string, state_name string, year int, productivity_rank bigint, "
        "annual_milk_per_cow_lb double, mean_milk_per_cow_lb double, per_cow_zscore double, "
        "is_productivity_outlier boolean")
    assert [r.state_alpha for r in reports.latest_leaderboard(rank).collect()] == ["AA", "BB", "CC"]


def test_labelled_report_columns(spark):
    rows = [("AA", datetime.date(2024, 3, 1), 62_600_000.0, 1.0, 1.0)]
    out = reports.labelled_report(dairy.trends_mart(panel(spark, rows))).collect()[0]
    assert (out.production_label, out.rolling_label, out.yoy_label, out.month_label) == \
        ("62.6M lb", "—", "—", "Mar 2024")


def test_share_of_national_uses_one_national_figure_per_month(spark):
    rows = [("US", month(2020, 1), 100.0, 1.0, 1.0), ("US", month(2020, 1), 80.0, 1.0, 1.0),
            ("AA", month(2020, 1), 50.0, 1.0, 1.0), ("BB", month(2020, 1), 50.0, 1.0, 1.0),
            ("CC", month(2020, 1), 10.0, 1.0, 1.0), ("DD", month(2020, 1), None, 1.0, 1.0),
            ("US", month(2020, 2), 0.0, 1.0, 1.0), ("AA", month(2020, 2), 5.0, 1.0, 1.0),
            ("AA", month(2020, 3), 5.0, 1.0, 1.0)]
    got = sorted((r.state_alpha, r.month_date.month, r.share_of_national, r.share_rank)
                 for r in reports.share_of_total(panel(spark, rows)).collect())
    # A zero national figure and a month without one give no shares; ties share a rank.
    assert got == [("AA", 1, 0.5, 1), ("BB", 1, 0.5, 1), ("CC", 1, 0.1, 3)]


def test_share_ranks_agree_on_a_hot_month(spark):
    rows = [("US", month(2020, 1), 1000.0, 1.0, 1.0)]
    rows += [(f"S{i % 37}", month(2020, 1), float(i % 11), 1.0, 1.0) for i in range(500)]
    rows += [("AA", month(2020, 2), 1.0, 1.0, 1.0), ("US", month(2020, 2), 4.0, 1.0, 1.0)]
    df = panel(spark, rows).repartition(6)
    window = sorted(map(tuple, reports.share_of_total(df, method="window").collect()), key=repr)
    spread = sorted(map(tuple, reports.share_of_total(df, method="distributed").collect()), key=repr)
    assert window == spread and len(window) == 501


def test_seasonal_profile_skips_missing_months_and_zero_means(spark):
    rows = [("AA", month(2019, 1), 10.0, 1.0, 1.0), ("AA", month(2020, 1), 30.0, 1.0, 1.0),
            ("AA", month(2020, 2), 20.0, 1.0, 1.0), ("AA", month(2020, 3), None, 1.0, 1.0),
            ("ZZ", month(2020, 1), 0.0, 1.0, 1.0)]
    got = sorted(tuple(r) for r in reports.seasonal_profile(panel(spark, rows)).collect())
    assert got == [("AA", 1, 2, 20.0, 100.0), ("AA", 2, 1, 20.0, 100.0), ("ZZ", 1, 1, 0.0, None)]
