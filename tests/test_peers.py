import random

import pytest
from pyspark.sql import functions as F

from panelcraft.operators import order_stats, peers
from panelcraft.plans import dairy
from tests.frames import annual

METHODS = ("window", "distributed")


def _peers(spark, values, year=2020):
    rows = [(f"S{i:02d}", year, float(v), False, True) for i, v in enumerate(values)]
    return dairy.eligible_peers(annual(spark, rows))


@pytest.mark.parametrize("method", METHODS)
def test_benchmark_and_scores_of_a_skewed_group(spark, method):
    eligible = _peers(spark, [10, 12, 12, 14, 32])
    bench = dairy.peer_benchmark(eligible, method=method).collect()[0]
    assert bench.n_states == 5 and bench.mean_milk_per_cow_lb == 16.0
    assert bench.stddev_milk_per_cow_lb == pytest.approx(9.055385, abs=1e-6)
    assert (bench.median_milk_per_cow_lb, bench.mad_milk_per_cow_lb) == (12.0, 2.0)
    mart = {r.annual_milk_per_cow_lb: r for r in dairy.ranking_mart(eligible, method=method).collect()}
    top = mart[32.0]
    assert top.per_cow_zscore == pytest.approx(1.766904, abs=1e-6)
    assert top.per_cow_modified_zscore == pytest.approx(6.745, abs=1e-9)
    assert top.is_productivity_outlier is False


@pytest.mark.parametrize("method", METHODS)
def test_equal_values_and_a_lone_peer_give_null_scores(spark, method):
    for values in ([7, 7, 7], [7]):
        rows = dairy.ranking_mart(_peers(spark, values), method=method).collect()
        assert all(r.per_cow_zscore is None and r.per_cow_modified_zscore is None
                   and r.is_productivity_outlier is None for r in rows)
    lone = dairy.ranking_mart(_peers(spark, [7]), method=method).collect()[0]
    assert (lone.productivity_rank, lone.per_cow_percentile, lone.stddev_milk_per_cow_lb) == (1, 0.0, None)


@pytest.mark.parametrize("method", METHODS)
def test_rank_descends_and_percentile_ascends(spark, method):
    mart = dairy.ranking_mart(_peers(spark, [1, 5, 5]), method=method).collect()
    got = sorted((r.annual_milk_per_cow_lb, r.productivity_rank, r.per_cow_percentile) for r in mart)
    assert got == [(1.0, 3, 0.0), (5.0, 1, 0.5), (5.0, 1, 0.5)]


def test_reference_unit_cases(spark):
    bench = spark.createDataFrame([(2024, 3, 20000.0, 1000.0, 20100.0, 500.0)],
                                  "year int, n_states bigint, mean_milk_per_cow_lb double, "
                                  "stddev_milk_per_cow_lb double, median_milk_per_cow_lb double, "
                                  "mad_milk_per_cow_lb double")
    rows = [("AA", 2024, 22000.0, False, True), ("BB", 2024, 17333.0, False, True),
            ("CC", 2024, 20667.0, False, True), ("US", 2024, 99999.0, True, True),
            ("DD", 2024, 30000.0, False, False)]
    mart = {r.state_alpha: r for r in dairy.ranking_mart(annual(spark, rows), bench).collect()}
    assert set(mart) == {"AA", "BB", "CC"}
    assert mart["AA"].per_cow_zscore == 2.0 and mart["AA"].is_productivity_outlier is True
    assert mart["BB"].per_cow_zscore == pytest.approx(-2.667) and mart["BB"].is_productivity_outlier is True
    assert mart["CC"].is_productivity_outlier is False
    assert [mart[s].productivity_rank for s in ("AA", "CC", "BB")] == [1, 2, 3]
    assert [mart[s].per_cow_percentile for s in ("AA", "CC", "BB")] == [1.0, 0.5, 0.0]
    assert mart["AA"].per_cow_modified_zscore == pytest.approx(0.6745 * 1900 / 500)


def test_distributed_path_matches_window_path_on_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        year = 2020 if i < 2000 else 2015 + i % 5
        value = float(rng.choice([10, 11, 11, 12, 13, 50])) if i % 3 else float(rng.randint(1, 400))
        rows.append((f"S{i:05d}", year, value, False, True))
    rows += rows[:40]
    eligible = dairy.eligible_peers(annual(spark, rows)).repartition(13)
    def collect(method):
        bench = sorted(map(tuple, dairy.peer_benchmark(eligible, method=method).collect()))
        mart = sorted(map(tuple, dairy.ranking_mart(eligible, method=method).collect()), key=repr)
        return bench, mart
    assert collect("window") == collect("distributed")


def test_positions_cover_each_group_exactly_once(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", "b", None) for v in range(50)], "g string, v double")
    pos = order_stats.ascending_positions(df.repartition(5), ["g"], "v").collect()
    by_group = {}
    for r in pos:
        by_group.setdefault(r.g, []).append((r._pos, r.v, r._n))
    for rows in by_group.values():
        assert sorted(p for p, _, _ in rows) == list(range(50))
        assert all(n == 50 for _, _, n in rows)
        assert [v for _, v, _ in sorted(rows)] == sorted(v for _, v, _ in rows)


def test_auto_method_picks_by_group_size(spark):
    df = spark.range(10).withColumn("g", F.lit(1))
    assert order_stats.choose_method(df, ["g"], "auto", max_group_rows=10) == "window"
    assert order_stats.choose_method(df, ["g"], "auto", max_group_rows=9) == "distributed"


def test_flag_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(2.0,), (-2.0,), (1.999,), (None,)], "z double")
    got = [r.f for r in peers.flag_outliers(df, "z", "f").collect()]
    assert got == [True, True, False, None]
