"""Figures estimated from others: months from quarters, breaks, withheld months, growth drivers."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from panelcraft.operators.breaks import series_breaks, split_series
from panelcraft.operators.trends import calendar_changes
from panelcraft.plans import dairy, jobs
from tests.frames import month, raw


def test_months_from_quarters_on_the_survey(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.monthly_from_quarters(spark, root).cache()
    error = got.where("actual_lb > 0").agg(F.median(F.abs(F.col("estimate_lb") - F.col("actual_lb")) / F.col("actual_lb"))).first()[0]
    assert error <= 0.015
    sums = got.groupBy("state_alpha", F.year("month_date").alias("year"), F.quarter("month_date").alias("quarter")).agg(
        F.count("estimate_lb").alias("n"), F.sum("estimate_lb").alias("sum"), F.min("estimate_lb").alias("least"))
    quarters = jobs.quarterly_production(spark, root).where("state_alpha <> 'US' AND production_lb IS NOT NULL")
    joined = quarters.join(sums, ["state_alpha", "year", "quarter"], "full")
    assert joined.where("n = 3 AND least >= 0 AND abs(sum - production_lb) <= 1e-9 * production_lb").count() == joined.count() > 0


def test_a_states_own_months_do_not_move_its_estimates(spark):
    def run(january):
        rows = [(2020, p, "US", v) for p, v in (("JAN", "310"), ("FEB", "280"), ("MAR", "330"), ("APR", "300"), ("JUN", "290"))]
        rows += [(2020, "JAN", "CA", str(january)), (2020, "FEB", "CA", str(60 - january)), (2020, "MAR", "CA", "30")] * 2
        rows += [(2020, "JAN THRU MAR", "WI", "9"), (2020, "APR THRU JUN", "WI", "9"), (2021, "OCT THRU DEC", "WI", "0"), (2020, "APR THRU JUN", "ID", "(D)")]
        table = raw(spark, rows)
        return {(r.state_alpha, r.month_date): r.estimate_lb
                for r in dairy.monthly_from_quarters(dairy.quarterly_production(table), dairy.stage_production(table)).collect()}

    first, second = run(20), run(40)
    assert first == second and len(first) == 12
    assert first["CA", month(2020, 3)] > first["CA", month(2020, 1)] > first["CA", month(2020, 2)]
    assert all(first["WI", month(2021, m)] == 0 for m in (10, 11, 12))


def _pieces(t, y, least=12):
    """The best cuts among all there are."""
    noise = (np.diff(y) ** 2).mean() / 2
    best = None
    for n in range(len(y) // least):
        for cuts in itertools.combinations(range(least, len(y) - least + 1), n):
            ends = [0, *cuts, len(y)]
            if min(np.diff(ends)) < least:
                continue
            cost = 20 * noise * (n + 1)
            for a, b in zip(ends, ends[1:]):
                cost += ((y[a:b] - np.polyval(np.polyfit(t[a:b], y[a:b], 1), t[a:b])) ** 2).sum()
            if best is None or cost < best[0] - 1e-12:
                best = cost, ends
    return best[1]


def test_breaks_equal_a_search_over_all_cuts():
    pick = np.random.default_rng(7)
    found = set()
    for n in (12, 23, 24, 37, 40, 45) * 3:
        t = np.cumsum(pick.choice([1, 1, 1, 2], n)).astype(float) + 24000
        y = pick.normal(0, 0.01, n) + 0.002 * t + np.where(np.arange(n) >= pick.integers(8, n), pick.choice([0, 0.1, 0.3]), 0)
        got = split_series(t, y)
        assert [0, *(end for _, end, _, _ in got)] == _pieces(t, y)
        for first, end, slope, level in got:
            np.testing.assert_allclose(slope * t[first:end] + level, np.polyval(np.polyfit(t[first:end] - t[0], y[first:end], 1), t[first:end] - t[0]), atol=1e-7)
        found.add(len(got))
    assert found >= {1, 2}


def test_planted_shift_is_found_and_steady_growth_is_not(spark):
    pick = random.Random(3)
    months = [month(2015 + m // 12, m % 12 + 1) for m in range(48)]
    noise = [1 + pick.uniform(-0.005, 0.005) for _ in months]
    rows = [("steady", d, 7 * 1.01**i * e) for i, (d, e) in enumerate(zip(months, noise))]
    rows += [("shifted", d, (8 if i < 20 else 10) * e) for i, (d, e) in enumerate(zip(months, noise))]
    rows += [("constant", d, 0.3) for d in months] + [("short", d, 1.0) for d in months[:11]]
    got = {(r.s, r.first_month): r for r in series_breaks(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v").collect()}
    assert set(got) == {("steady", months[0]), ("shifted", months[0]), ("shifted", months[20]), ("constant", months[0])}
    assert abs(got["shifted", months[20]].shift - 0.25) < 0.02 and got["shifted", months[0]].shift is None
    assert abs(got["steady", months[0]].yearly_growth - 1.01**12 + 1) < 0.01


def test_a_missing_month_alters_two_rows_only(spark):
    months = [month(2019 + m // 12, m % 12 + 1) for m in range(36)]
    run = lambda gone: {r.d: (r.v, r.up, r.rate) for r in calendar_changes(
        spark.createDataFrame([("A", d, float(i)) for i, d in enumerate(months) if i != gone] * 2, "s string, d date, v double"),
        "s", "d", {"v": ("up", "rate")}).collect()}
    whole, gap = run(None), run(5)
    assert {d for d in whole if whole[d] != gap.get(d)} == {months[5], months[17]}
    assert gap[months[17]] == (17.0, None, None) and whole[months[17]] == (17.0, 12.0, 12 / 5) and whole[months[12]] == (12.0, 12.0, None)


def test_filled_months_add_up_to_the_year(spark, data_dir):
    got = jobs.estimate_suppressed(spark, f"{data_dir}/sf0.01").where("estimate_lb IS NOT NULL")
    off = got.groupBy("state_alpha", F.year("month_date")).agg((F.sum("estimate_lb") - F.first("open_lb")).alias("off"), F.first("open_lb").alias("open"))
    assert off.count() > 0 and off.where("abs(off) > 1e-9 * greatest(open, 1)").count() == 0


def test_growth_parts_add_up(spark, data_dir):
    got = jobs.growth_drivers(spark, f"{data_dir}/sf0.01")
    assert got.where("abs(herd_effect_lb + yield_effect_lb - production_change_lb) > 1e-3").count() == 0 < got.where("state_alpha = 'US'").count()
