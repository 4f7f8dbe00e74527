"""Seasonal forecasts: accuracy on the survey, and independence from later months."""

import datetime

from pyspark.sql import functions as F

from panelcraft.operators.forecast import seasonal_forecast
from panelcraft.plans import jobs
from tests.frames import month


def test_accuracy_on_the_survey(spark, data_dir):
    got = jobs.forecast_production(spark, f"{data_dir}/sf0.01")
    error = got.where("actual_lb > 0").agg(F.median(F.abs(F.col("forecast_lb") - F.col("actual_lb")) / F.col("actual_lb"))).first()[0]
    assert error <= 0.025
    assert got.where("forecast_lb IS NULL OR forecast_lb < 0").count() == 0


def test_rests_on_earlier_months_only(spark):
    def run(later):
        rows = [(s, month(2017 + m // 12, m % 12 + 1), 100.0 + 10 * (m % 12)) for s, n in (("A", 36), (None, 24), ("C", 23)) for m in range(36 - n, 36)]
        df = spark.createDataFrame(rows * 2 + later, "s string, d date, v double")
        return {(r.s, r.d): (r.forecast, r.actual) for r in seasonal_forecast(df, "s", "d", "v", datetime.date(2020, 1, 1)).collect()}

    plain, changed = run([]), run([("A", month(2020, 1), 9.0), ("C", month(2020, 2), 5.0)])
    assert {s for s, _ in plain} == {"A", None} and len(plain) == 24
    assert {k: round(v[0], 6) for k, v in plain.items()} == {k: round(v[0], 6) for k, v in changed.items()}
    assert changed["A", month(2020, 1)][1] == 9.0 and plain["A", month(2020, 1)][1] is None
    assert all(abs(v[0] / (100 + 10 * (d.month - 1)) - 1) < 1e-9 for (_, d), v in plain.items())


def test_entities_with_one_value_get_no_forecast(spark):
    rows = [("A", month(2018 + m // 12, m % 12 + 1), 100.0) for m in range(24)] + [("B", month(2019, 5), 7.0)]
    got = seasonal_forecast(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v", datetime.date(2020, 1, 1))
    assert [r.s for r in got.collect()] == ["A"] * 12
