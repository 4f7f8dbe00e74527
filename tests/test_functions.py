from pyspark.sql import functions as F

from panelcraft.functions import count_label, month_label, month_number, parsed_number, signed_percent_label, weight_label
from tests.frames import month


def _values(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parsed_number_keeps_figures_and_nulls_codes(spark):
    values = ["1,234", "-5", " 12,000 ", "+7", "1.5e3", "(D)", "(Z)", "(NA)", "", "12d", "NaN", "inf",
              "0x1p3", "1_000", None, "1,2,3"]
    got = _values(spark, parsed_number, values)
    assert got == [1234.0, -5.0, 12000.0, 7.0, 1500.0, None, None, None, None, None, None, None,
                   None, None, None, 123.0]


def test_month_number_is_exact(spark):
    got = _values(spark, month_number, ["JAN", "FEB", "DEC", "feb", " FEB", "FEB ", "JAN THRU MAR", "YEAR", None])
    assert got == [1, 2, 12, None, None, None, None, None, None]


def test_weight_labels(spark):
    values = [1.5e12, -2.25e9, 62_600_000.0, 999_999.4, 1234.5, -1234.5, 0.0, None]
    got = _values(spark, weight_label, values, "x double")
    assert got == ["1.5T lb", "-2.2B lb", "62.6M lb", "999,999 lb", "1,235 lb", "-1,234 lb", "0 lb", "—"]


def test_percent_and_count_labels(spark):
    assert _values(spark, signed_percent_label, [0.0523, -0.013, 0.0, None], "x double") == \
        ["+5.2%", "-1.3%", "0.0%", "—"]
    assert _values(spark, count_label, [1234567.2, None], "x double") == ["1,234,567", "—"]


def test_month_label(spark):
    assert _values(spark, month_label, [month(2024, 3), None], "x date") == ["Mar 2024", "—"]
