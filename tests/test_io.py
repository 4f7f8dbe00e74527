import tempfile

import pytest
from pyspark.sql import functions as F

from panelcraft.plans import dairy, jobs
from panelcraft.sources.csv import CSV_OPTIONS, read_raw_csv, write_raw_csv
from panelcraft.sources.json import export_json
from panelcraft.sources.layers import PublicationBlocked, publish_layers
from panelcraft.sources.tables import RAW_COLUMNS, RAW_SCHEMA
from tests.frames import month, panel


def _odd_raw(spark):
    rows = [(2021, "MONTHLY", "JAN", "STATE, WITH COMMA", "AA", "06", "L", "LB", "1,200"),
            (2020, "MONTHLY", "FEB", " PADDED ", "BB", None, "L", "LB", " 12,000 "),
            (2020, "MONTHLY", "APR", "Q\"UOTE", "BB", "007", "L", "LB", "(D)"),
            (2020, "MONTHLY", "APR", "Q\"UOTE", "BB", "007", "L", "LB", "(D)")]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_round_trip_keeps_zeros_commas_spaces_and_nulls(spark):
    df = _odd_raw(spark)
    path = tempfile.mkdtemp(prefix="csv-") + "/raw"
    back = write_raw_csv(df, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert [(r.year, r.state_alpha, r.reference_period_desc) for r in back.collect()] == [
        (2020, "BB", "APR"), (2020, "BB", "APR"), (2020, "BB", "FEB"), (2021, "AA", "JAN")]
    assert dict(back.dtypes)["year"] == "int"


def test_csv_reader_takes_columns_by_header_name(spark):
    df = _odd_raw(spark)
    path = tempfile.mkdtemp(prefix="csv-") + "/shuffled"
    cols = list(reversed(df.columns))
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    back = read_raw_csv(spark, path)
    assert back.columns == list(RAW_SCHEMA.fieldNames())
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_json_export_writes_explicit_nulls_and_iso_dates(spark):
    mart = dairy.trends_mart(panel(spark, [("AA", month(2020, 1), None, 1.0, None)]))
    path = tempfile.mkdtemp(prefix="json-") + "/trends"
    back = export_json(mart, path)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in mart.collect()]
    text = spark.read.text(path).collect()[0].value
    assert '"milk_production_lb":null' in text and '"month_date":"2020-01-01"' in text


def test_publication_lists_layers_and_can_be_blocked(spark):
    df = spark.createDataFrame([(1,)], "x int")
    root = tempfile.mkdtemp(prefix="layers-")
    published, listing = publish_layers(spark, {"raw": {"t_raw": df}, "staging": {"t_view": df}}, root)
    assert sorted(tuple(r) for r in listing.collect()) == [("raw", "t_raw", False, 1), ("staging", "t_view", True, 1)]
    assert spark.table("t_view").count() == 1
    failing = spark.createDataFrame([("fail",)], "status string")
    with pytest.raises(PublicationBlocked):
        publish_layers(spark, {"raw": {"t2": df}}, root, checks=failing, stop_on_failure=True)
    assert published["t_raw"].where(F.col("x") == 1).count() == 1


def test_standard_csv_reads_back(spark, tmp_path):
    """Made-up names with quotes, commas and line breaks, written by Python's csv module and by ours."""
    import csv

    names = ['THE "BIG" STATE, X', "two\nlines", "plain", ' "', "a,b"]
    rows = [(2020, "MONTHLY", "JAN", n, f"S{i}", "01", "LABEL", "LB", "1,234") for i, n in enumerate(names)]
    with open(tmp_path / "in.csv", "w", newline="") as out:
        csv.writer(out).writerows([RAW_COLUMNS, *rows])
    read = read_raw_csv(spark, str(tmp_path / "in.csv"))
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    again = write_raw_csv(read, str(tmp_path / "out"))
    assert sorted(map(tuple, again.collect())) == sorted(rows)


def test_landed_pull_keeps_renamed_columns(spark, tmp_path, data_dir):
    pull = spark.read.parquet(f"{data_dir}/sf0.001/landed_state_pull.parquet")
    pull.withColumnRenamed("state_fips_code", "state_fips").write.parquet(str(tmp_path / "landed_state_pull.parquet"))
    codes = lambda root: jobs.conform_columns(spark, root).groupBy("state_fips").count()
    assert codes(str(tmp_path)).exceptAll(codes(f"{data_dir}/sf0.001")).count() == 0


def test_earlier_results_stay_readable(spark, data_dir):
    first = jobs.yoy_monthly(spark, f"{data_dir}/sf0.001")
    second = jobs.yoy_monthly(spark, f"{data_dir}/odd")
    third = jobs.yoy_monthly(spark, f"{data_dir}/sf0.001")
    assert first.count() == third.count() > 0 and second.count() > 0
