"""Archived CSV files whose texts the tests make up."""

import csv
import io

from panelcraft.plans.build import ingest_aliases
from panelcraft.sources.archive import load_archived_pulls
from panelcraft.sources.tables import RAW_COLUMNS


def _load(spark, *contents):
    files = spark.createDataFrame(list(enumerate(contents)), "file_id bigint, content string")
    return [tuple(r) for r in load_archived_pulls(files, ingest_aliases()).orderBy("file_id", "year").collect()]


def test_round_trip_of_odd_texts(spark):
    rows = [(2020, "MONTHLY", "JAN", 'THE "BIG" STATE, X', " CA ", "06", "two\r\nlines", "é", "1,000"),
            (2021, "MONTHLY", "FEB", None, None, "000", "x", "LB", "(D)")]
    for quoting, end in ((csv.QUOTE_MINIMAL, "\n"), (csv.QUOTE_ALL, "\r\n")):
        text = io.StringIO(newline="")
        csv.writer(text, quoting=quoting, lineterminator=end).writerows([RAW_COLUMNS, *rows])
        assert _load(spark, text.getvalue()) == [(0, *r) for r in rows]


def test_headers_differ_from_file_to_file(spark):
    got = _load(spark, "VALUE,other,state_fips,year,state_fips_code\n5,x,06,2020,\n\n7,x\n", "Value,year\n8,2021", None, "", "year,value\n")
    empty = dict.fromkeys(RAW_COLUMNS)
    want = [(0, empty | {"value": "7"}), (0, empty | {"year": 2020, "value": "5"}), (1, empty | {"year": 2021, "value": "8"})]
    assert got == [(i, *row.values()) for i, row in want]


def test_lone_carriage_returns_empty_first_lines_and_byte_order_marks(spark):
    got = _load(spark, "\ufeffyear,value\r\n2020,a\rb\r\n2021,\"c\r\nd\r\"\n", "\n\r\nyear,value\n2022,\ue000\r\r\n", "\ufeff\nvalue,year\nx,2023")
    assert [(i, row[0], row[-1]) for i, *row in got] == [
        (0, 2020, "a\rb"), (0, 2021, "c\r\nd\r"), (1, 2022, "\ue000\r"), (2, 2023, "x")]
