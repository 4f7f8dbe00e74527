"""Stored profiles against exact figures over the rows of all pulls so far."""

import datetime as dt
import random

from pyspark.sql import functions as F

from panelcraft.operators.sketches import ProfileStore

SCHEMA = "series_name string, loaded timestamp_ntz, code string, measure double"


def pull(r, month, n, series=("milk", "herds")):
    return [(r.choice(series), dt.datetime(2024, month, r.randrange(1, 29)), f"A{r.randrange(month * 2000)}",
             None if r.random() < 0.1 else float(r.randrange(1, 50) ** 3)) for _ in range(n)]


def check(totals, rows):
    """Counts are exact; distinct codes are within 5 %, quantile ranks within 1 %."""
    expected = {(s, t.date().replace(day=1)) for s, t, _, _ in rows}
    assert {(r["series_name"], r["load_month"]) for r in totals} == expected and len(totals) == len(expected)
    for r in totals:
        seen = [x for x in rows if x[0] == r["series_name"] and x[1].date().replace(day=1) <= r["load_month"]]
        codes, values = {x[2] for x in seen}, [x[3] for x in seen if x[3] is not None]
        assert r["n_rows"] == len(seen) and abs(r["n_states"] - len(codes)) <= 0.05 * len(codes)
        if not values:
            assert r["median_value"] is None and r["p95_value"] is None
            continue
        for value, below, above in ((r["median_value"], 0.51, 0.51), (r["p95_value"], 0.96, 0.06)):
            assert sum(v < value for v in values) <= below * len(values)
            assert sum(v > value for v in values) <= above * len(values)


def test_totals_from_stored_profiles(spark, tmp_path):
    r = random.Random(5)
    pulls = {month: pull(r, month, 4_000) for month in (1, 2, 4, 7)}
    pulls[2] += [("goats", dt.datetime(2024, 2, 3), "A1", None)] * 2
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    columns = F.col("code"), F.col("measure")

    def frame(rows):
        return spark.createDataFrame(rows, SCHEMA)

    store.create(frame([x for rows in pulls.values() for x in rows]), F.col("loaded"), *columns)
    check(store.totals().collect(), [x for rows in pulls.values() for x in rows])

    # A late pull is added, one is replaced by another of one series only, and one is withdrawn.
    pulls[5], pulls[2], pulls[4] = pull(r, 5, 3_000), pull(r, 2, 500, ("milk",)), []
    for month in (5, 2, 4):
        store.put(dt.date(2024, month, 9), frame(pulls[month]), *columns)
    check(store.totals().collect(), [x for rows in pulls.values() for x in rows])
