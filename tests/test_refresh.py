"""Marts brought up to date by a pull against marts built from scratch."""

import os

from panelcraft.operators.revisions import compare_rows, latest_rows
from panelcraft.plans import refresh
from panelcraft.plans.reference_sql import composed
from panelcraft.plans.refresh import MARTS, MartStore, build_marts
from tests.compare import duckdb_with_tables, normalized
from tests.frames import raw

SERIES = {"raw_milk_production": "milk_production_monthly", "raw_milk_per_cow": "milk_per_cow_monthly",
          "raw_cow_inventory": "milk_cow_inventory_monthly", "raw_licensed_herds": "licensed_herds_annual"}
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _tables(spark, states, last=2022, changed=None):
    """Raw tables of whole years from 2020; ``changed`` replaces the production of one (state, year, month)."""
    plain = [(y, p, s, str(10 * ord(s[0]) + 10 * m + y % 7))
             for s in states for y in range(2020, last + 1) for m, p in enumerate(MONTHS)]
    production = [(y, p, s, "1" if (s, y, p) == changed else v) for y, p, s, v in plain]
    herds = [(y, "YEAR", s, str(50 - y % 10)) for s in states for y in range(2020, last + 1)]
    return {"raw_milk_production": raw(spark, production), "raw_milk_per_cow": raw(spark, plain),
            "raw_cow_inventory": raw(spark, plain), "raw_licensed_herds": raw(spark, herds)}


def _files(path):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(path) for f in names
            if f.startswith("part-")}


def _holds(store, tables):
    for name, mart in build_marts(tables).items():
        assert normalized(map(tuple, store.mart(name).collect())) == normalized(map(tuple, mart.collect())), name


def test_one_revised_month_rewrites_its_partitions_only(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "store"), parts=4)
    states = ("US", "CA", "WI", "NY", "ID")
    store.create(_tables(spark, states))
    before = _files(tmp_path / "store/marts")
    revised = _tables(spark, states, changed=("CA", 2021, "MAR"))
    changes = {(r.relation, r.state_alpha, r.year): r.change for r in store.refresh(revised).collect() if r.change != "unchanged"}
    # The ranking shows the year's production too; no other state's row does.
    assert changes == {("build_trends_mart", "CA", 2021): "changed", ("build_trends_mart", "CA", 2022): "changed",
                       ("build_ranking_mart", "CA", 2021): "changed"}
    _holds(store, revised)
    touched = {os.path.dirname(f).split("marts/")[1].rsplit("/", 1)[0] for f, at in _files(tmp_path / "store/marts").items() if before.get(f) != at}
    assert touched == {"build_trends_mart/year=2021", "build_trends_mart/year=2022", "build_ranking_mart/year=2021"}
    now = _files(tmp_path / "store/marts")
    again = store.refresh(revised)
    assert {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}
    assert _files(tmp_path / "store/marts") == now


def test_one_monthly_panel_serves_all_marts(spark, monkeypatch):
    panel, built = refresh._panel, []
    monkeypatch.setattr(refresh, "_panel", lambda staged: built.append(staged) or panel(staged))
    assert set(build_marts(_tables(spark, ("US", "CA")))) == set(MARTS)
    assert len(built) == 1


def test_states_and_years_come_and_go_and_a_stopped_refresh_is_finished(spark, tmp_path, monkeypatch):
    store = MartStore(spark, str(tmp_path / "store"), parts=2)
    store.create(_tables(spark, ("US", "CA", "WI")))
    fewer = _tables(spark, ("US", "WI", "NY"), last=2021)
    swap = MartStore._swap
    monkeypatch.setattr(MartStore, "_swap", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    try:
        store.refresh(fewer)
    except RuntimeError:
        pass
    monkeypatch.setattr(MartStore, "_swap", swap)
    assert {r.change for r in store.refresh(fewer).collect()} == {"unchanged"}
    _holds(store, fewer)
    back = {(r.relation, r.state_alpha, r.year, r.n_rows): r.change for r in store.refresh(_tables(spark, ("US", "CA", "WI"))).collect()}
    assert back["build_trends_mart", "NY", 2020, 0] == "removed" and back["build_consolidation_mart", "CA", 2022, 1] == "added"
    assert back["build_trends_mart", "WI", 2020, 12] == "unchanged"


def test_rows_are_compared_with_repeats_and_tolerance(spark):
    schema = "k string, x double, t string"
    before = spark.createDataFrame([("a", 1.0, "p"), ("a", 1.0, "p"), ("b", None, None), ("c", 5e12, "p"), ("d", 1.0, "p"), ("e", float("nan"), "p")], schema)
    after = spark.createDataFrame([("a", 1.0, "p"), ("b", None, None), ("c", 5e12 + 1, "p"), ("f", 1.0, "p"), ("e", float("nan"), "p")], schema)
    got = {r.k: (r.n_rows, r.change) for r in compare_rows(before, after, ["k"]).collect()}
    assert got == {"a": (1, "changed"), "b": (1, "unchanged"), "c": (1, "unchanged"), "d": (0, "removed"),
                   "e": (1, "unchanged"), "f": (1, "added")}


def test_latest_rows_keep_one_of_exact_repeats(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 2, "z"), ("b", 1, None)], "k string, at int, v string")
    assert sorted(map(tuple, latest_rows(rows, ["k"], "at").collect()), key=str) == [("a", "y"), ("a", "z"), ("b", None)]


def _published(root, as_of):
    """A DuckDB connection whose raw tables hold the figures published by ``as_of``."""
    landed = duckdb_with_tables(root)
    for table in ("landed_state_pull", "landed_national_pull"):
        landed.execute(f"CREATE TABLE t AS SELECT * FROM {table} WHERE load_time <= '{as_of}'")
        landed.execute(f"DROP VIEW {table}; ALTER TABLE t RENAME TO {table}")
    figures = composed("ingest_landed_pulls").replace("SELECT r.series_name,", "SELECT l.load_time, r.series_name,")
    landed.execute(f"""CREATE TABLE figures AS SELECT DISTINCT * FROM ({figures})
        QUALIFY load_time = max(load_time) OVER (PARTITION BY series_name, state_alpha, year, reference_period_desc)""")
    for table, series in SERIES.items():
        landed.execute(f"DROP VIEW {table}; CREATE TABLE {table} AS SELECT * EXCLUDE (load_time, series_name) FROM figures WHERE series_name = '{series}'")
    return landed
