"""Clusters of invented rows: planted groups, odd rows and the order of rows."""

import random

from panelcraft.operators.clusters import cluster_rows

SCHEMA = "area string, size double, yield double, flat double"


def groups(spark, rows):
    got = cluster_rows(spark.createDataFrame(rows, SCHEMA), "area", ["size", "yield", "flat"], k=4).collect()
    assert len(got) == len(rows)
    return {r["area"]: r["cluster"] for r in got}


def test_planted_groups_are_found_in_any_order(spark):
    r = random.Random(3)
    centres = [(9.0, 100.0), (6.0, 900.0), (3.0, 100.0), (1.0, 900.0)]
    rows = [(f"a{g}-{i}", r.gauss(x, 0.2), r.gauss(y, 20), 7.0) for g, (x, y) in enumerate(centres) for i in range(10 + 40 * g)]
    rows.append(("unknown", None, 100.0, 7.0))
    expected = {area: None if area == "unknown" else int(area[1]) + 1 for area, *_ in rows}
    assert groups(spark, rows) == expected
    r.shuffle(rows)
    assert groups(spark, rows) == expected


def test_few_and_no_rows(spark):
    assert groups(spark, [("a", 1.0, 1.0, 1.0), ("b", 2.0, 1.0, 1.0), ("c", 2.0, 1.0, 1.0)]) == {"a": 2, "b": 1, "c": 1}
    assert groups(spark, []) == {}
