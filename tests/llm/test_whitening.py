"""Whitened vectors against NumPy's eigenvectors and exact sums."""

from fractions import Fraction

import numpy as np

from panelcraft.llm.whitening import components_of, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<double>"


def test_components_of_graded_and_dependent_dimensions():
    pick = np.random.default_rng(3)
    x = pick.normal(size=(500, 9)) @ pick.normal(size=(9, 9)) * 10.0 ** np.arange(-4, 5)
    for data, rank in ((x, 9), (np.column_stack([x[:, 4:], x[:, 4], np.zeros(500)]), 5), (x[:1], 0), (x[:, 4:5], 1)):
        data = data - data.mean(0)
        covariance = data.T @ data / len(data)
        values, rows = components_of(covariance)
        assert len(values) == rank
        assert (np.diff(values) <= 0).all()
        assert np.abs(rows @ rows.T - np.eye(rank)).max(initial=0) < 1e-12
        # Singular values of the data itself are the precise way to the same eigenvalues.
        exact = np.linalg.svd(data / np.sqrt(len(data)), compute_uv=False)[:rank] ** 2
        np.testing.assert_allclose(values, exact, rtol=1e-6)


def test_whitened_rows(spark):
    pick = np.random.default_rng(4)
    x = np.floor(pick.normal(size=(300, 5)) * [1, 5, 20, 80, 300]) + 1_000_000
    good = [(i, row.tolist()) for i, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1.0, None, 3.0, 4.0, 5.0]), (903, [1.0, float("nan"), 3.0, 4.0, 5.0]),
           (904, [float("inf"), 2.0, 3.0, 4.0, 5.0]), (905, [1.0, 2.0]), (906, [1e300, 2.0, 3.0, 4.0, 5.0])]
    frame = spark.createDataFrame(good + odd + good[:2], SCHEMA).repartition(3).selectExpr("*", "1 AS N", "2 AS lang")
    got = whiten(frame, most=4)
    assert got.columns == ["vec_id", "lang", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = sorted(got.collect(), key=lambda r: r["vec_id"])
    x = np.array([v for _, v in sorted(good + good[:2])])
    n, sums = len(x), [int(s) for s in x.sum(0)]
    assert [r["vec_id"] for r in rows] == sorted([i for i, _ in good + good[:2]])
    assert [r["deviation"] for r in rows] == [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    white = np.array([r["whitened"] for r in rows])
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9 and rows[0]["identity_error"] < 1e-9
    centered = x - [float(Fraction(s, n)) for s in sums]
    values, vectors = np.linalg.eigh(centered.T @ centered / n)
    plain = centered @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs(white), np.abs(plain), atol=1e-8)
    np.testing.assert_allclose(rows[0]["explained"], values[::-1][:4] / values.sum(), rtol=1e-9)


def test_one_row_for_each_component_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [3.0, 0.0]), (2, [5.0, 0.0])], SCHEMA)
    rows = whitened_components(frame).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in rows] == [
        (1, 1, 2, 4, -1.0, 1.0), (2, 1, 2, 4, 1.0, 1.0)]
    assert whitened_components(frame.limit(1)).count() == 0
    assert whitened_components(frame.limit(0)).count() == 0
