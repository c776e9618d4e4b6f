"""Embedding whitening against sums of Python integers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ledgerline.llm import queries, whitening


def _covariance(rows: list[list[int]]) -> np.ndarray:
    n, width = len(rows), len(rows[0])
    means = [Fraction(sum(row[i] for row in rows), n) for i in range(width)]
    return np.array([[float(sum((row[i] - means[i]) * (row[j] - means[j]) for row in rows) / n) for j in range(width)] for i in range(width)])


def test_cross_products_are_exact():
    random = np.random.default_rng(5)
    for rows, width, reach in ((1, 3, 5), (64, 4, 40), (130, 5, 2**39), (200, 2, 1)):
        matrix = random.integers(-reach, reach, (rows, width))
        sums, products = whitening.cross_products(matrix)
        exact = matrix.astype(object)
        assert sums.tolist() == exact.sum(axis=0).tolist()
        assert products.tolist() == (exact.T @ exact).tolist()


def test_whitening_equals_exact_covariance(spark):
    random = np.random.default_rng(6)
    mixed = random.integers(-9, 9, (300, 5)) @ random.integers(-3, 4, (5, 5)) + 1_000_000
    vectors = [(place, row) for place, row in enumerate(mixed.tolist())]
    vectors += [(500 + place, mixed[0].tolist()) for place in range(90)]  # repeated vectors count once
    odd = [(900, None), (901, []), (902, [1, 2]), (None, mixed[1].tolist()), (3, mixed[3].tolist())]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, vector array<long>, whitened string").repartition(5)
    model = whitening.fit(table, most_components=4)

    different = [list(row) for row in {tuple(row) for row in mixed.tolist()}]
    covariance = _covariance(different)
    assert model.n == len(different)
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-9)
    assert model.identity_error < 1e-9

    rows = whitening.whiten(table, model).collect()
    assert sorted((row.vec_id is None, row.vec_id or 0) for row in rows) == sorted([(False, i) for i, _ in vectors] + [(False, 3), (True, 0)])
    sums = [sum(column) for column in zip(*different)]
    by_id = {row.vec_id: row for row in rows}
    for place, vector in vectors[:40]:
        assert int(by_id[place].deviation) == sum((model.n * x - s) ** 2 for x, s in zip(vector, sums))
    at = {tuple(vector): by_id[place].whitened for place, vector in vectors}
    whitened = np.array([at[tuple(row)] for row in different])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)


def test_tables_without_variance_give_no_components(spark):
    kind = "vec_id long, vector array<long>"
    assert whitening.fit(spark.createDataFrame([], kind)) is None
    assert whitening.fit(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], kind)) is None
    flat = whitening.fit(spark.createDataFrame([(1, [4, 4, 1]), (2, [5, 5, 1]), (3, [9, 9, 1])], kind))
    assert len(flat.variances) == 1


def test_query_returns_a_row_for_each_component(spark, tmp_path):
    half = [float(place % 7) / 64 for place in range(20)]
    rows = [(n, [x * (n % 9) + 0.001 * ((n * place) % 11) for place, x in enumerate(half)]) for n in range(60)]
    rows += [(100, [float("nan"), *half[1:]]), (101, None), (102, [None, *half[1:]])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    counts = found.groupby("vec_id").size()
    assert set(counts.index) == set(range(60)) and counts.nunique() == 1
    assert found.identity_error.max() < 1e-4
    assert found.n.nunique() == 1 and found.explained.sum() / 60 <= 1 + 1e-9
