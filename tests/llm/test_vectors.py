"""Whitening and hard-negative mining against plain numpy over made-up vectors, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, key string, n double, x int"
ODD = [
    (901, None, 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 2), (904, [float("inf")] * 12, 2),
    (905, [1.0], 1), (906, [], 1), (907, [0.5] * 12, None), (None, [0.5] * 12, 1),
]


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) * np.linspace(3, 0.5, 12)
    vectors[::5] = vectors[0]  # a fifth are copies
    return vectors.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, made_up):
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(made_up)] + ODD
    return spark.createDataFrame([(*r, "k", 1.5, 7) for r in rows], SCHEMA).repartition(5)


def test_hard_negatives_match_all_pairs(table, made_up):
    x = np.floor(256 * made_up.astype(float)).astype(np.int64)
    x = np.vstack([x, np.full(12, 128)])  # the row without a label takes no part, nor does that without a key
    expected = set()
    for a in range(0, 400, 20):
        score = (x[:400] @ x[a]).tolist()
        order = sorted(range(400), key=lambda i: (-score[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            fitting = [i for i in order if i % 3 != a % 3 and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fitting[:10], 1)}
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_intervals_hold_and_narrow_the_search(made_up):
    x = np.random.default_rng(1).normal(size=(2000, 100))
    words, aligned, rest = hard_negatives.coded(x)
    near, error = hard_negatives._intervals(x[0], np.moveaxis(words, 2, 0), aligned, rest)
    exact = x @ x[0]
    assert (np.abs(near - exact) <= error).all()
    assert (near + error >= np.sort(exact)[-10]).mean() < 0.2


def test_whitening_matches_a_full_decomposition(table, made_up):
    x = np.floor(64 * np.vstack([made_up, np.full((2, 12), 0.5)]).astype(float)) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ directions / np.sqrt(values)
    rows = whitening.whiten(table).orderBy("vec_id", "component").where("vec_id IS NOT NULL").toPandas()
    found = rows["whitened"].to_numpy().reshape(-1, 12)
    assert len(found) == 401
    sign = np.sign((found * expected[:401]).sum(axis=0))
    assert np.abs(found * sign - expected[:401]).max() < 1e-9
    assert np.allclose(rows["explained"][:12], values / values.sum()) and rows["identity_error"].max() < 1e-9
    n, sums = len(fit), fit.sum(axis=0)
    assert rows["deviation"][::12].tolist() == [int(((n * v - sums) ** 2).sum()) for v in x[:401]]


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 1, 0, 0]), np.ones((5, 5)), np.zeros((4, 4)), np.array([[2.0]])])
def test_equal_and_missing_eigenvalues(matrix):
    values, directions = whitening.principal_components(matrix)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, expected[expected > 1e-12])
    assert np.allclose(directions.T @ directions, np.eye(len(values))) and np.allclose(matrix @ directions, directions * values)


def test_too_few_vectors(table):
    for rows in (table.limit(0), table.where("vec_id = 1"), table.where("vec_id > 900")):
        assert whitening.whiten(rows).count() == 0
        assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).count() == 0
