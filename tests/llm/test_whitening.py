"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest

from cellmix.llm.whitening import updated, whitened


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_rank_one_updates_give_the_spectrum_of_the_sum(size):
    pick = np.random.default_rng(size)
    plain = pick.normal(size=(2 * size, size))
    for rows in (plain, plain * 10.0 ** pick.integers(-4, 4, size), np.round(plain), np.repeat(plain[:1], 5, 0), np.eye(size), np.zeros((2, size))):
        values, vectors = np.zeros(size), np.eye(size)
        for row in rows:
            values, vectors = updated(values, vectors, row)
        whole = rows.T @ rows
        assert np.abs(vectors * values @ vectors.T - whole).max() <= 1e-11 * max(np.abs(whole).max(), 1e-9)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-11 and (np.diff(values) >= 0).all()


def vectors_of(spark, rows, partitions=5):
    return spark.createDataFrame([(k, row, "x") for k, row in rows], "vec_id bigint, embedding array<float>, n string").repartition(partitions)


def test_whitened_vectors_equal_dense_ones(spark):
    pick = np.random.default_rng(3)
    made = (pick.normal(size=(700, 12)) @ pick.normal(size=(12, 12)) * 0.1 + 3).astype(np.float32)
    made[:200] = made[0]
    rows = [*enumerate(made.tolist()), (700, None), (701, []), (702, [None] * 12), (703, [float("nan")] * 12), (704, [float("inf")] + [0.0] * 11), (705, [1.0, 2.0]), (706, [1e30] * 12), (None, made[1].tolist()), (5, made[5].tolist())]
    kept = np.vstack([made, made[1], made[5]])
    x = np.floor(1024 * kept.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    got = whitened(vectors_of(spark, rows)).collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for component in range(1, 9):
        own = sorted((r for r in got if r.component == component and r.vec_id not in (None, 5)), key=lambda r: r.vec_id)
        want = (x - sums / n)[[r.vec_id for r in own]] @ axes[:, -component] / np.sqrt(values[-component])
        found = np.array([r.whitened for r in own])
        assert np.abs(found - want * np.sign(found @ want)).max() < 1e-8
        assert [r.deviation for r in own] == [((n * x[r.vec_id] - sums) ** 2).sum() for r in own]
        assert abs(own[0].explained - values[-component] / values.sum()) < 1e-12


def test_few_or_equal_vectors(spark):
    assert whitened(vectors_of(spark, [])).collect() == []
    assert whitened(vectors_of(spark, [(1, None)])).collect() == []
    assert whitened(vectors_of(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect() == []
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in whitened(vectors_of(spark, [(1, [0.5, 2.0]), (2, [1.5, 2.0])])).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]
