"""Model jobs checked by brute force on collected small results."""

import numpy as np
import pytest

from cellmix.plans import models
from cellmix.presets import POPULATIONS

from row_checks import duck_rows

PCT_SQL = ", ".join(f"CAST(100.0 AS DOUBLE) * {p} / ({' + '.join(POPULATIONS)}) AS {p}" for p in POPULATIONS)


def auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_form_a_stable_partition(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["treatment_id"]: r["cluster"] for r in models.composition_clusters(spark, folder).collect()}
    pts = {r[0]: np.array(r[1:]) for r in duck_rows(folder, f"""
        SELECT t.treatment_id, {PCT_SQL} FROM treatments t JOIN patients p ON t.subject_id = p.subject_id
        JOIN projects pr ON t.subject_id = pr.subject_id
        WHERE p.condition = 'melanoma' AND p.treatment = 'miraclib' AND t.sample_type = 'PBMC'
          AND t.time_from_treatment_start = 0 AND {' + '.join(POPULATIONS)} > 0""")}
    assert set(got) == set(pts)
    assert set(got.values()) == {0, 1, 2, 3}
    centers = np.array([np.mean([pts[i] for i in pts if got[i] == c], axis=0) for c in range(4)])
    assert list(np.argsort(centers[:, 2], kind="stable")) == [0, 1, 2, 3]
    for i, x in pts.items():
        d = ((centers - x) ** 2).sum(axis=1)
        assert d[got[i]] <= d.min() + 1e-9


def test_principal_axes_match_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    x = np.array(duck_rows(folder, f"SELECT {PCT_SQL} FROM treatments WHERE {' + '.join(POPULATIONS)} > 0"))
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = models.composition_principal_axes(spark, folder).collect()
    assert [r["component"] for r in got] == [1, 2, 3, 4, 5]
    for r, idx in zip(got, order):
        assert np.isclose(r["variance"], vals[idx], rtol=1e-6, atol=1e-8)
        v = np.array([r[p] for p in POPULATIONS])
        assert np.isclose(np.linalg.norm(v), 1.0)
        assert v[np.argmax(np.abs(v))] > 0
        if idx != order[-1]:
            assert np.isclose(abs(v @ vecs[:, idx]), 1.0, atol=1e-6)
    assert abs(got[-1]["variance"]) < 1e-6
    assert np.isclose(sum(r["explained"] for r in got), 1.0)


def test_classifier_held_out_auc(spark, data_root):
    rows = models.response_classifier(spark, f"{data_root}/sf0.01").collect()
    held = [r for r in rows if r["held_out"]]
    assert all(r["response"] in ("yes", "no") for r in held)
    labelled = [r for r in rows if r["response"] in ("yes", "no")]
    assert 0.1 < len(held) / len(labelled) < 0.3
    assert all(0.0 <= r["p_yes"] <= 1.0 for r in rows)
    assert any(r["response"] not in ("yes", "no") for r in rows)
    assert auc([r["response"] == "yes" for r in held], [r["p_yes"] for r in held]) >= 0.65


def test_evaluation_folds_partition_subjects(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = models.response_model_evaluation(spark, folder).collect()
    labelled = models.subject_features(spark, folder).where("label IS NOT NULL").count()
    assert [r["fold"] for r in got] == [1, 2, 3, 4, 5]
    assert sum(r["n_test"] for r in got) == labelled
    assert all(r["n_train"] + r["n_test"] == labelled for r in got)
    assert np.mean([r["auc"] for r in got]) >= 0.65


def test_anomaly_scores_match_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["treatment_id"]: r["anomaly_score"] for r in models.composition_anomaly_model(spark, folder).collect()}
    rows = duck_rows(folder, f"SELECT treatment_id, sample_type, {', '.join(POPULATIONS)} FROM treatments")
    lr = {r[0]: np.log(np.array(r[2:6], dtype=float) + 0.5) - np.log(r[6] + 0.5) for r in rows}
    fit = np.array([lr[r[0]] for r in rows if r[1] == "PBMC" and sum(r[2:]) > 0])
    mu, prec = fit.mean(axis=0), np.linalg.pinv(np.cov(fit, rowvar=False))
    for r in rows:
        if sum(r[2:]) == 0:
            assert got[r[0]] is None
        else:
            d = lr[r[0]] - mu
            assert np.isclose(got[r[0]], d @ prec @ d, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_neighbours_match_brute_force(spark, data_root, scale):
    from row_checks import assert_same_rows

    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in models.nearest_composition_neighbours(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, models.NEAREST_COMPOSITION_NEIGHBOURS_SQL))


def test_neighbours_small_cases(spark):
    from cellmix.operators.neighbours import nearest_neighbours

    # Three points: fewer than k others; a repeated point sits at distance 0.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 30.0, 40.0)], "id long, a double, b double")
    got = sorted(tuple(r) for r in nearest_neighbours(df, "id", ["a", "b"], k=5).collect())
    assert got == [(1, 1, 2, 0.0), (1, 2, 3, 50.0), (2, 1, 1, 0.0), (2, 2, 3, 50.0), (3, 1, 1, 50.0), (3, 2, 2, 50.0)]


def test_neighbours_with_many_identical_points(spark):
    from cellmix.operators.neighbours import nearest_neighbours

    # 300 copies of one position, a few distinct points around it.
    rows = [(i, 10.0, 10.0) for i in range(300)] + [(1000 + j, 10.0 + j, 12.0) for j in range(4)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    got = {(r["id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in nearest_neighbours(df, "id", ["a", "b"], k=3).collect()}
    assert len(got) == 3 * len(rows)
    assert [got[(0, r)] for r in (1, 2, 3)] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert [got[(5, r)] for r in (1, 2, 3)] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert [got[(1003, r)][0] for r in (1, 2, 3)] == [1002, 1001, 1000]


def test_neighbours_across_many_regions(spark, monkeypatch):
    from cellmix.operators import neighbours

    monkeypatch.setattr(neighbours, "REGION", 60)
    rng = np.random.default_rng(3)
    # Whole numbers give many ties; a few far points have neighbours in other regions only.
    places = np.concatenate([rng.integers(0, 12, (900, 3)), rng.integers(-400, 400, (20, 3))]).astype(float)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)] + [(-1, None, 0.0, 0.0), (-2, float("nan"), 0.0, 0.0)], "id long, a double, b double, c double")
    got = sorted(tuple(r) for r in neighbours.nearest_neighbours(df, "id", ["a", "b", "c"], k=4).collect())
    apart = np.sqrt(((places[:, None] - places[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    want = [(i, r + 1, int(j), apart[i, j]) for i in range(len(places)) for r, j in enumerate(np.argsort(apart[i], kind="stable")[:4])]
    assert got == want


def test_neighbours_of_no_points(spark):
    from cellmix.operators.neighbours import nearest_neighbours

    assert nearest_neighbours(spark.createDataFrame([], "id long, a double"), "id", ["a"]).count() == 0
