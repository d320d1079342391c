"""The adjusted difference against a dense least-squares solution, and its laws."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellmix.plans.adjusted import adjusted_difference, adjusted_response_effect
from cellmix.plans.comparison import PCT, comparison_rows
from cellmix.presets import POPULATIONS
from cellmix.sources.store import read_table


def cohort(spark, folder):
    people = read_table(spark, folder, "patients").select("subject_id", "age", "sex")
    return comparison_rows(spark, folder).join(people, "subject_id").join(read_table(spark, folder, "projects"), "subject_id")


def dense(rows: pd.DataFrame) -> dict:
    rows = rows.dropna(subset=PCT)
    constants = pd.get_dummies(rows[["project", "sex"]].astype("category")).to_numpy(float)
    x = np.column_stack([rows.response == "Responder", rows.age - rows.age.mean(), rows.time_from_treatment_start, constants]).astype(float)
    inverse, out = np.linalg.pinv(x.T @ x, rcond=1e-12), {}
    for p, column in zip(POPULATIONS, PCT):
        y = rows[column].to_numpy(float)
        fit = inverse @ x.T @ y
        scores = pd.DataFrame(x * (y - x @ fit)[:, None]).groupby(rows.subject_id.to_numpy()).sum().to_numpy()
        out[p] = (len(rows), rows.subject_id.nunique(), fit[0], np.sqrt((inverse @ scores.T @ scores @ inverse)[0, 0]))
    return out


def figures(rows):
    return {r.population: tuple(r)[1:] for r in rows.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_dense_solution(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = figures(adjusted_response_effect(spark, folder))
    want = dense(cohort(spark, folder).toPandas())
    assert list(got) == list(POPULATIONS)
    for p in POPULATIONS:
        assert got[p] == pytest.approx(want[p], rel=1e-7)
    assert sum(f[2] for f in got.values()) == pytest.approx(0, abs=1e-9)


def test_laws(spark, data_root):
    rows = cohort(spark, f"{data_root}/sf0.001")
    got = figures(adjusted_difference(rows))
    older = figures(adjusted_difference(rows.withColumn("age", F.col("age") + 1000)))
    swapped = figures(adjusted_difference(rows.withColumn("response", F.when(F.col("response") == "Responder", "Non-responder").otherwise("Responder"))))
    for p in POPULATIONS:
        assert older[p] == pytest.approx(got[p], rel=1e-7)
        assert swapped[p][2:] == pytest.approx((-got[p][2], got[p][3]), rel=1e-7)


def test_coefficient_that_the_data_do_not_determine(spark, data_root):
    rows = cohort(spark, f"{data_root}/sf0.001")
    for some in (rows.where("false"), rows.where("response = 'Responder'"), rows.withColumn("project", F.col("response"))):
        assert all(f[2:] == (None, None) for f in figures(adjusted_difference(some)).values())
