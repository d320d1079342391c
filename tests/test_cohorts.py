"""The study's cohorts over a small store worked out by hand."""

import pytest

from cellmix.plans import baseline, comparison
from cellmix.sources.store import SCHEMAS

# Subject, project, condition, sex, drug and response, made up for the test.
SUBJECTS = [
    ("s1", "p1", "melanoma", "M", "miraclib", "yes"),
    ("s2", "p1", "melanoma", "F", "miraclib", "no"),
    ("s3", "p2", "melanoma", "M", "miraclib", "unknown"),
    ("s4", "p2", "Melanoma", "M", "miraclib", "yes"),
    ("s5", "p2", "melanoma", "M", "tolvanib", "yes"),
    ("s6", "p2", "carcinoma", "M", "miraclib", "yes"),
    ("s7", "p3", "melanoma", "M", "miraclib", "partial"),
]
# Subject, sample, type, day and B-cell count.
SAMPLES = [
    ("s1", "a", "PBMC", 0, 10), ("s1", "a", "PBMC", 0, 10), ("s1", "b", "PBMC", 7, 20), ("s1", "c", "WB", 0, 40),
    ("s2", "d", "PBMC", 0, 30), ("s3", "e", "PBMC", 0, 50), ("s4", "f", "PBMC", 0, 60), ("s5", "g", "PBMC", 0, 71),
    ("s6", "h", "PBMC", 0, 80), ("s7", "i", "PBMC", 0, 90), ("s2", "j", "pbmc", 0, 95), ("s1", "k", "PBMC", -7, 5),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    tables = {
        "projects": [(s[0], s[1]) for s in SUBJECTS],
        "patients": [(k, s[0], s[2], 40, s[3], s[4], s[5]) for k, s in enumerate(SUBJECTS)],
        "treatments": [(k, *t, 100 - t[4], 0, 0, 0) for k, t in enumerate(SAMPLES)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_comparison_cohort(spark, store):
    rows = comparison.cohort_frequencies(spark, store).where("population = 'b_cell'").collect()
    assert sorted((r["sample"], r.response, r.percentage) for r in rows) == [
        ("a", "Responder", 10), ("a", "Responder", 10), ("b", "Responder", 20), ("d", "Non-responder", 30), ("k", "Responder", 5)]


def test_baseline_cohort(spark, store):
    assert sorted(r["sample"] for r in baseline.baseline_cohort_table(spark, store).collect()) == ["a", "a", "d", "e", "i"]
    assert baseline.baseline_total(spark, store).first()[0] == 5
    assert [tuple(r) for r in baseline.baseline_by_project(spark, store).collect()] == [("p1", 3), ("p2", 1), ("p3", 1)]
    assert [tuple(r) for r in baseline.baseline_by_response(spark, store).collect()] == [("no", 1), ("partial", 1), ("unknown", 1), ("yes", 1)]
    assert [tuple(r) for r in baseline.baseline_by_sex(spark, store).collect()] == [("F", 1), ("M", 3)]
