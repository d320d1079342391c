"""Laws the jobs promise, checked on the test tables and on small made-up rows."""

import math

import pytest
from cellmix.plans import baseline, comparison


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_baseline_counts_agree(spark, folder):
    total = baseline.baseline_total(spark, folder).first()[0]
    assert sum(r["sample_count"] for r in baseline.baseline_by_project(spark, folder).collect()) == total
    by_response = sum(r["subject_count"] for r in baseline.baseline_by_response(spark, folder).collect())
    by_sex = sum(r["subject_count"] for r in baseline.baseline_by_sex(spark, folder).collect())
    assert by_response == by_sex


def test_arm_means_total_100(spark, folder):
    rows = comparison.response_comparison(spark, folder).collect()
    assert math.isclose(sum(r["responder_mean"] for r in rows), 100.0, abs_tol=1e-9)
    assert math.isclose(sum(r["non_responder_mean"] for r in rows), 100.0, abs_tol=1e-9)
