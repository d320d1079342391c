"""Samples of a subject measured very often are never sorted together to find what is known of the subject."""

import pytest

from cellmix.operators import cohort
from cellmix.plans import baseline, loading, models, summaries
from cellmix.sources.store import read_table


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are once the subjects are too many to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def sorted_samples(df, table="treatments"):
    """Whether a sorting join of the query's plan reads the samples, or another table."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for k, line in enumerate(lines):
        if "SortMergeJoin" in line:
            end = next((n for n in range(k + 1, len(lines)) if depth[n] <= depth[k]), len(lines))
            if any(f"{table}.parquet" in below for below in lines[k:end]):
                return True
    return False


@pytest.mark.parametrize("query", [
    baseline.baseline_total, models.baseline_points, baseline.dashboard_metrics, baseline.baseline_by_response, baseline.baseline_by_response_labeled, baseline.baseline_by_sex,
])
def test_samples_are_not_sorted(spark, data_root, no_broadcast, query):
    assert not sorted_samples(query(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("query", [
    models.baseline_points, baseline.dashboard_metrics, baseline.baseline_by_response, baseline.baseline_by_response_labeled, baseline.baseline_by_sex,
])
def test_tasks_follow_the_number_of_samples(spark, data_root, no_broadcast, monkeypatch, query):
    store = f"{data_root}/sf0.001"
    expected = sorted(query(spark, store).collect(), key=str)
    monkeypatch.setattr(cohort, "TASK_ROWS", read_table(spark, store, "treatments").count() // 20)
    found = query(spark, store)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect(), key=str) == expected


def test_subjects_are_not_repeated_per_subtotal(spark, data_root):
    plan = summaries.cohort_size_cube(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    spread = [line for line in plan.splitlines() if "Expand " in line]
    assert spread and not any("subject_id" in line for line in spread)


def test_samples_and_days_are_not_counted_together(spark, data_root):
    plan = summaries.subject_sample_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand " not in plan


def test_rows_are_not_repeated_per_attribute(spark, data_root):
    plan = loading.subject_conflicts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand " not in plan
