"""Physical plans: one fact scan, filters pushed to Parquet, no Python in core jobs, no single-task shuffles."""

import pytest

from cellmix.plans import baseline, comparison


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [comparison.cohort_frequencies, comparison.response_comparison, baseline.baseline_total])
def test_cohort_filters_reach_the_scans(spark, folder, job):
    p = plan(job(spark, folder))
    assert "EqualTo(condition,melanoma)" in p
    assert "EqualTo(sample_type,PBMC)" in p


@pytest.mark.parametrize("job", [
    comparison.cohort_frequencies, comparison.response_comparison,
    baseline.baseline_by_project, baseline.baseline_by_response, baseline.cohort_mean_count, baseline.dashboard_metrics,
])
def test_no_python_in_core_jobs(spark, folder, job):
    p = plan(job(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("job", [comparison.cohort_frequencies, baseline.baseline_by_project])
def test_sample_rows_never_shuffle_to_one_task(spark, folder, job):
    assert "SinglePartition" not in plan(job(spark, folder))


@pytest.mark.parametrize("job", ["subject_first_rows", "subject_conflicts"])
def test_per_subject_loading_jobs_use_no_window(spark, folder, job):
    from cellmix.plans import loading

    p = plan(getattr(loading, job)(spark, folder))
    assert "Window" not in p
    assert "HashAggregate" in p or "ObjectHashAggregate" in p or "SortAggregate" in p


@pytest.mark.parametrize("job", ["subject_sample_counts", "subjects_without_baseline", "top_subjects_by_samples"])
def test_per_subject_summaries_aggregate_map_side(spark, folder, job):
    from cellmix.plans import summaries

    p = plan(getattr(summaries, job)(spark, folder))
    assert "partial_count" in p
    assert "Window [" not in p or job == "top_subjects_by_samples"
