"""Quality and summary jobs against reference SQL, and approximate jobs against exact answers."""

import math

import pytest

from cellmix.plans import quality, summaries

from row_checks import assert_same_rows, duck_rows

CASES = [
    (quality.not_null_violations, quality.NOT_NULL_VIOLATIONS_SQL),
    (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (quality.orphan_rows, quality.ORPHAN_ROWS_SQL),
    (quality.repeated_sample_rows, quality.REPEATED_SAMPLE_ROWS_SQL),
    (quality.project_quality_scorecard, quality.PROJECT_QUALITY_SCORECARD_SQL),
    (summaries.subject_sample_counts, summaries.SUBJECT_SAMPLE_COUNTS_SQL),
    (summaries.subjects_without_baseline, summaries.SUBJECTS_WITHOUT_BASELINE_SQL),
    (summaries.top_subjects_by_samples, summaries.TOP_SUBJECTS_BY_SAMPLES_SQL),
    (summaries.cohort_size_cube, summaries.COHORT_SIZE_CUBE_SQL),
    (summaries.response_rate_by_project, summaries.RESPONSE_RATE_BY_PROJECT_SQL),
    (summaries.age_band_composition, summaries.AGE_BAND_COMPOSITION_SQL),
    (summaries.population_correlation, summaries.POPULATION_CORRELATION_SQL),
    (summaries.box_stats_by_project, summaries.BOX_STATS_BY_PROJECT_SQL),
    (summaries.sample_type_composition, summaries.SAMPLE_TYPE_COMPOSITION_SQL),
    (quality.donor_control_chart, quality.DONOR_CONTROL_CHART_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, sql))


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = summaries.approx_population_quantiles(spark, folder).collect()
    values = {}
    for pop, pct in duck_rows(folder, f"SELECT population, percentage FROM ({summaries._long_all()}) l"):
        values.setdefault(pop, []).append(pct)
    assert len(got) == 45
    for r in got:
        vals = sorted(values[r["population"]])
        n = len(vals)
        assert r["n"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks, "value must be one of the population's percentages"
        assert min(abs(k - r["quantile"] * n) for k in ranks) <= 0.001 * n + 1


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["project"], r["treatment"]): r for r in summaries.approx_distinct_subjects(spark, folder).collect()}
    exact = duck_rows(folder, """
        SELECT pr.project, p.treatment, count(*), count(DISTINCT t.subject_id)
        FROM treatments t JOIN patients p ON t.subject_id = p.subject_id JOIN projects pr ON t.subject_id = pr.subject_id
        GROUP BY ALL""")
    assert len(got) == len(exact)
    for project, drug, n, d in exact:
        r = got[(project, drug)]
        assert r["n_rows"] == n
        assert abs(r["subject_estimate"] - d) <= 0.05 * d


def test_stratified_sample_is_reproducible_and_sized(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = summaries.stratified_sample(spark, folder, seed=7)
    b = summaries.stratified_sample(spark, folder, seed=7).repartition(3)
    ids_a = sorted(r["treatment_id"] for r in a.select("treatment_id").collect())
    assert ids_a == sorted(r["treatment_id"] for r in b.select("treatment_id").collect())
    kept = {}
    for r in a.groupBy("project").count().collect():
        kept[r["project"]] = r["count"]
    for project, m in duck_rows(folder, "SELECT project, count(*) FROM treatments t JOIN projects p ON t.subject_id = p.subject_id GROUP BY ALL"):
        assert abs(kept.get(project, 0) - 0.1 * m) <= 4 * math.sqrt(0.09 * m) + 1
