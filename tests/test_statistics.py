"""Statistics jobs: reference SQL where it exists, known values and brute force elsewhere."""

import math

import pytest

from cellmix.functions.stats import poisson_one_cdf, regularized_beta, t_two_sided_p
from cellmix.plans import comparison, statistics

from row_checks import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlier_scores_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in statistics.composition_outlier_scores(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, statistics.COMPOSITION_OUTLIER_SCORES_SQL))


def test_welch_statistics_match_sql(spark, data_root, cohorts):
    folder = f"{data_root}/sf0.01"
    got = [tuple(r)[:5] for r in statistics.response_significance(spark, folder).collect()]
    assert [g[0] for g in got] == ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    assert_same_rows(got, duck_rows(folder, statistics.WELCH_T_AND_DF_SQL, cohorts("sf0.01")))


@pytest.mark.parametrize("t,df,p", [(2.0, 10.0, 0.0733880), (1.0, 1.0, 0.5), (0.0, 5.0, 1.0), (2.5706, 5.0, 0.05), (1.95996, 1e7, 0.05)])
def test_t_tail_probability_known_values(t, df, p):
    assert math.isclose(t_two_sided_p(t, df), p, abs_tol=2e-5)


def test_regularized_beta_symmetry():
    for a, b, x in [(2.0, 3.0, 0.3), (0.5, 7.5, 0.9), (10.0, 0.5, 0.99)]:
        assert math.isclose(regularized_beta(a, b, x), 1.0 - regularized_beta(b, a, 1.0 - x), abs_tol=1e-12)


def test_poisson_cdf_tends_to_one():
    cdf = poisson_one_cdf()
    assert math.isclose(cdf[0], math.exp(-1)) and cdf[-1] > 0.999999999


def test_approx_quartiles_within_rank_error(spark, data_root, cohorts):
    folder = f"{data_root}/sf0.01"
    rows = duck_rows(folder, f"SELECT population, response, percentage FROM ({comparison.COHORT_FREQUENCIES_SQL}) c WHERE percentage IS NOT NULL", cohorts("sf0.01"))
    groups = {}
    for pop, resp, v in rows:
        groups.setdefault((pop, resp), []).append(v)
    got = statistics.approx_response_distribution(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["population"], r["response"])])
        n = len(vals)
        assert r["n"] == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.001 * n + 1


def test_bootstrap_is_reproducible_and_brackets_the_gap(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = statistics.bootstrap_gap_interval(spark, folder, replicates=60).collect()
    b = statistics.bootstrap_gap_interval(spark, folder, replicates=60).collect()
    assert a == b and len(a) == 5
    for r in a:
        assert r["ci_low"] <= r["mean_difference"] <= r["ci_high"]
        assert r["replicates_used"] == 60
