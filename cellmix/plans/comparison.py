"""Responder versus non-responder jobs over the study's comparison cohort.

The comparison cohort is every sample row of melanoma patients on miraclib with a
PBMC sample and a response of yes or no (exact, case-sensitive tests), at all
time points. Statistics weigh each row once, so repeated samples and subjects
with several samples weigh more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.functions.labels import fixed2, recode_strict, signed_fixed2
from cellmix.operators.cohort import join_subjects, select_cohort
from cellmix.operators.compare import compare_arms, percentage_columns
from cellmix.operators.composition import long_percentages_only, with_percentages
from cellmix.operators.quantiles import box_stats, outlier_rows
from cellmix.plans._sql import COMPARISON_COHORT_VIEW, arm_stats, long_pct
from cellmix.presets import (
    COMPARISON_COHORT,
    COMPARISON_RESPONSES,
    DRUG_A,
    DRUG_B,
    DRUG_COMPARISON_COHORT,
    NON_RESPONDER,
    POPULATIONS,
    RESPONDER,
    RESPONSE_LABELS,
)
from cellmix.sources.store import read_table

PCT = [f"pct_{p}" for p in POPULATIONS]


def comparison_wide(treatments: DataFrame, patients: DataFrame) -> DataFrame:
    """Comparison-cohort sample rows with ``response`` as its label and the five ``pct_`` columns."""
    t = treatments.select("treatment_id", "subject_id", "sample", "sample_type", "time_from_treatment_start", *POPULATIONS)
    p = patients.select("subject_id", "condition", "treatment", "response")
    rows = select_cohort(join_subjects(t, p), COMPARISON_COHORT, COMPARISON_RESPONSES)
    rows = with_percentages(rows).withColumn("response", recode_strict(F.col("response"), RESPONSE_LABELS))
    return rows.select("treatment_id", "subject_id", "sample", "time_from_treatment_start", "response", "total_count", *PCT)


def comparison_rows(spark: SparkSession, store: str) -> DataFrame:
    return comparison_wide(read_table(spark, store, "treatments"), read_table(spark, store, "patients"))


def cohort_long(wide: DataFrame, ids: list[str] | None = None) -> DataFrame:
    ids = ids or ["sample", "response"]
    return long_percentages_only(wide, ids)


def cohort_frequencies(spark: SparkSession, store: str) -> DataFrame:
    """Comparison-cohort percentages, one row per sample row and population, sorted by population.

    Sample id breaks ties, so the range partitioning behind the sort can split a
    population over many tasks instead of one task per population.
    """
    return cohort_long(comparison_rows(spark, store)).orderBy("population", "sample")


COHORT_FREQUENCIES_SQL = f"{long_pct(COMPARISON_COHORT_VIEW, 'sample, response')} ORDER BY population"


def arm_comparison(wide: DataFrame, group_by: list[str] | None = None, with_counts: bool = False) -> DataFrame:
    return compare_arms(wide, F.col("response"), RESPONDER, NON_RESPONDER, percentage_columns(),
                        group_by=group_by, with_counts=with_counts)


def response_comparison(spark: SparkSession, store: str) -> DataFrame:
    """Mean and sample deviation of each population's percentage per arm, and their difference.

    Always five rows, in the study's population order.
    """
    return arm_comparison(comparison_rows(spark, store))


LONG_COHORT_SQL = f"({long_pct(COMPARISON_COHORT_VIEW, 'sample, subject_id, time_from_treatment_start, response')})"

RESPONSE_COMPARISON_SQL = arm_stats(LONG_COHORT_SQL, "response", "Responder", "Non-responder", "responder", "non_responder")


def largest_gap(comparison: DataFrame) -> DataFrame:
    """The row with the largest absolute ``mean_difference``; ties go to the earlier population."""
    order = F.array_position(F.array(*[F.lit(p) for p in POPULATIONS]), F.col("population"))
    return (
        comparison.where(F.col("mean_difference").isNotNull())
        .orderBy(F.abs("mean_difference").desc(), order.asc())
        .limit(1)
        .select("population", "mean_difference", "responder_std")
    )


def largest_mean_gap(spark: SparkSession, store: str) -> DataFrame:
    """The population whose responder and non-responder means differ most (no test of significance)."""
    return largest_gap(response_comparison(spark, store))


LARGEST_MEAN_GAP_SQL = f"""
WITH r AS ({RESPONSE_COMPARISON_SQL}),
o AS (SELECT r.*, list_position(['b_cell','cd8_t_cell','cd4_t_cell','nk_cell','monocyte'], population) AS ord FROM r)
SELECT population, mean_difference, responder_std FROM o WHERE mean_difference IS NOT NULL
ORDER BY abs(mean_difference) DESC, ord LIMIT 1
"""


def response_distribution(spark: SparkSession, store: str) -> DataFrame:
    """Box-plot statistics of each population's percentage per response arm."""
    return box_stats(cohort_long(comparison_rows(spark, store)), ["population", "response"], "percentage")


_BOX_BASE = f"""
v AS (SELECT * FROM {LONG_COHORT_SQL} WHERE percentage IS NOT NULL),
q AS (SELECT population, response, count(*) AS n,
        quantile_cont(percentage, 0.25) AS q1, quantile_cont(percentage, 0.5) AS median,
        quantile_cont(percentage, 0.75) AS q3 FROM v GROUP BY population, response),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
"""

RESPONSE_DISTRIBUTION_SQL = f"""
WITH {_BOX_BASE}
SELECT f.population, f.response, f.n, f.q1, f.median, f.q3,
  least(min(CASE WHEN v.percentage >= f.lo THEN v.percentage END), f.q1) AS whisker_low,
  greatest(max(CASE WHEN v.percentage <= f.hi THEN v.percentage END), f.q3) AS whisker_high,
  CAST(sum(CASE WHEN v.percentage < f.lo OR v.percentage > f.hi THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM f JOIN v ON v.population = f.population AND v.response = f.response
GROUP BY f.population, f.response, f.n, f.q1, f.median, f.q3
"""


def response_outliers(spark: SparkSession, store: str) -> DataFrame:
    """Comparison-cohort percentages strictly beyond their group's box-plot fences."""
    long = cohort_long(comparison_rows(spark, store))
    return outlier_rows(long, ["population", "response"], "percentage").select(
        "sample", "response", "population", "percentage")


RESPONSE_OUTLIERS_SQL = f"""
WITH {_BOX_BASE}
SELECT v.sample, v.response, v.population, v.percentage
FROM v JOIN f ON v.population = f.population AND v.response = f.response
WHERE v.percentage < f.lo OR v.percentage > f.hi
"""


def formatted_comparison(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison as display text: two decimals, the difference signed."""
    cmp = response_comparison(spark, store)
    return cmp.select(
        "population",
        *[fixed2(F.col(c)).alias(c) for c in ("responder_mean", "responder_std", "non_responder_mean", "non_responder_std")],
        signed_fixed2(F.col("mean_difference")).alias("mean_difference"),
    )


def response_comparison_baseline(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison over baseline (day 0) sample rows only; always five rows."""
    return arm_comparison(comparison_rows(spark, store).where(F.col("time_from_treatment_start") == 0))


RESPONSE_COMPARISON_BASELINE_SQL = arm_stats(
    f"(SELECT * FROM {LONG_COHORT_SQL} WHERE time_from_treatment_start = 0)",
    "response", "Responder", "Non-responder", "responder", "non_responder",
)


def response_comparison_by_timepoint(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison computed separately at each day present in the cohort."""
    return arm_comparison(comparison_rows(spark, store), ["time_from_treatment_start"], with_counts=True)


RESPONSE_COMPARISON_BY_TIMEPOINT_SQL = arm_stats(
    LONG_COHORT_SQL, "response", "Responder", "Non-responder", "responder", "non_responder",
    groups=["time_from_treatment_start"], counts=True,
)


def response_comparison_by_project(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison computed separately for each project with cohort rows."""
    projects = read_table(spark, store, "projects")
    wide = join_subjects(comparison_rows(spark, store), projects)
    return arm_comparison(wide, ["project"], with_counts=True)


RESPONSE_COMPARISON_BY_PROJECT_SQL = arm_stats(
    f"(SELECT l.*, pr.project FROM {LONG_COHORT_SQL} l JOIN projects pr ON l.subject_id = pr.subject_id)",
    "response", "Responder", "Non-responder", "responder", "non_responder",
    groups=["project"], counts=True,
)


def subject_level_comparison(spark: SparkSession, store: str) -> DataFrame:
    """The responder comparison with each subject counted once, by the mean of its own percentages."""
    wide = comparison_rows(spark, store)
    per_subject = wide.groupBy("subject_id", "response").agg(*[F.avg(c).alias(c) for c in PCT])
    out = arm_comparison(per_subject, with_counts=True)
    return out.withColumnsRenamed({"n_responder": "n_responder_subjects", "n_non_responder": "n_non_responder_subjects"})


SUBJECT_LEVEL_COMPARISON_SQL = arm_stats(
    f"(SELECT subject_id, response, population, avg(percentage) AS percentage FROM {LONG_COHORT_SQL} GROUP BY ALL)",
    "response", "Responder", "Non-responder", "responder", "non_responder", counts=True, n_suffix="_subjects",
)


def drug_comparison(spark: SparkSession, store: str) -> DataFrame:
    """Population percentages of melanoma PBMC samples on miraclib (arm a) versus tolvanib (arm b)."""
    t = read_table(spark, store, "treatments").select("subject_id", "sample_type", *POPULATIONS)
    p = read_table(spark, store, "patients").select("subject_id", "condition", "treatment")
    rows = select_cohort(join_subjects(t, p), DRUG_COMPARISON_COHORT).where(F.col("treatment").isin(DRUG_A, DRUG_B))
    return compare_arms(with_percentages(rows), F.col("treatment"), DRUG_A, DRUG_B, percentage_columns(), names=("a", "b"))


DRUG_COMPARISON_SQL = arm_stats(
    f"""(WITH c AS (SELECT p.treatment, {' + '.join('t.' + x for x in POPULATIONS)} AS total_count,
            {', '.join('t.' + x for x in POPULATIONS)}
          FROM treatments t JOIN patients p ON t.subject_id = p.subject_id
          WHERE p.condition = 'melanoma' AND t.sample_type = 'PBMC')
        {long_pct('c', 'treatment')})""",
    "treatment", "miraclib", "tolvanib", "a", "b",
)


def composition_by_timepoint(spark: SparkSession, store: str) -> DataFrame:
    """Mean and spread of each population's percentage per response arm and day."""
    long = cohort_long(comparison_rows(spark, store), ["response", "time_from_treatment_start"])
    return long.groupBy("population", "response", "time_from_treatment_start").agg(
        F.count("percentage").alias("n"),
        F.avg("percentage").alias("mean_percentage"),
        F.stddev_samp("percentage").alias("std_percentage"),
    )


COMPOSITION_BY_TIMEPOINT_SQL = f"""
SELECT population, response, time_from_treatment_start, count(percentage) AS n,
  avg(percentage) AS mean_percentage, stddev_samp(percentage) AS std_percentage
FROM {LONG_COHORT_SQL} l GROUP BY population, response, time_from_treatment_start
"""


def population_share_histogram(spark: SparkSession, store: str) -> DataFrame:
    """Counts of comparison-cohort percentages in 5-point bins per population and arm (100 in the last bin)."""
    long = cohort_long(comparison_rows(spark, store)).where(F.col("percentage").isNotNull())
    binned = long.withColumn("bin", F.least(F.floor(F.col("percentage") / 5), F.lit(19)).cast("int"))
    return binned.groupBy("population", "response", "bin").agg(F.count(F.lit(1)).alias("n")).select(
        "population", "response", "bin", (F.col("bin") * 5.0).alias("bin_low"), "n"
    )


POPULATION_SHARE_HISTOGRAM_SQL = f"""
SELECT population, response, bin, CAST(5 * bin AS DOUBLE) AS bin_low, count(*) AS n
FROM (SELECT population, response, CAST(least(floor(percentage / 5), 19) AS INTEGER) AS bin
      FROM {LONG_COHORT_SQL} l WHERE percentage IS NOT NULL) b
GROUP BY population, response, bin
"""


def subject_trajectory_change(spark: SparkSession, store: str) -> DataFrame:
    """Per cohort subject and population: change in percentage from baseline to its last later day."""
    long = cohort_long(comparison_rows(spark, store), ["subject_id", "response", "time_from_treatment_start"])
    long = long.where(F.col("percentage").isNotNull())
    t = F.col("time_from_treatment_start")
    per_day = long.groupBy("subject_id", "response", "population", "time_from_treatment_start").agg(
        F.avg("percentage").alias("day_pct")
    )
    per_subject = per_day.groupBy("subject_id", "response", "population").agg(
        F.max(F.when(t == 0, F.col("day_pct"))).alias("baseline_pct"),
        F.max(F.when(t > 0, F.struct(t.alias("time"), F.col("day_pct").alias("pct")))).alias("_last"),
    )
    out = per_subject.where(F.col("baseline_pct").isNotNull() & F.col("_last").isNotNull())
    return out.select(
        "subject_id", "response", "population", "baseline_pct",
        F.col("_last.time").alias("last_time"), F.col("_last.pct").alias("last_pct"),
        (F.col("_last.pct") - F.col("baseline_pct")).alias("change"),
    )


SUBJECT_TRAJECTORY_CHANGE_SQL = f"""
WITH d AS (SELECT subject_id, response, population, time_from_treatment_start AS t, avg(percentage) AS pct
           FROM {LONG_COHORT_SQL} l WHERE percentage IS NOT NULL GROUP BY ALL),
s AS (SELECT subject_id, response, population,
        max(CASE WHEN t = 0 THEN pct END) AS baseline_pct,
        max(CASE WHEN t > 0 THEN t END) AS last_time
      FROM d GROUP BY ALL)
SELECT s.subject_id, s.response, s.population, s.baseline_pct, s.last_time, d.pct AS last_pct,
  d.pct - s.baseline_pct AS change
FROM s JOIN d ON d.subject_id = s.subject_id AND d.population = s.population AND d.t = s.last_time
WHERE s.baseline_pct IS NOT NULL
"""


def _fmt(col: str, signed: bool = False) -> str:
    spec = "%+.2f" if signed else "%.2f"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE printf('{spec}', {col}) END AS {col}"


FORMATTED_COMPARISON_SQL = f"""
SELECT population, {_fmt('responder_mean')}, {_fmt('responder_std')}, {_fmt('non_responder_mean')},
  {_fmt('non_responder_std')}, {_fmt('mean_difference', signed=True)}
FROM ({RESPONSE_COMPARISON_SQL}) r
"""
