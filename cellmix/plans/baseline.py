"""Baseline-cohort jobs and the study's single-number cohort summaries.

The baseline cohort is every sample row of melanoma patients on miraclib with a
PBMC sample at day 0 (exact tests), joined to its subject and project. The male
responder cohort (melanoma, male, response yes, day 0; any drug or sample type)
and the male diagnostic cohort (the same without the response test) feed the
B-cell summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.functions.labels import recode_passthrough
from cellmix.operators.cohort import dealt_by_subject, join_subjects, membership_flags, select_cohort
from cellmix.plans._sql import BASELINE_COHORT_VIEW
from cellmix.plans.comparison import largest_mean_gap
from cellmix.presets import (
    BASELINE_COHORT,
    MALE_DIAGNOSTIC_COHORT,
    MALE_RESPONDER_COHORT,
    POPULATIONS,
    RESPONSE_LABELS,
)
from cellmix.session import new_work_dir
from cellmix.sources.store import read_table

BASELINE_COLUMNS = ["treatment_id", "subject_id", "sample", "project", "sex", "response", *POPULATIONS]


def baseline_rows(treatments: DataFrame, patients: DataFrame, projects: DataFrame) -> DataFrame:
    """The baseline cohort with subject and project attributes, one row per sample row."""
    t = treatments.select("treatment_id", "subject_id", "sample", "sample_type", "time_from_treatment_start", *POPULATIONS)
    t, p, pr = dealt_by_subject(t, patients.select("subject_id", "condition", "treatment", "sex", "response"), projects.select("subject_id", "project"))
    # Subjects get their project first, so only those of the cohort are hashed for the samples.
    return select_cohort(join_subjects(t, p.join(pr, "subject_id")), BASELINE_COHORT).select(*BASELINE_COLUMNS)


def baseline_cohort(spark: SparkSession, store: str) -> DataFrame:
    return baseline_rows(*(read_table(spark, store, n) for n in ("treatments", "patients", "projects")))


def baseline_cohort_table(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write the baseline cohort as a Parquet table (under ``out``) and return the written rows.

    The written table is what the baseline reports can group instead of joining again.
    """
    path = out or f"{new_work_dir(spark, 'baseline_cohort')}/baseline_cohort.parquet"
    baseline_cohort(spark, store).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def total_of(cohort: DataFrame) -> DataFrame:
    return cohort.agg(F.count(F.lit(1)).alias("total_samples"))


def baseline_total(spark: SparkSession, store: str) -> DataFrame:
    """Number of baseline cohort sample rows (repeats included); 0 on an empty cohort."""
    return total_of(baseline_cohort(spark, store))


BASELINE_TOTAL_SQL = f"SELECT count(*) AS total_samples FROM {BASELINE_COHORT_VIEW}"


def by_project(cohort: DataFrame) -> DataFrame:
    return cohort.groupBy("project").agg(F.count(F.lit(1)).alias("sample_count")).orderBy("project")


def baseline_by_project(spark: SparkSession, store: str) -> DataFrame:
    """Baseline cohort sample rows per project, sorted; projects without rows do not appear."""
    return by_project(baseline_cohort(spark, store))


BASELINE_BY_PROJECT_SQL = f"SELECT project, count(*) AS sample_count FROM {BASELINE_COHORT_VIEW} GROUP BY project ORDER BY project"


def subjects_by(cohort: DataFrame, key: str) -> DataFrame:
    """Distinct subjects per value of ``key``, sorted (an exact distinct count)."""
    return cohort.groupBy(key).agg(F.count_distinct("subject_id").alias("subject_count")).orderBy(key)


def baseline_by_response(spark: SparkSession, store: str) -> DataFrame:
    """Baseline cohort subjects per stored response code (unknown and other codes included)."""
    return subjects_by(baseline_cohort(spark, store), "response")


BASELINE_BY_RESPONSE_SQL = f"SELECT response, count(DISTINCT subject_id) AS subject_count FROM {BASELINE_COHORT_VIEW} GROUP BY response ORDER BY response"


def baseline_by_sex(spark: SparkSession, store: str) -> DataFrame:
    """Baseline cohort subjects per sex, sorted."""
    return subjects_by(baseline_cohort(spark, store), "sex")


BASELINE_BY_SEX_SQL = f"SELECT sex, count(DISTINCT subject_id) AS subject_count FROM {BASELINE_COHORT_VIEW} GROUP BY sex ORDER BY sex"


def baseline_by_response_labeled(spark: SparkSession, store: str) -> DataFrame:
    """Baseline subjects per response with display labels; codes other than yes and no stay as stored."""
    rows = baseline_by_response(spark, store)
    return rows.select(recode_passthrough(F.col("response"), RESPONSE_LABELS).alias("response"), "subject_count")


BASELINE_BY_RESPONSE_LABELED_SQL = f"""
SELECT CASE response WHEN 'yes' THEN 'Responder' WHEN 'no' THEN 'Non-responder' ELSE response END AS response,
  subject_count FROM ({BASELINE_BY_RESPONSE_SQL}) r
"""


def _joined(spark: SparkSession, store: str) -> DataFrame:
    t = read_table(spark, store, "treatments")
    p = read_table(spark, store, "patients").select("subject_id", "condition", "treatment", "sex", "response")
    return join_subjects(t, p)


def mean_count_of(rows: DataFrame, measure: str = "b_cell") -> DataFrame:
    return rows.agg(
        F.round(F.avg(measure), 2).alias(f"avg_{measure}"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def cohort_mean_count(spark: SparkSession, store: str) -> DataFrame:
    """Mean raw B-cell count of male melanoma responders' baseline samples (two decimals), and their number."""
    return mean_count_of(select_cohort(_joined(spark, store), MALE_RESPONDER_COHORT))


def diagnostics_of(rows: DataFrame) -> DataFrame:
    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    r = F.col("response")
    return rows.agg(
        F.count(F.lit(1)).alias("samples_in_cohort"),
        flag(F.col("b_cell").isNull()).alias("null_b_cell"),
        flag(r == F.lit("unknown")).alias("unknown_response"),
        flag(~r.isin("yes", "no", "unknown")).alias("other_response"),
    )


def cohort_diagnostics(spark: SparkSession, store: str) -> DataFrame:
    """Data-quality counts of the male diagnostic cohort: size, null B-cell counts, unknown and other responses."""
    return diagnostics_of(select_cohort(_joined(spark, store), MALE_DIAGNOSTIC_COHORT))


def cohort_membership(spark: SparkSession, store: str) -> DataFrame:
    """For every stored sample row, whether it belongs to each of the study's four named cohorts."""
    t = read_table(spark, store, "treatments").select("treatment_id", "subject_id", "sample_type", "time_from_treatment_start")
    p = read_table(spark, store, "patients").select("subject_id", "condition", "treatment", "sex", "response")
    joined = join_subjects(t, p, "left")
    return joined.select("treatment_id", *[c.alias(n) for n, c in membership_flags().items()])


COHORT_MEMBERSHIP_SQL = """
SELECT t.treatment_id,
  coalesce(p.condition = 'melanoma' AND p.treatment = 'miraclib' AND t.sample_type = 'PBMC' AND p.response IN ('yes', 'no'), false) AS in_comparison,
  coalesce(p.condition = 'melanoma' AND p.treatment = 'miraclib' AND t.sample_type = 'PBMC' AND t.time_from_treatment_start = 0, false) AS in_baseline,
  coalesce(p.condition = 'melanoma' AND p.sex = 'M' AND p.response = 'yes' AND t.time_from_treatment_start = 0, false) AS in_male_responders,
  coalesce(p.condition = 'melanoma' AND p.sex = 'M' AND t.time_from_treatment_start = 0, false) AS in_male_diagnostics
FROM treatments t LEFT JOIN patients p ON t.subject_id = p.subject_id
"""


def dashboard_metrics(spark: SparkSession, store: str) -> DataFrame:
    """The dashboard's headline numbers: summary size, largest responder gap, baseline size, male responder mean.

    Each number comes from its own cohort's job, so the cohorts' filters reach the
    scans and nothing joins the whole sample table.
    """
    rows = read_table(spark, store, "treatments").agg(F.count(F.lit(1)) * len(POPULATIONS)).scalar()
    gap = largest_mean_gap(spark, store).select(F.struct("population", "mean_difference")).scalar()
    base = baseline_cohort(spark, store).agg(
        F.struct(F.count(F.lit(1)).alias("samples"), F.count_distinct("subject_id").alias("subjects"))).scalar()
    men = cohort_mean_count(spark, store).select(F.struct("avg_b_cell", "sample_count")).scalar()
    found = spark.range(1).select(rows.alias("summary_rows"), gap.alias("gap"), base.alias("base"), men.alias("men"))
    return found.select(
        "summary_rows", F.col("gap.population").alias("gap_population"), F.col("gap.mean_difference").alias("gap"),
        F.col("base.samples").alias("baseline_samples"), F.col("base.subjects").alias("baseline_subjects"),
        "men.avg_b_cell", F.col("men.sample_count").alias("b_cell_samples"),
    )
