"""Releasing stored samples to outside researchers without ids or rare traits."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.cohort import join_subjects
from cellmix.presets import POPULATIONS
from cellmix.session import materialize, new_work_dir
from cellmix.sources.store import read_table

_SHARED = ["condition", "sex", "treatment", "age_band"]
TRAITS = ["project", *_SHARED]
MEASUREMENTS = ["sample_type", "time_from_treatment_start", *POPULATIONS]


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Join on columns in which null equals null; the right side's are dropped."""
    right = right.withColumnsRenamed({n: f"_r_{n}" for n in names})
    tests = [F.col(n).eqNullSafe(F.col(f"_r_{n}")) for n in names]
    return left.join(right, tests, "left").drop(*[f"_r_{n}" for n in names])


def generalised(subjects: DataFrame, least: int = 5) -> DataFrame:
    """The subjects whose traits at least ``least`` of them share, with ``project`` nulled where that is needed.

    Subjects are counted per combination of traits, so a very common one is a single
    row in all further steps.
    """
    groups = subjects.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.withColumn("_shown", F.when(F.col("_n") >= least, F.col("project")))
    hidden = groups.where(F.col("_shown").isNull()).groupBy(*_SHARED).agg(F.sum("_n").alias("_hidden"))
    groups = _same(groups, hidden, _SHARED).where(F.col("_shown").isNotNull() | (F.col("_hidden") >= least))
    kept = _same(subjects, groups.drop("_n").withColumn("_kept", F.lit(True)), TRAITS).where("_kept")
    return kept.withColumn("project", F.col("_shown")).drop("_shown", "_hidden", "_kept")


def deidentified_release(spark: SparkSession, store: str, out: str | None = None, secret: str | None = None,
                         least: int = 5) -> DataFrame:
    """Write all samples of subjects that don't stand out by their traits, under ids made for this release.

    ``release_id`` is a digest of the subject id and ``secret``, by default a random one
    that is kept nowhere, so two releases can't be linked. Only subjects with stored
    samples count towards the ``least`` that must share a combination of traits. That
    rule is checked on the finished list of subjects before any sample is written.
    Rows are ordered by ``release_id`` and the measurements, so that their places say
    nothing about the stored ones.
    """
    treatments = read_table(spark, store, "treatments").select("subject_id", *MEASUREMENTS)
    people = join_subjects(read_table(spark, store, "patients"), read_table(spark, store, "projects"))
    people = people.join(treatments.select("subject_id"), "subject_id", "left_semi").select(
        "subject_id", "project", "condition", "sex", "treatment", (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band"), "response")
    key = F.sha2(F.concat(F.lit(secret or secrets.token_hex(32)), F.col("subject_id")), 256)
    listed = materialize(generalised(people, least).withColumn("release_id", key))
    rare = listed.groupBy(*TRAITS).agg(F.count_distinct("release_id").alias("n")).where(F.col("n") < least)
    if not rare.isEmpty():
        raise ValueError(f"some combinations of traits are held by fewer than {least} subjects; nothing was released")
    path = out or f"{new_work_dir(spark, 'release')}/samples.parquet"
    rows = join_subjects(treatments, listed).select("release_id", *TRAITS, "response", *MEASUREMENTS)
    rows.orderBy("release_id", *MEASUREMENTS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: The release without its random ids.
RELEASED_SAMPLES_SQL = f"""
WITH s AS (SELECT subject_id, project, condition, sex, treatment, CAST(10 * floor(age / 10) AS BIGINT) AS age_band, response
           FROM patients JOIN projects USING (subject_id) WHERE subject_id IN (SELECT subject_id FROM treatments)),
a AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY {', '.join(TRAITS)}) >= 5 THEN project END AS project) FROM s),
b AS (SELECT *, count(*) OVER (PARTITION BY project IS NULL, {', '.join(_SHARED)}) AS n FROM a)
SELECT {', '.join(TRAITS)}, response, {', '.join(MEASUREMENTS)}
FROM treatments JOIN b USING (subject_id) WHERE project IS NOT NULL OR n >= 5
"""
