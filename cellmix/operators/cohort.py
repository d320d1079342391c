"""Cohort selection: joining samples to their subjects and filtering by exact attribute tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmix.presets import (
    BASELINE_COHORT,
    COMPARISON_COHORT,
    COMPARISON_RESPONSES,
    MALE_DIAGNOSTIC_COHORT,
    MALE_RESPONDER_COHORT,
)


def equals_all(tests: dict[str, object]) -> Column:
    """AND of exact, case-sensitive equality tests ``column == value``."""
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in tests.items()])


#: Rows that one task joins to their subjects.
TASK_ROWS = 250_000


def dealt_by_subject(rows: DataFrame, *subjects: DataFrame, key: str = "subject_id") -> list[DataFrame]:
    """``rows`` and tables of their subjects, dealt by ``key`` to as many tasks as there are ``TASK_ROWS`` in ``rows``.

    Left to itself, Spark sizes tasks by compressed bytes. Ids compress so well that a task would get
    ten million rows, and hold hundreds of megabytes of subjects. Few rows stay as they are.
    """
    tasks = rows.count() // TASK_ROWS
    return [df.repartition(tasks, key) if tasks > 1 else df for df in (rows, *subjects)]


def join_subjects(samples: DataFrame, subjects: DataFrame, how: str = "inner") -> DataFrame:
    """Attach subject attributes to sample rows on ``subject_id`` (many samples to one subject).

    Subjects are hashed and samples stream past them. A sorting join would hold all rows of a subject
    measured very often in one task: alike as they are, they compress to so little that the
    skew-join rule doesn't split them.
    """
    return samples.join(subjects.hint("shuffle_hash"), "subject_id", how)


def select_cohort(
    joined: DataFrame, tests: dict[str, object], responses: tuple[str, ...] | None = None
) -> DataFrame:
    """Rows of a joined sample table that pass every test (and have one of ``responses``)."""
    cond = equals_all(tests)
    if responses is not None:
        cond = cond & F.col("response").isin(*responses)
    return joined.where(cond)


def comparison_flag() -> Column:
    return equals_all(COMPARISON_COHORT) & F.col("response").isin(*COMPARISON_RESPONSES)


def membership_flags() -> dict[str, Column]:
    """Boolean membership tests for the study's four named cohorts (null-safe: false)."""
    return {
        "in_comparison": F.coalesce(comparison_flag(), F.lit(False)),
        "in_baseline": F.coalesce(equals_all(BASELINE_COHORT), F.lit(False)),
        "in_male_responders": F.coalesce(equals_all(MALE_RESPONDER_COHORT), F.lit(False)),
        "in_male_diagnostics": F.coalesce(equals_all(MALE_DIAGNOSTIC_COHORT), F.lit(False)),
    }
