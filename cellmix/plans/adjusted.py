"""The difference between the arms, adjusted for what else differs between their samples.

The model has a constant for each project. Taking each project's means off all columns removes these constants, however many
projects there are, so what is left to solve is as small as the number of other terms. Only sums leave the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.cohort import join_subjects
from cellmix.plans.comparison import PCT, comparison_rows
from cellmix.presets import POPULATIONS, RESPONDER
from cellmix.session import materialize
from cellmix.sources.store import read_table

SCHEMA = "population string, n_samples bigint, n_subjects bigint, adjusted_difference double, std_error double"


def solved(products: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float, np.ndarray] | None:
    """How the arm depends on the other terms, the arm's own variation beyond them, and how the measures depend on them.

    `products` are the sums of products of arm, other terms and measures, `sizes` the sums of squares before the means were
    taken off, which tell rounding from variation. None if the other terms leave nothing of the arm.
    """
    terms = len(sizes)
    varied = np.diag(products)[:terms] > 1e-20 * sizes
    if not varied[0]:
        return None
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, np.diag(products)[:terms], 1)), 0)
    # The pseudo-inverse of the terms' correlations gives redundant terms no weight of their own.
    other = np.linalg.pinv(products[1:terms, 1:terms] * np.outer(scale[1:], scale[1:]), rcond=1e-10, hermitian=True) * np.outer(scale[1:], scale[1:])
    arm = other @ products[1:terms, 0]
    own = products[0, 0] - arm @ products[1:terms, 0]
    return (arm, own, other @ products[1:terms, terms:]) if own > 1e-10 * products[0, 0] else None


def adjusted_difference(rows: DataFrame) -> DataFrame:
    """The arm's coefficient in a least-squares fit per population, with an error that respects repeated samples.

    `rows` has `subject_id`, `response` (the arm's label), `age`, `sex`, `project`, `time_from_treatment_start` and the
    populations' percentages. Age and time are linear terms; each project and each sex has a constant. Rows that lack a percentage
    or an age are left out. Always five rows; both figures are null where the data don't determine the coefficient.
    """
    rows = materialize(rows.dropna(subset=["age", *PCT]))
    sexes = [r[0] for r in rows.select("sex").distinct().orderBy("sex").collect()]
    terms = {"arm": (F.col("response") == RESPONDER).cast("double"), "years": F.col("age").cast("double"), "days": F.col("time_from_treatment_start").cast("double")}
    terms |= {f"sex_{k}": F.col("sex").eqNullSafe(F.lit(sex)).cast("double") for k, sex in enumerate(sexes[1:])}
    names = [*terms, *PCT]
    wide = rows.select("subject_id", "project", *[c.alias(n) for n, c in terms.items()], *PCT)
    means = wide.groupBy(F.col("project").alias("_project")).agg(*[F.avg(n).alias(f"_{n}") for n in names])
    centred = wide.join(means, F.col("project").eqNullSafe(F.col("_project"))).select("subject_id", *terms, *[(F.col(n) - F.col(f"_{n}")).alias(f"c_{n}") for n in names])

    pairs = [(a, b) for a in range(len(names)) for b in range(a + 1)]
    sums = centred.agg(F.count("*"), F.count_distinct("subject_id"), *[F.sum(F.col(n) ** 2) for n in terms], *[F.sum(F.col(f"c_{names[a]}") * F.col(f"c_{names[b]}")) for a, b in pairs]).first()
    n_samples, n_subjects, *sums = sums
    found = None
    if n_samples:
        products = np.zeros((len(names), len(names)))
        for (a, b), value in zip(pairs, sums[len(terms) :]):
            products[a, b] = products[b, a] = value
        found = solved(products, np.array(sums[: len(terms)]))
    if not found:
        return rows.sparkSession.createDataFrame([(p, n_samples, n_subjects, None, None) for p in POPULATIONS], SCHEMA)

    arm, own, measures = found
    less = lambda name, weights: F.col(f"c_{name}") - sum((F.col(f"c_{t}") * float(w) for t, w in zip(list(terms)[1:], weights)), F.lit(0.0))
    effects = [(products[0, len(terms) + k] - arm @ products[1 : len(terms), len(terms) + k]) / own for k in range(len(PCT))]
    pure = less("arm", arm)
    # Errors of a subject's samples may go together, so they are summed per subject before they are squared.
    scores = centred.groupBy("subject_id").agg(*[F.sum(pure * (less(p, measures[:, k]) - pure * float(effects[k]))).alias(p) for k, p in enumerate(PCT)])
    squares = scores.agg(*[F.sum(F.col(p) ** 2) for p in PCT]).first()
    out = [(p, n_samples, n_subjects, float(effects[k]), float(np.sqrt(squares[k]) / own)) for k, p in enumerate(POPULATIONS)]
    return rows.sparkSession.createDataFrame(out, SCHEMA)


def adjusted_response_effect(spark: SparkSession, store: str) -> DataFrame:
    """Responders against non-responders per population, adjusted for age, sex, project and day."""
    people = read_table(spark, store, "patients").select("subject_id", "age", "sex")
    rows = join_subjects(join_subjects(comparison_rows(spark, store), people), read_table(spark, store, "projects"), "left")
    return adjusted_difference(rows)
