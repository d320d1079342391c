"""Correcting landed samples for lab drift by the reference donor that every run measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.composition import with_percentages
from cellmix.plans._sql import TOTAL
from cellmix.plans.loading import BAD_REASONS_SQL, FEED_TYPED_READ_SQL
from cellmix.presets import POPULATIONS, REFERENCE_DONOR
from cellmix.sources.feed import is_good, read_feed, typed_rows


def donor_normalised(good: DataFrame) -> DataFrame:
    """Percentages of typed landed rows, and the same scaled by how the donor read in their run.

    A run is one landed file. Its level of a population is the donor's mean percentage
    there, the reference level the mean over all donor rows. Where one of a run's levels
    is missing or not above 0, its rows have no corrected values.
    """
    rows = with_percentages(good).select("src_file", "src_line", "subject", *[F.col(f"pct_{p}").alias(p) for p in POPULATIONS])
    runs = rows.where(F.col("subject") == REFERENCE_DONOR).groupBy("src_file").agg(
        F.count(POPULATIONS[0]).alias("_n"), *[F.sum(p).alias(f"_sum_{p}") for p in POPULATIONS]
    )
    reference = runs.agg(F.struct(*[F.try_divide(F.sum(f"_sum_{p}"), F.sum("_n")).alias(p) for p in POPULATIONS])).scalar()
    usable = F.forall(F.array(*[F.col(f"_sum_{p}") for p in POPULATIONS]), lambda level: F.coalesce(level > 0, F.lit(False)))
    factors = runs.where(usable).withColumn("_ref", reference).select(
        "src_file", *[(F.col("_ref")[p] * F.col("_n") / F.col(f"_sum_{p}")).alias(f"_f_{p}") for p in POPULATIONS])
    scaled = rows.join(factors, "src_file", "left").withColumns({f"_c_{p}": F.col(p) * F.col(f"_f_{p}") for p in POPULATIONS})
    total = sum((F.col(f"_c_{p}") for p in POPULATIONS[1:]), F.col(f"_c_{POPULATIONS[0]}"))
    values = F.array(*[
        F.struct(F.lit(p).alias("population"), F.col(p).alias("percentage"), F.try_divide(100 * F.col(f"_c_{p}"), total).alias("corrected"))
        for p in POPULATIONS
    ])
    return scaled.select("src_file", "src_line", F.inline(values))


def donor_normalised_composition(spark: SparkSession, store: str) -> DataFrame:
    """Percentages of all good landed rows, as measured and corrected for their run's drift."""
    return donor_normalised(typed_rows(read_feed(spark, store)).where(is_good()))


DONOR_NORMALISED_COMPOSITION_SQL = f"""
WITH g AS (SELECT *, {TOTAL} AS total FROM ({FEED_TYPED_READ_SQL}) t WHERE len({BAD_REASONS_SQL}) = 0),
l AS ({' UNION ALL '.join(f"SELECT src_file, src_line, subject, '{p}' AS population, CAST(100.0 AS DOUBLE) * {p} / NULLIF(total, 0) AS percentage FROM g" for p in POPULATIONS)}),
run AS (SELECT src_file, population, avg(percentage) AS level FROM l WHERE subject = '{REFERENCE_DONOR}' GROUP BY ALL),
complete AS (SELECT src_file FROM run GROUP BY src_file HAVING count(CASE WHEN level > 0 THEN 1 END) = 5),
ref AS (SELECT population, avg(percentage) AS level FROM l WHERE subject = '{REFERENCE_DONOR}' GROUP BY population),
f AS (SELECT src_file, population, ref.level / run.level AS factor FROM run JOIN ref USING (population) JOIN complete USING (src_file)),
w AS (SELECT src_file, {', '.join(f"max(CASE WHEN population = '{p}' THEN factor END) AS f_{p}" for p in POPULATIONS)} FROM f GROUP BY src_file),
s AS (SELECT g.*, {', '.join(f'f_{p}' for p in POPULATIONS)}, {' + '.join(f'{p} * f_{p}' for p in POPULATIONS)} AS scaled FROM g LEFT JOIN w USING (src_file))
{' UNION ALL '.join(f"SELECT src_file, src_line, '{p}' AS population, CAST(100.0 AS DOUBLE) * {p} / NULLIF(total, 0) AS percentage, CASE WHEN total <> 0 THEN 100.0 * {p} * f_{p} / scaled END AS corrected FROM s" for p in POPULATIONS)}
"""
