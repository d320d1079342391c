"""Statistical comparisons of the comparison cohort and robust per-sample scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.functions.stats import poisson_weight, t_p_value, uniform_hash
from cellmix.operators.cohort import join_subjects
from cellmix.operators.composition import long_percentages_only, with_percentages
from cellmix.operators.ordering import numbered, with_running_sum
from cellmix.operators.quantiles import exact_quantiles
from cellmix.plans._sql import TOTAL
from cellmix.plans._sql import BASELINE_COHORT_VIEW
from cellmix.plans.baseline import baseline_cohort
from cellmix.plans.comparison import LONG_COHORT_SQL, comparison_rows, cohort_long
from cellmix.presets import NON_RESPONDER, POPULATIONS, RESPONDER
from cellmix.sources.store import read_table


def _arm_moments(long: DataFrame, group: list[str]) -> DataFrame:
    v = F.col("percentage")
    r, n = F.col("response") == RESPONDER, F.col("response") == NON_RESPONDER
    return long.groupBy(*group).agg(
        F.count(F.when(r, v)).alias("n_responder"), F.count(F.when(n, v)).alias("n_non_responder"),
        F.avg(F.when(r, v)).alias("_mr"), F.avg(F.when(n, v)).alias("_mn"),
        F.var_samp(F.when(r, v)).alias("_vr"), F.var_samp(F.when(n, v)).alias("_vn"),
    )


def response_significance(spark: SparkSession, store: str) -> DataFrame:
    """Welch two-sample t-test of each population's percentage, responders against non-responders.

    Moments come from one aggregation; only the five resulting rows go through the
    t-distribution helper. t, df and p are null when an arm has fewer than two
    values or both variances are 0.
    """
    long = cohort_long(comparison_rows(spark, store)).where(F.col("percentage").isNotNull())
    m = _arm_moments(long, ["population"])
    pops = spark.createDataFrame([(p, i) for i, p in enumerate(POPULATIONS)], "population string, _ord int")
    m = pops.join(m, "population", "left").withColumns({
        "n_responder": F.coalesce("n_responder", F.lit(0)), "n_non_responder": F.coalesce("n_non_responder", F.lit(0)),
    })
    se_r = F.col("_vr") / F.col("n_responder")
    se_n = F.col("_vn") / F.col("n_non_responder")
    valid = (F.col("n_responder") >= 2) & (F.col("n_non_responder") >= 2) & ((F.col("_vr") > 0) | (F.col("_vn") > 0))
    t = F.when(valid, (F.col("_mr") - F.col("_mn")) / F.sqrt(se_r + se_n))
    df = F.when(valid, (se_r + se_n) ** 2 / (se_r ** 2 / (F.col("n_responder") - 1) + se_n ** 2 / (F.col("n_non_responder") - 1)))
    out = m.select("_ord", "population", "n_responder", "n_non_responder", t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", t_p_value(F.col("t"), F.col("df"))).orderBy("_ord").drop("_ord")


def approx_response_distribution(spark: SparkSession, store: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per population and response arm, from bounded-size quantile sketches."""
    long = cohort_long(comparison_rows(spark, store)).where(F.col("percentage").isNotNull())
    q = long.groupBy("population", "response").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("population", "response", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def composition_outlier_scores(spark: SparkSession, store: str) -> DataFrame:
    """Robust z-score of each PBMC sample's percentages against its project's median and MAD."""
    t = with_percentages(read_table(spark, store, "treatments")).where(
        (F.col("sample_type") == "PBMC") & (F.col("total_count") > 0)
    )
    t = join_subjects(t, read_table(spark, store, "projects"))
    long = long_percentages_only(t, ["treatment_id", "project"])
    keys = ["project", "population"]
    med = exact_quantiles(long, keys, "percentage", {"med": 0.5}).select(*keys, "med")
    dev = long.join(med, keys).withColumn("_dev", F.abs(F.col("percentage") - F.col("med")))
    mad = exact_quantiles(dev.select(*keys, "_dev"), keys, "_dev", {"mad": 0.5}).select(*keys, "mad")
    scored = dev.join(mad, keys)
    z = F.when(F.col("mad") != 0, (F.col("percentage") - F.col("med")) / (F.lit(1.4826) * F.col("mad")))
    return scored.select("treatment_id", "population", "percentage", z.alias("robust_z"))


COMPOSITION_OUTLIER_SCORES_SQL = f"""
WITH j AS (SELECT t.*, pr.project FROM treatments t JOIN projects pr ON t.subject_id = pr.subject_id
           WHERE t.sample_type = 'PBMC' AND {TOTAL} > 0),
l AS ({' UNION ALL '.join(f"SELECT treatment_id, project, '{p}' AS population, CAST(100.0 AS DOUBLE) * {p} / ({TOTAL}) AS percentage FROM j" for p in POPULATIONS)}),
m AS (SELECT project, population, median(percentage) AS med FROM l GROUP BY ALL),
d AS (SELECT l.*, m.med, abs(l.percentage - m.med) AS dev FROM l JOIN m USING (project, population)),
a AS (SELECT project, population, median(dev) AS mad FROM d GROUP BY ALL)
SELECT treatment_id, population, percentage,
  CASE WHEN mad <> 0 THEN (percentage - med) / (1.4826 * mad) END AS robust_z
FROM d JOIN a USING (project, population)
"""

WELCH_T_AND_DF_SQL = f"""
WITH l AS (SELECT * FROM {LONG_COHORT_SQL} WHERE percentage IS NOT NULL),
m AS (SELECT population,
  count(*) FILTER (WHERE response = 'Responder') AS nr, count(*) FILTER (WHERE response = 'Non-responder') AS nn,
  avg(percentage) FILTER (WHERE response = 'Responder') AS mr, avg(percentage) FILTER (WHERE response = 'Non-responder') AS mn,
  var_samp(percentage) FILTER (WHERE response = 'Responder') AS vr, var_samp(percentage) FILTER (WHERE response = 'Non-responder') AS vn
  FROM l GROUP BY population)
SELECT population, nr AS n_responder, nn AS n_non_responder,
  CASE WHEN nr >= 2 AND nn >= 2 AND (vr > 0 OR vn > 0) THEN (mr - mn) / sqrt(vr / nr + vn / nn) END AS t,
  CASE WHEN nr >= 2 AND nn >= 2 AND (vr > 0 OR vn > 0) THEN
    pow(vr / nr + vn / nn, 2) / (pow(vr / nr, 2) / (nr - 1) + pow(vn / nn, 2) / (nn - 1)) END AS df
FROM m
"""


def bootstrap_gap_interval(
    spark: SparkSession, store: str, replicates: int = 200, level: float = 0.95, seed: int = 17
) -> DataFrame:
    """Percentile bootstrap interval of the responder minus non-responder mean percentage per population.

    A Poisson bootstrap over subjects, as samples of one subject are related: each
    subject gets an independent Poisson(1) weight in each replicate, drawn from a hash
    of the seed, the replicate and the subject, so replicates need no resampling
    shuffle and are reproducible. Samples are first reduced to sums per subject.
    Replicate -1 weighs every subject once and gives the difference itself.
    """
    sums = comparison_rows(spark, store).where(F.col("total_count") > 0).groupBy("subject_id", "response").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"pct_{p}").alias(p) for p in POPULATIONS]
    )
    drawn = sums.select("*", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("replicate"))
    weight = poisson_weight(uniform_hash(F.lit(seed), F.col("replicate"), F.col("subject_id")))
    drawn = drawn.withColumn("_w", F.when(F.col("replicate") < 0, 1).otherwise(weight))

    def arm_mean(population: str, arm: str) -> Column:
        weight = F.when(F.col("response") == arm, F.col("_w"))
        return F.try_divide(F.sum(weight * F.col(population)), F.sum(weight * F.col("_n")))

    gaps = drawn.groupBy("replicate").agg(*[(arm_mean(p, RESPONDER) - arm_mean(p, NON_RESPONDER)).alias(p) for p in POPULATIONS])
    gaps = gaps.unpivot("replicate", list(POPULATIONS), "population", "gap")
    resampled = F.when(F.col("replicate") >= 0, F.col("gap"))
    tail = (1.0 - level) / 2.0
    out = gaps.groupBy("population").agg(
        F.max(F.when(F.col("replicate") < 0, F.col("gap"))).alias("mean_difference"),
        F.percentile(resampled, [tail, 1.0 - tail]).alias("_ci"), F.count(resampled).alias("replicates_used"),
    )
    order = F.array_position(F.array(*[F.lit(p) for p in POPULATIONS]), F.col("population"))
    return out.select(
        "population", "mean_difference", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
        F.lit(level).alias("level"), "replicates_used",
    ).orderBy(order)


def separation(subjects: DataFrame) -> DataFrame:
    """How well each population's value tells ``yes`` subjects from ``no`` subjects, and the best cut-off.

    ``subjects`` has one row per subject with ``response`` and a column per population.
    Subjects are counted per distinct value, and running counts in value order give
    every cut-off's result at once, so no pairs are formed. Cut-offs are compared by
    whole numbers, which makes equal ones exactly equal.
    """
    yes, no = F.count_if(F.col("response") == "yes"), F.count_if(F.col("response") == "no")
    counts = subjects.unpivot("response", list(POPULATIONS), "population", "value").groupBy("population", "value").agg(yes.alias("yes"), no.alias("no"))
    rows = numbered(counts, ["population", "value"])
    rows = with_running_sum(with_running_sum(rows, ["population"], "yes", "yes_to"), ["population"], "no", "no_to")
    totals = counts.groupBy("population").agg(F.sum("yes").alias("n_yes"), F.sum("no").alias("n_no"))
    rows = rows.join(totals, "population")

    def best(picked: Column, spared: Column) -> Column:
        both = picked * F.col("n_no") + spared * F.col("n_yes")
        return F.max(F.struct(both.alias("both"), (-F.col("value")).alias("minus"), picked.alias("picked"), spared.alias("spared")))

    no_below = F.col("no_to") - F.col("no")
    found = rows.groupBy("population", "n_yes", "n_no").agg(
        F.try_divide(F.sum(F.col("yes") * (no_below + F.col("no") / 2)), F.first("n_yes").cast("double") * F.first("n_no")).alias("auc"),
        best(F.col("n_yes") - F.col("yes_to") + F.col("yes"), no_below).alias("high"),
        best(F.col("yes_to"), F.col("n_no") - F.col("no_to")).alias("low"),
    )
    names = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(p).alias("population")) for i, p in enumerate(POPULATIONS)]))
    every = subjects.sparkSession.range(1).select(names.alias("p")).select("p.*")
    chosen = F.when(F.col("auc") >= 0.5, F.col("high")).when(F.col("auc") < 0.5, F.col("low"))
    return every.join(found, "population", "left").withColumn("_best", chosen).orderBy("place").select(
        "population", F.coalesce("n_yes", F.lit(0)).alias("n_yes"), F.coalesce("n_no", F.lit(0)).alias("n_no"), "auc",
        F.when(F.col("auc") >= 0.5, "high").when(F.col("auc") < 0.5, "low").alias("direction"),
        (-F.col("_best.minus")).alias("cutoff"), (F.col("_best.picked") / F.col("n_yes")).alias("sensitivity"),
        (F.col("_best.spared") / F.col("n_no")).alias("specificity"),
    )


def biomarker_cutoffs(spark: SparkSession, store: str) -> DataFrame:
    """Per population, how its baseline percentage alone separates later responders, and the best cut-off."""
    rows = with_percentages(baseline_cohort(spark, store)).where((F.col("total_count") > 0) & F.col("response").isin("yes", "no"))
    return separation(rows.groupBy("subject_id", "response").agg(*[F.avg(f"pct_{p}").alias(p) for p in POPULATIONS]))


BIOMARKER_CUTOFFS_SQL = f"""
WITH b AS (SELECT *, {TOTAL} AS total FROM {BASELINE_COHORT_VIEW} WHERE response IN ('yes', 'no') AND {TOTAL} > 0),
v AS ({' UNION ALL '.join(f"SELECT '{p}' AS population, subject_id, response, avg(CAST(100.0 AS DOUBLE) * {p} / total) AS value FROM b GROUP BY ALL" for p in POPULATIONS)}),
n AS (SELECT p.population, count(v.value) FILTER (WHERE response = 'yes') AS n_yes, count(v.value) FILTER (WHERE response = 'no') AS n_no
      FROM populations p LEFT JOIN v USING (population) GROUP BY ALL),
a AS (SELECT y.population, avg(CASE WHEN y.value > z.value THEN 1.0 WHEN y.value = z.value THEN 0.5 ELSE 0.0 END) AS auc
      FROM v y JOIN v z USING (population) WHERE y.response = 'yes' AND z.response = 'no' GROUP BY ALL),
c AS (SELECT u.population, u.value,
        count(*) FILTER (WHERE v.response = 'yes' AND CASE WHEN auc >= 0.5 THEN v.value >= u.value ELSE v.value <= u.value END) AS hit,
        count(*) FILTER (WHERE v.response = 'no' AND NOT CASE WHEN auc >= 0.5 THEN v.value >= u.value ELSE v.value <= u.value END) AS spared
      FROM (SELECT DISTINCT population, value FROM v) u JOIN a USING (population) JOIN v USING (population) GROUP BY ALL),
r AS (SELECT c.*, n_yes, n_no, row_number() OVER (PARTITION BY population ORDER BY hit * n_no + spared * n_yes DESC, value) AS place
      FROM c JOIN n USING (population))
SELECT n.population, n.n_yes, n.n_no, auc, CASE WHEN auc >= 0.5 THEN 'high' WHEN auc < 0.5 THEN 'low' END AS direction,
  r.value AS cutoff, CAST(hit AS DOUBLE) / r.n_yes AS sensitivity, CAST(spared AS DOUBLE) / r.n_no AS specificity
FROM n LEFT JOIN a USING (population) LEFT JOIN r ON r.population = n.population AND r.place = 1
"""
