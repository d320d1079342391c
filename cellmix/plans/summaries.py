"""Subject, cohort and population summaries over the whole store."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmix.operators.cohort import join_subjects
from cellmix.operators.composition import long_percentages_only, with_percentages
from cellmix.plans._sql import TOTAL
from cellmix.presets import POPULATIONS
from cellmix.sources.store import read_table

PCT = [f"pct_{p}" for p in POPULATIONS]
T = "time_from_treatment_start"


def subject_sample_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per subject: sample rows, distinct samples and days, first and last day, and whether it has a baseline."""
    return sample_counts(read_table(spark, store, "treatments"))


def sample_counts(t: DataFrame) -> DataFrame:
    """Samples and days are counted one after the other: counted together, each task would hold every row three times."""
    per_sample = t.groupBy("subject_id", "sample").agg(F.count(F.lit(1)).alias("n")).groupBy("subject_id").agg(
        F.sum("n").alias("n_rows"), F.count("sample").alias("n_samples"))
    per_day = t.select("subject_id", T).distinct().groupBy("subject_id").agg(
        F.count(T).alias("n_timepoints"), F.min(T).alias("first_time"), F.max(T).alias("last_time"), F.bool_or(F.col(T) == 0).alias("has_baseline"))
    # Each subject, null too, has one row on either side.
    both = per_sample.unionByName(per_day, allowMissingColumns=True).groupBy("subject_id")
    return both.agg(*[F.max(c).alias(c) for c in ("n_rows", "n_samples", "n_timepoints", "first_time", "last_time", "has_baseline")])


SUBJECT_SAMPLE_COUNTS_SQL = f"""
SELECT subject_id, count(*) AS n_rows, count(DISTINCT sample) AS n_samples, count(DISTINCT {T}) AS n_timepoints,
  min({T}) AS first_time, max({T}) AS last_time, bool_or({T} = 0) AS has_baseline
FROM treatments GROUP BY subject_id
"""


def subjects_without_baseline(spark: SparkSession, store: str) -> DataFrame:
    """Subjects with stored samples but none at day 0, with their condition and drug."""
    t = read_table(spark, store, "treatments")
    per = t.groupBy("subject_id").agg(
        F.min(T).alias("first_time"), F.count(F.lit(1)).alias("n_rows"), F.bool_or(F.col(T) == 0).alias("_base")
    ).where(~F.col("_base"))
    p = read_table(spark, store, "patients").select("subject_id", "condition", "treatment")
    return per.join(p, "subject_id", "left").select("subject_id", "first_time", "n_rows", "condition", "treatment")


SUBJECTS_WITHOUT_BASELINE_SQL = f"""
SELECT s.subject_id, s.first_time, s.n_rows, p.condition, p.treatment
FROM (SELECT subject_id, min({T}) AS first_time, count(*) AS n_rows FROM treatments GROUP BY subject_id
      HAVING NOT bool_or({T} = 0)) s
LEFT JOIN patients p ON s.subject_id = p.subject_id
"""


def top_subjects_by_samples(spark: SparkSession, store: str, k: int = 20) -> DataFrame:
    """The ``k`` subjects with the most sample rows, ranked 1..k (ties by subject id)."""
    counts = read_table(spark, store, "treatments").groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("subject_id").asc()).limit(k)
    # The window runs over the k rows that survive the top-k step only.
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("subject_id").asc()))
    return top.select(rank.alias("rank"), "subject_id", "n_rows")


TOP_SUBJECTS_BY_SAMPLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, subject_id) AS INTEGER) AS rank, subject_id, n_rows
FROM (SELECT subject_id, count(*) AS n_rows FROM treatments GROUP BY subject_id) s
ORDER BY n_rows DESC, subject_id LIMIT 20
"""

_CUBE_DIMS = ["condition", "treatment", "sample_type", T]


def _subtotals_of(cell: Column) -> Column:
    """The subtotals that a combination of the dimensions counts in; bits of ``level`` tell which dimensions are left out."""
    n = len(_CUBE_DIMS)
    return F.array(*[
        F.struct(*[F.when(F.lit(not level >> (n - 1 - i) & 1), cell[d]).alias(d) for i, d in enumerate(_CUBE_DIMS)], F.lit(level).alias("level"))
        for level in range(2**n)])


def cohort_size_cube(spark: SparkSession, store: str) -> DataFrame:
    """Sample rows and distinct subjects for every combination of the four cohort dimensions, with subtotals.

    Samples are counted per subject, type and day before the join, so a subject
    with very many samples is a few rows in it. Subjects with the same set of
    combinations are counted together before the set is spread over the subtotals, so
    no subject is shuffled once per subtotal. A zero row stands in for the grand total of an empty store.
    """
    counts = read_table(spark, store, "treatments").groupBy("subject_id", "sample_type", T).agg(F.count(F.lit(1)).alias("_rows"))
    p = read_table(spark, store, "patients").select("subject_id", "condition", "treatment")
    joined = join_subjects(counts, p)
    zero_count = F.lit(0).cast("bigint")
    cube = joined.groupBy(*_CUBE_DIMS).agg(F.sum("_rows").alias("_rows")).cube(*_CUBE_DIMS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    ).select(*_CUBE_DIMS, "level", "n_rows", zero_count.alias("n_subjects"))
    sets = joined.groupBy("subject_id").agg(F.sort_array(F.collect_set(F.struct(*_CUBE_DIMS))).alias("_set")).groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    subtotals = F.array_distinct(F.flatten(F.transform("_set", _subtotals_of)))
    subjects = sets.select("_n", F.inline(subtotals)).groupBy(*_CUBE_DIMS, "level").agg(F.sum("_n").alias("n_subjects")).select(
        *_CUBE_DIMS, "level", zero_count.alias("n_rows"), "n_subjects")
    zero = spark.range(1).select(
        *[F.lit(None).cast(cube.schema[c].dataType).alias(c) for c in _CUBE_DIMS],
        F.lit(15).alias("level"), F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_subjects"))
    return cube.unionByName(subjects).unionByName(zero).groupBy(*_CUBE_DIMS, "level").agg(
        F.max("n_rows").alias("n_rows"), F.max("n_subjects").alias("n_subjects"))


COHORT_SIZE_CUBE_SQL = f"""
SELECT condition, treatment, sample_type, {T}, CAST(GROUPING(condition, treatment, sample_type, {T}) AS INTEGER) AS level,
  count(*) AS n_rows, count(DISTINCT t.subject_id) AS n_subjects
FROM treatments t JOIN patients p ON t.subject_id = p.subject_id
GROUP BY CUBE (condition, treatment, sample_type, {T})
"""


def response_rate_by_project(spark: SparkSession, store: str) -> DataFrame:
    """Share of responders among assessed melanoma patients on miraclib, per project."""
    p = read_table(spark, store, "patients").where(
        (F.col("condition") == "melanoma") & (F.col("treatment") == "miraclib")
    )
    joined = join_subjects(p, read_table(spark, store, "projects"))
    r = F.col("response")
    out = joined.groupBy("project").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(r == "yes").alias("responders"),
        F.count_if(r == "no").alias("non_responders"),
        F.count_if(~r.isin("yes", "no")).alias("unassessed"),
    )
    return out.withColumn(
        "responder_rate",
        F.try_divide(F.col("responders").cast("double"), F.col("responders") + F.col("non_responders")),
    )


RESPONSE_RATE_BY_PROJECT_SQL = """
SELECT project, subjects, responders, non_responders, unassessed,
  CAST(responders AS DOUBLE) / NULLIF(responders + non_responders, 0) AS responder_rate
FROM (SELECT pr.project, count(*) AS subjects, count(*) FILTER (WHERE p.response = 'yes') AS responders,
        count(*) FILTER (WHERE p.response = 'no') AS non_responders,
        count(*) FILTER (WHERE p.response NOT IN ('yes', 'no')) AS unassessed
      FROM patients p JOIN projects pr ON p.subject_id = pr.subject_id
      WHERE p.condition = 'melanoma' AND p.treatment = 'miraclib' GROUP BY pr.project) x
"""


def _positive_rows(spark: SparkSession, store: str) -> DataFrame:
    """Stored sample rows with a positive total and their five ``pct_`` columns."""
    t = with_percentages(read_table(spark, store, "treatments"))
    return t.where(F.col("total_count") > 0)


def age_band_composition(spark: SparkSession, store: str) -> DataFrame:
    """Mean population percentage per ten-year age band of the subject, over all stored samples."""
    t = _positive_rows(spark, store).select("subject_id", *PCT)
    p = read_table(spark, store, "patients").select("subject_id", (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band"))
    long = long_percentages_only(join_subjects(t, p), ["age_band", "subject_id"])
    return long.groupBy("age_band", "population").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("percentage").alias("mean_percentage"),
        F.count_distinct("subject_id").alias("n_subjects"),
    )


def _long_all(source: str = "treatments", extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{p}' AS population, CAST(100.0 AS DOUBLE) * {p} / ({TOTAL}) AS percentage FROM {source} WHERE {TOTAL} > 0"
        for p in POPULATIONS
    )


AGE_BAND_COMPOSITION_SQL = f"""
WITH j AS (SELECT t.*, CAST(floor(p.age / 10) * 10 AS BIGINT) AS age_band FROM treatments t JOIN patients p ON t.subject_id = p.subject_id)
SELECT age_band, population, count(*) AS n, avg(percentage) AS mean_percentage, count(DISTINCT subject_id) AS n_subjects
FROM ({_long_all('j', 'age_band, subject_id, ')}) l GROUP BY age_band, population
"""

PAIRS = list(combinations(POPULATIONS, 2))


def population_correlation(spark: SparkSession, store: str) -> DataFrame:
    """Pearson correlation of every pair of population percentages, in one aggregation pass."""
    rows = _positive_rows(spark, store)
    stats = []
    for a, b in PAIRS:
        x, y = F.col(f"pct_{a}"), F.col(f"pct_{b}")
        stats += [F.corr(x, y).alias(f"_c_{a}_{b}"), F.var_samp(x).alias(f"_vx_{a}_{b}"), F.var_samp(y).alias(f"_vy_{a}_{b}")]
    one = rows.agg(F.count(F.lit(1)).alias("n"), *stats)
    entries = F.array(*[
        F.struct(F.lit(a).alias("population_a"), F.lit(b).alias("population_b"),
                 F.when((F.col(f"_vx_{a}_{b}") > 0) & (F.col(f"_vy_{a}_{b}") > 0), F.col(f"_c_{a}_{b}")).alias("correlation"))
        for a, b in PAIRS
    ])
    return one.select("n", F.explode(entries).alias("e")).select("e.population_a", "e.population_b", "n", "e.correlation")


POPULATION_CORRELATION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS population_a, '{b}' AS population_b, count(*) AS n,
  CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT CAST(100.0 AS DOUBLE) * {a} / ({TOTAL}) AS x, CAST(100.0 AS DOUBLE) * {b} / ({TOTAL}) AS y FROM treatments WHERE {TOTAL} > 0) t"""
    for a, b in PAIRS
)

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_population_quantiles(spark: SparkSession, store: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each population's percentage (rank error at most n / accuracy), with exact n."""
    long = long_percentages_only(_positive_rows(spark, store), [])
    per = long.groupBy("population").agg(
        F.count("percentage").alias("n"),
        F.percentile_approx("percentage", DECILES, accuracy).alias("_values"),
    )
    probs = F.array(*[F.lit(q) for q in DECILES])
    return per.select("population", "n", F.arrays_zip(probs.alias("quantile"), F.col("_values").alias("value")).alias("_z")).select(
        "population", F.explode("_z").alias("z"), "n"
    ).select("population", F.col("z.quantile").alias("quantile"), "n", F.col("z.value").alias("value"))


def approx_distinct_subjects(spark: SparkSession, store: str) -> DataFrame:
    """Sample rows and distinct subjects per project and drug.

    Samples are counted per subject before the joins, so a subject with very many
    samples is one row in them, and a group's subjects are counted by one plain
    aggregation whatever the group's size. The counts are exact.
    """
    counts = read_table(spark, store, "treatments").groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
    drugs = read_table(spark, store, "patients").select("subject_id", "treatment")
    keys = ["project", "treatment"]
    rows = join_subjects(join_subjects(counts, drugs), read_table(spark, store, "projects"))
    subjects = rows.groupBy(*keys, "subject_id").agg(F.sum("n_rows").alias("n_rows"))
    return subjects.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.count("subject_id").alias("subject_estimate"))


def stratified_sample(spark: SparkSession, store: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each stored sample row kept independently with probability ``fraction``, reproducibly by ``seed``.

    The draw is a hash of the seed and the row's key, so it does not depend on how
    the table is split into partitions or on the order rows arrive in.
    """
    t = read_table(spark, store, "treatments")
    j = join_subjects(t, read_table(spark, store, "projects"))
    draw = F.xxhash64(F.lit(seed), F.col("treatment_id"), F.col("sample")).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return j.where(draw < fraction).select(
        "treatment_id", "subject_id", "project", "sample", "sample_type", T, *POPULATIONS
    )


def box_stats_by_project(spark: SparkSession, store: str) -> DataFrame:
    """Box-plot statistics of each population's percentage per project, over all stored samples.

    A few projects hold a large share of the rows; the quartiles come from the
    range-partitioned ranks of :mod:`cellmix.operators.quantiles`, so a large
    project is spread over many tasks.
    """
    from cellmix.operators.quantiles import box_stats

    t = with_percentages(read_table(spark, store, "treatments")).select("subject_id", *PCT)
    j = join_subjects(t, read_table(spark, store, "projects"))
    long = long_percentages_only(j, ["project"])
    return box_stats(long, ["project", "population"], "percentage")


BOX_STATS_BY_PROJECT_SQL = f"""
WITH v AS (
  SELECT * FROM ({_long_all('(SELECT t.*, pr.project FROM treatments t JOIN projects pr ON t.subject_id = pr.subject_id)', 'project, ')}) l),
q AS (SELECT project, population, count(*) AS n, quantile_cont(percentage, 0.25) AS q1,
        quantile_cont(percentage, 0.5) AS median, quantile_cont(percentage, 0.75) AS q3 FROM v GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.project, f.population, f.n, f.q1, f.median, f.q3,
  least(min(CASE WHEN v.percentage >= f.lo THEN v.percentage END), f.q1) AS whisker_low,
  greatest(max(CASE WHEN v.percentage <= f.hi THEN v.percentage END), f.q3) AS whisker_high,
  CAST(sum(CASE WHEN v.percentage < f.lo OR v.percentage > f.hi THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM f JOIN v ON v.project = f.project AND v.population = f.population
GROUP BY f.project, f.population, f.n, f.q1, f.median, f.q3
"""


def sample_type_composition(spark: SparkSession, store: str) -> DataFrame:
    """Mean and spread of each population's percentage per sample type and condition.

    Compares compartments (PBMC, whole blood, tumour) within each diagnosis over
    all stored sample rows with a positive total; values are exact text, so
    case variants stay separate groups.
    """
    t = _positive_rows(spark, store).select("subject_id", "sample_type", *PCT)
    p = read_table(spark, store, "patients").select("subject_id", "condition")
    long = long_percentages_only(join_subjects(t, p), ["sample_type", "condition", "subject_id"])
    return long.groupBy("sample_type", "condition", "population").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("subject_id").alias("n_subjects"),
        F.avg("percentage").alias("mean_percentage"),
        F.stddev_samp("percentage").alias("std_percentage"),
    )


SAMPLE_TYPE_COMPOSITION_SQL = f"""
WITH j AS (SELECT t.*, p.condition FROM treatments t JOIN patients p ON t.subject_id = p.subject_id)
SELECT sample_type, condition, population, count(*) AS n, count(DISTINCT subject_id) AS n_subjects,
  avg(percentage) AS mean_percentage, stddev_samp(percentage) AS std_percentage
FROM ({_long_all('j', 'sample_type, condition, subject_id, ')}) l GROUP BY sample_type, condition, population
"""
