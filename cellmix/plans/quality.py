"""Data-quality reports over the landed feed and the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.presets import FEED_FIELDS, POPULATIONS
from cellmix.sources.feed import read_feed, typed_rows
from cellmix.sources.store import SCHEMAS, STORE_TABLES, read_table
from cellmix.plans._sql import TOTAL
from cellmix.plans.loading import FEED_TYPED_READ_SQL


def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: nulls in it and the table's rows, from a single aggregation."""
    one = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["_total"], cols, "column_name", "null_rows")
    return long.select(F.lit(table).alias("table_name"), "column_name", "null_rows", F.col("_total").alias("total_rows"))


def _columns(name: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in SCHEMAS[name].split(",")]


def not_null_violations(spark: SparkSession, store: str) -> DataFrame:
    """Missing values per column of the landed feed (after typing) and of each stored table."""
    parts = [null_counts(typed_rows(read_feed(spark, store)), "count_feed", list(FEED_FIELDS))]
    parts += [null_counts(read_table(spark, store, n), n, _columns(n)) for n in STORE_TABLES]
    return reduce(DataFrame.unionByName, parts)


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [f"SELECT 'count_feed' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows FROM ({FEED_TYPED_READ_SQL}) t{i}"
     for i, c in enumerate(FEED_FIELDS)]
    + [f"SELECT '{n}', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FROM {n}"
       for n in STORE_TABLES for c in _columns(n)]
)

KEYS = [("projects", "subject_id"), ("patients", "patient_id"), ("patients", "subject_id"),
        ("treatments", "treatment_id"), ("treatments", "sample")]


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return counted.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
                          F.col(key).cast("string").alias("key_value"), "n_rows")


def duplicate_key_report(spark: SparkSession, store: str) -> DataFrame:
    """Key values held by more than one row where a table expects one row per key."""
    return reduce(DataFrame.unionByName, [repeated_keys(read_table(spark, store, t), t, k) for t, k in KEYS])


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {t} GROUP BY {k} HAVING count(*) > 1"
    for t, k in KEYS
)


def orphans(child: DataFrame, parent: DataFrame, table: str) -> DataFrame:
    missing = child.select("subject_id").join(parent.select("subject_id"), "subject_id", "left_anti")
    return missing.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), "subject_id", "n_rows"
    )


def orphan_rows(spark: SparkSession, store: str) -> DataFrame:
    """Stored rows whose subject has no projects row (a null subject is an orphan too)."""
    projects = read_table(spark, store, "projects")
    return orphans(read_table(spark, store, "patients"), projects, "patients").unionByName(
        orphans(read_table(spark, store, "treatments"), projects, "treatments")
    )


ORPHAN_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, c.subject_id, count(*) AS n_rows FROM {t} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.subject_id = c.subject_id) GROUP BY c.subject_id"
    for t in ("patients", "treatments")
)

_VERSION_COLS = ["subject_id", "sample_type", "time_from_treatment_start", *POPULATIONS]


def repeated_sample_rows(spark: SparkSession, store: str) -> DataFrame:
    """Samples stored more than once: copies, distinct versions, first key and subjects."""
    t = read_table(spark, store, "treatments")
    return t.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*_VERSION_COLS)).alias("n_versions"),
        F.min("treatment_id").alias("first_treatment_id"),
        F.count_distinct("subject_id").alias("subjects"),
    ).where(F.col("n_rows") > 1)


REPEATED_SAMPLE_ROWS_SQL = f"""
SELECT sample, count(*) AS n_rows, count(DISTINCT ({', '.join(_VERSION_COLS)})) AS n_versions,
  min(treatment_id) AS first_treatment_id, count(DISTINCT subject_id) AS subjects
FROM treatments GROUP BY sample HAVING count(*) > 1
"""


def project_quality_scorecard(spark: SparkSession, store: str) -> DataFrame:
    """Per project: subjects, samples and counts of data-quality problems in the store."""
    t = read_table(spark, store, "treatments")
    copies = t.groupBy("sample").agg(F.count(F.lit(1)).alias("_copies"))
    total = reduce(lambda a, b: a + b, [F.col(p) for p in POPULATIONS])
    per_subject = t.join(copies, "sample").groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_samples"),
        F.count_if(total == 0).alias("_zero"),
        F.count_if(F.col("_copies") > 1).alias("_repeated"),
        F.bool_or(F.col("time_from_treatment_start") == 0).alias("_baseline"),
    )
    subjects = read_table(spark, store, "projects").join(
        read_table(spark, store, "patients").select("subject_id", "response"), "subject_id", "left"
    ).join(per_subject, "subject_id", "left")
    r = F.col("response")
    return subjects.groupBy("project").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.coalesce(F.sum("_samples"), F.lit(0)).cast("bigint").alias("samples"),
        F.coalesce(F.sum("_zero"), F.lit(0)).cast("bigint").alias("zero_total"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(r == "unknown").alias("unknown_response"),
        F.count_if(~r.isin("yes", "no", "unknown")).alias("other_response"),
        F.count_if(F.col("_samples").isNotNull() & ~F.col("_baseline")).alias("no_baseline"),
    )


PROJECT_QUALITY_SCORECARD_SQL = f"""
WITH c AS (SELECT sample, count(*) AS copies FROM treatments GROUP BY sample),
s AS (SELECT t.subject_id, count(*) AS samples, count(*) FILTER (WHERE {TOTAL} = 0) AS zero,
        count(*) FILTER (WHERE c.copies > 1) AS repeated, bool_or(time_from_treatment_start = 0) AS baseline
      FROM treatments t JOIN c ON t.sample = c.sample GROUP BY t.subject_id)
SELECT pr.project, count(*) AS subjects, CAST(coalesce(sum(s.samples), 0) AS BIGINT) AS samples,
  CAST(coalesce(sum(s.zero), 0) AS BIGINT) AS zero_total, CAST(coalesce(sum(s.repeated), 0) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE p.response = 'unknown') AS unknown_response,
  count(*) FILTER (WHERE p.response NOT IN ('yes', 'no', 'unknown')) AS other_response,
  count(*) FILTER (WHERE s.samples IS NOT NULL AND NOT s.baseline) AS no_baseline
FROM projects pr LEFT JOIN patients p ON pr.subject_id = p.subject_id LEFT JOIN s ON pr.subject_id = s.subject_id
GROUP BY pr.project
"""


def _utc_week_start(ts):
    """Monday of the UTC week of a timestamp, independent of the session time zone (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def donor_control_chart(spark: SparkSession, store: str) -> DataFrame:
    """The reference donor's composition per site folder and arrival week, against its overall mean.

    The donor is measured in every run, so a shift in its composition points at
    the lab, not the study. Good landed rows of the donor (exact id) are grouped by
    the folder of their file and the Monday of their UTC arrival week; each group
    reports the mean percentage per population, its difference from the donor's
    mean over all runs, and that difference in units of the donor's overall
    standard deviation. The donor holds a large share of all rows, so both
    aggregations combine map-side and the overall statistics (five rows) are
    joined by population.
    """
    from cellmix.operators.composition import long_percentages
    from cellmix.presets import REFERENCE_DONOR
    from cellmix.sources.feed import is_good

    typed = typed_rows(read_feed(spark, store)).where(is_good() & (F.col("subject") == REFERENCE_DONOR))
    rows = typed.select(
        F.regexp_extract("src_file", r"^(.*/)", 1).alias("site"),
        _utc_week_start(F.col("received_at")).alias("week_start"),
        *POPULATIONS,
    )
    long = long_percentages(rows, ["site", "week_start"]).where(F.col("percentage").isNotNull())
    overall = long.groupBy("population").agg(
        F.avg("percentage").alias("overall_mean"), F.stddev_samp("percentage").alias("_sd"))
    groups = long.groupBy("site", "week_start", "population").agg(
        F.count(F.lit(1)).alias("n"), F.avg("percentage").alias("mean_percentage"))
    out = groups.join(overall, "population")
    diff = F.col("mean_percentage") - F.col("overall_mean")
    return out.select(
        "site", "week_start", "population", "n", "mean_percentage", "overall_mean",
        diff.alias("deviation"), F.try_divide(diff, F.col("_sd")).alias("deviation_sd"),
    )


def _donor_sql() -> str:
    from cellmix.plans._sql import PERCENT, long_union
    from cellmix.plans.loading import BAD_REASONS_SQL
    from cellmix.presets import REFERENCE_DONOR

    return f"""
WITH g AS (SELECT regexp_extract(src_file, '^(.*/)', 1) AS site,
             CAST(date_trunc('week', received_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
             {', '.join(POPULATIONS)}, {' + '.join(POPULATIONS)} AS total_count
           FROM ({FEED_TYPED_READ_SQL}) t WHERE len({BAD_REASONS_SQL}) = 0 AND subject = '{REFERENCE_DONOR}'),
l AS (SELECT site, week_start, population, {PERCENT} AS percentage
      FROM ({long_union('g', 'site, week_start, total_count')}) u),
v AS (SELECT * FROM l WHERE percentage IS NOT NULL),
o AS (SELECT population, avg(percentage) AS overall_mean, stddev_samp(percentage) AS sd FROM v GROUP BY population),
m AS (SELECT site, week_start, population, count(*) AS n, avg(percentage) AS mean_percentage FROM v GROUP BY ALL)
SELECT m.site, m.week_start, m.population, m.n, m.mean_percentage, o.overall_mean,
  m.mean_percentage - o.overall_mean AS deviation,
  (m.mean_percentage - o.overall_mean) / NULLIF(o.sd, 0) AS deviation_sd
FROM m JOIN o ON m.population = o.population
"""


DONOR_CONTROL_CHART_SQL = _donor_sql()
