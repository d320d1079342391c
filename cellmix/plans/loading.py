"""Loading jobs: typing the landed feed, quarantining bad rows, and building the store.

Every job reads the landed rows (``count_feed``) next to a store; jobs that write
take an output folder and default to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmix.operators.normalize import FILE_ORDER, dense_keys, first_rows, fill_response, split_rows, violation_counts
from cellmix import presets
from cellmix.presets import SUBJECT_ATTRIBUTES
from cellmix.session import materialize, new_work_dir
from cellmix.sources import fs
from cellmix.sources.feed import is_good, read_feed, typed_rows, with_reasons
from cellmix.sources.sinks import write_tables
from cellmix.sources.store import STORE_TABLES, committed_runs, merge_folder, read_table, resolve_table


def _typed(spark: SparkSession, store: str) -> DataFrame:
    return typed_rows(read_feed(spark, store))


def feed_typed_read(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows with typed columns: NA tokens nulled, numbers as longs, unparsable fields in ``invalid``."""
    return _typed(spark, store)


def bad_rows(typed: DataFrame) -> DataFrame:
    return with_reasons(typed).where(F.size("reasons") > 0)


def quarantine_bad_rows(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write the landed rows unfit to load, with the failing field names, as a quarantine table."""
    path = out or f"{new_work_dir(spark, 'quarantine')}/quarantine.parquet"
    bad_rows(_typed(spark, store)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("src_file", "src_line", "reasons")


def subject_first_rows(spark: SparkSession, store: str) -> DataFrame:
    """Each subject's first landed row in file order, taken whole, with a missing response as unknown."""
    typed = _typed(spark, store).where(F.col("subject").isNotNull())
    firsts = first_rows(typed)
    return firsts.select(
        F.col("subject").alias("subject_id"), "project", "condition", "age", "sex", "treatment",
        fill_response(F.col("response")).alias("response"), "src_file", "src_line",
    )


def subject_conflicts(spark: SparkSession, store: str) -> DataFrame:
    """Subjects whose landed rows disagree on an attribute: distinct values (null counts), rows, first value."""
    return conflicts(_typed(spark, store).where(F.col("subject").isNotNull()))


def conflicts(typed: DataFrame) -> DataFrame:
    """Per subject and attribute on which its typed rows disagree: distinct values, rows and the first value.

    Rows are first collapsed to one per subject and set of attribute values, however often the subject landed.
    Its least and greatest values tell on what it disagrees, and only those values are counted.
    """
    seen = materialize(typed.groupBy("subject", *SUBJECT_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*FILE_ORDER)).alias("_at")))
    differ = [F.when(F.min(F.struct(a)) != F.max(F.struct(a)), F.lit(a)) for a in SUBJECT_ATTRIBUTES]
    per_subject = seen.groupBy("subject").agg(
        F.sum("_rows").alias("n_rows"), F.min(F.struct("_at", *SUBJECT_ATTRIBUTES)).alias("_first"), F.array(*differ).alias("_differ"))
    found = materialize(per_subject.withColumn("_differ", F.filter("_differ", lambda a: a.isNotNull())).where(F.size("_differ") > 0))

    def values(of: str) -> Column:
        """The name and value of each attribute in dispute."""
        every = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(f"{of}{a}").cast("string").alias("value")) for a in SUBJECT_ATTRIBUTES])
        return F.inline(F.filter(every, lambda e: F.array_contains("_differ", e["column_name"])))

    # The subjects in dispute are hashed, as one may have landed with very many sets of values.
    disputed = seen.join(found.select("subject", "_differ").hint("shuffle_hash"), "subject").select("subject", values("")).distinct()
    counts = disputed.groupBy("subject", "column_name").agg(F.count(F.lit(1)).alias("n_values"))
    firsts = found.select("subject", "n_rows", values("_first.")).withColumnRenamed("value", "first_value")
    return firsts.join(counts, ["subject", "column_name"]).select("subject", "column_name", "n_values", "n_rows", "first_value")


def dense_surrogate_keys(spark: SparkSession, store: str) -> DataFrame:
    """Dense generated keys in file order: ``treatment_id`` per landed row, ``patient_id`` per subject."""
    typed = _typed(spark, store).where(F.col("subject").isNotNull()).select(*FILE_ORDER, "subject")
    return dense_keys(typed).select("src_file", "src_line", "treatment_id", "patient_id")


_LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("violations", T.LongType()), T.StructField("status", T.StringType()),
])


def normalize_into(spark: SparkSession, typed: DataFrame, out: str) -> DataFrame:
    """Split, validate, and write all three tables into ``out`` only if no row breaks a rule."""
    runs = committed_runs(spark, merge_folder(out))
    tables = split_rows(typed)
    counts = violation_counts(tables)
    ok = all(bad == 0 for _, bad in counts.values())
    if ok:
        write_tables(spark, tables, out, runs, typed.select("src_file"))
    status = "written" if ok else "rejected"
    return spark.createDataFrame(
        [(name, counts[name][0], counts[name][1], status) for name in STORE_TABLES], _LOAD_SCHEMA
    )


def normalize_load(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Full refresh from the landed rows: validate projects, patients and treatments, write them only if all pass."""
    return normalize_into(spark, _typed(spark, store), out or new_work_dir(spark, "store"))


def load_if_absent(spark: SparkSession, store: str, feed_store: str | None = None) -> DataFrame:
    """Use the store's tables when all three are complete; otherwise run the full load into ``store``."""
    complete = all(fs.is_complete(spark, resolve_table(spark, store, n)[0]) for n in STORE_TABLES)
    if complete:
        rows = [(n, "kept", read_table(spark, store, n).count()) for n in STORE_TABLES]
    else:
        result = normalize_into(spark, _typed(spark, feed_store or store), store).collect()
        rows = [(r["table_name"], "loaded" if r["status"] == "written" else "rejected", r["rows"]) for r in result]
    return spark.createDataFrame(rows, "table_name string, action string, rows bigint")


def quarantine_load(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Full refresh from the good landed rows only; bad rows go to a quarantine table with their reasons."""
    target = out or new_work_dir(spark, "store")
    runs = committed_runs(spark, merge_folder(target))
    typed = with_reasons(_typed(spark, store))
    good = typed.where(F.size("reasons") == 0).drop("reasons")
    tables = split_rows(good)
    tables["quarantine"] = typed.where(F.size("reasons") > 0)
    written = write_tables(spark, tables, target, runs, typed.select("src_file"))
    rows = [(n, spark.read.parquet(written[n]).count()) for n in tables]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def file_load_audit(spark: SparkSession, store: str) -> DataFrame:
    """Per landed file: lines, first and last arrival, bad lines, distinct subjects and samples."""
    typed = _typed(spark, store)
    return typed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("received_at").alias("received_first"),
        F.max("received_at").alias("received_last"),
        F.count(F.when(~is_good(), 1)).alias("bad_lines"),
        F.count_distinct("subject").alias("n_subjects"),
        F.count_distinct("sample").alias("n_samples"),
    )


# Reference SQL (DuckDB) for the typed reading and the jobs built on it.
_NA = ", ".join("'" + t + "'" for t in presets.NA_TOKENS)


def _text_sql(f: str) -> str:
    return f"CASE WHEN {f} IN ({_NA}) THEN NULL ELSE {f} END AS {f}"


def _num_ok(f: str) -> str:
    return f"regexp_full_match(trim({f}, ' '), '-?[0-9]+(\\.0*)?')"


def _num_value(f: str) -> str:
    return f"TRY_CAST(regexp_extract(trim({f}, ' '), '^(-?[0-9]+)', 1) AS BIGINT)"


def _num_sql(f: str) -> str:
    return f"CASE WHEN {f} IS NULL OR {f} IN ({_NA}) THEN NULL WHEN {_num_ok(f)} THEN {_num_value(f)} END AS {f}"


def _num_bad(f: str) -> str:
    return (f"CASE WHEN {f} IS NOT NULL AND {f} NOT IN ({_NA}) AND "
            f"({_num_value(f)} IS NULL OR NOT {_num_ok(f)}) THEN '{f}' END")



FEED_TYPED_READ_SQL = f"""
SELECT src_file, src_line, received_at,
  {', '.join(_text_sql(f) if f in presets.FEED_TEXT_FIELDS else _num_sql(f) for f in presets.FEED_FIELDS)},
  list_filter([{', '.join(_num_bad(f) for f in presets.FEED_NUMERIC_FIELDS)}], lambda x: x IS NOT NULL) AS invalid
FROM count_feed
"""

BAD_REASONS_SQL = "list_filter([" + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in presets.REQUIRED_FEED_FIELDS) + "], lambda x: x IS NOT NULL)"

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT src_file, src_line, reasons FROM (SELECT src_file, src_line, {BAD_REASONS_SQL} AS reasons FROM ({FEED_TYPED_READ_SQL}) t) q
WHERE len(reasons) > 0
"""

_FIRST = f"""
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY src_file, src_line) AS rn
  FROM ({FEED_TYPED_READ_SQL}) t) x WHERE rn = 1)
"""

SUBJECT_FIRST_ROWS_SQL = f"""
SELECT subject AS subject_id, project, condition, age, sex, treatment, coalesce(response, 'unknown') AS response,
  src_file, src_line FROM {_FIRST} f WHERE subject IS NOT NULL
"""

SUBJECT_CONFLICTS_SQL = f"""
WITH t AS (SELECT * FROM ({FEED_TYPED_READ_SQL}) x WHERE subject IS NOT NULL),
n AS (SELECT subject, count(*) AS n_rows,
  {', '.join(f"count(DISTINCT coalesce(CAST({a} AS VARCHAR), chr(0))) AS n_{a}" for a in presets.SUBJECT_ATTRIBUTES)}
  FROM t GROUP BY subject),
f AS (SELECT * FROM {_FIRST} y WHERE subject IS NOT NULL),
l AS ({' UNION ALL '.join(f"SELECT n.subject, '{a}' AS column_name, n_{a} AS n_values, n_rows, CAST(f.{a} AS VARCHAR) AS first_value FROM n JOIN f ON n.subject = f.subject" for a in presets.SUBJECT_ATTRIBUTES)})
SELECT * FROM l WHERE n_values > 1
"""

DENSE_SURROGATE_KEYS_SQL = f"""
WITH r AS (SELECT src_file, src_line, subject, row_number() OVER (ORDER BY src_file, src_line) AS treatment_id
           FROM ({FEED_TYPED_READ_SQL}) t WHERE subject IS NOT NULL),
f AS (SELECT subject, min(treatment_id) AS first_tid FROM r GROUP BY subject),
p AS (SELECT subject, row_number() OVER (ORDER BY first_tid) AS patient_id FROM f)
SELECT r.src_file, r.src_line, r.treatment_id, p.patient_id FROM r JOIN p ON r.subject = p.subject
"""

_T_NULL = " OR ".join(f"{c} IS NULL" for c in ["subject", "sample", "sample_type", "time_from_treatment_start", *presets.POPULATIONS])

NORMALIZE_LOAD_SQL = f"""
WITH t AS ({FEED_TYPED_READ_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY src_file, src_line) AS rn FROM t) x WHERE rn = 1),
c AS (
  SELECT 'projects' AS table_name, count(*) AS rows, count(*) FILTER (WHERE subject IS NULL OR project IS NULL) AS violations FROM f
  UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE subject IS NULL OR condition IS NULL OR age IS NULL OR sex IS NULL OR treatment IS NULL) FROM f
  UNION ALL SELECT 'treatments', count(*), count(*) FILTER (WHERE {_T_NULL}) FROM t)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(violations AS BIGINT) AS violations,
  CASE WHEN (SELECT sum(violations) FROM c) = 0 THEN 'written' ELSE 'rejected' END AS status FROM c
"""

LOAD_IF_ABSENT_SQL = """
SELECT 'projects' AS table_name, 'kept' AS action, count(*) AS rows FROM projects
UNION ALL SELECT 'patients', 'kept', count(*) FROM patients
UNION ALL SELECT 'treatments', 'kept', count(*) FROM treatments
"""

QUARANTINE_LOAD_SQL = f"""
WITH q AS (SELECT *, {BAD_REASONS_SQL} AS reasons FROM ({FEED_TYPED_READ_SQL}) t)
SELECT 'projects' AS table_name, count(DISTINCT subject) AS rows_written FROM q WHERE len(reasons) = 0
UNION ALL SELECT 'patients', count(DISTINCT subject) FROM q WHERE len(reasons) = 0
UNION ALL SELECT 'treatments', count(*) FROM q WHERE len(reasons) = 0
UNION ALL SELECT 'quarantine', count(*) FROM q WHERE len(reasons) > 0
"""

FILE_LOAD_AUDIT_SQL = f"""
SELECT src_file, count(*) AS n_lines, min(received_at) AS received_first, max(received_at) AS received_last,
  count(*) FILTER (WHERE len({BAD_REASONS_SQL}) > 0) AS bad_lines,
  count(DISTINCT subject) AS n_subjects, count(DISTINCT sample) AS n_samples
FROM ({FEED_TYPED_READ_SQL}) t GROUP BY src_file
"""
