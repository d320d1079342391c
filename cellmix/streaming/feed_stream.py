"""Continuous processing of landed files with Structured Streaming.

Landed files are read as a file stream in arrival order, and every job checkpoints
its progress under its ``out`` folder, so a stop at any point followed by a
restart from the same folder neither loses nor duplicates a micro-batch:

- the per-sample summary is a stateless transformation written with the Parquet
  file sink, whose commit log exposes each batch's files exactly once;
- arrival counts (per day and file), baseline counts (per project and subject)
  and the running cohort mean are stateful streaming aggregations whose state
  lives in the state store; each batch's emitted rows are written under its batch
  id (a replay overwrites them) and the answer takes every key's latest value;
- dedup and ingest use ``foreachBatch`` to write each batch's contribution under
  its batch id: first-seen lines, copy counts, appended samples, quarantined rows
  and newly inserted subjects, each checked against earlier batches' output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.functions.composition import percent_of_total
from cellmix.operators.cohort import equals_all
from cellmix.operators.composition import long_counts, with_total
from cellmix.plans.incremental import append_run, not_loaded
from cellmix.presets import (
    BASELINE_COHORT,
    FEED_FIELDS,
    MALE_RESPONDER_COHORT,
    POPULATIONS,
    SUBJECT_ATTRIBUTES,
)
from cellmix.session import materialize, new_work_dir
from cellmix.sources import fs
from cellmix.sources.feed import is_good, typed_rows, without_erased
from cellmix.sources.store import SCHEMAS, committed_runs, new_version, read_table, table_path

ARRIVAL = ["received_at", "src_file", "src_line"]


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed rows under ``path`` (a folder of landed Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["count_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return without_erased(spark, parent, reader.option("pathGlobFilter", name).parquet(parent))
    return without_erased(spark, os.path.dirname(path.rstrip("/")), reader.parquet(path))


def run_available(stream: DataFrame, handle, out: str) -> None:
    """Process everything available now, batch by batch, with the checkpoint under ``out``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{table}/batch={batch_id}")


def read_batches(spark: SparkSession, out: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed contributions to ``table`` (optionally only batches before ``before``)."""
    path = f"{out}/{table}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def _feed_path(store: str) -> str:
    return table_path(store, "count_feed")


def _start(spark, store, out, job):
    return out or new_work_dir(spark, job), _feed_path(store)


# --- dedup of re-delivered lines -------------------------------------------------

_COPY_KEY = list(FEED_FIELDS)
_FIRSTS_SCHEMA = (", ".join(f"{c} string" for c in _COPY_KEY)
                  + ", received_at timestamp, src_file string, src_line bigint")
_COPIES_SCHEMA = (", ".join(f"{c} string" for c in _COPY_KEY)
                  + ", n bigint, first struct<received_at: timestamp, src_file: string, src_line: bigint>")


def _same_line(left: DataFrame, right: DataFrame):
    """Null-safe equality of the fifteen raw fields (usable as join keys)."""
    cond = None
    for c in _COPY_KEY:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def streaming_dedup_samples(spark: SparkSession, store: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop re-delivered lines from the landed stream; one row per distinct line with its number of copies.

    Each micro-batch emits, under ``<out>/firsts``, the lines it is the first to
    deliver (the batch's earliest arrival of a line not emitted by an earlier
    batch), which is the deduplicated stream, and records how many copies of each
    line it saw. The result joins the first arrivals with the summed copies.
    """
    out, feed = _start(spark, store, out, "stream_dedup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(*_COPY_KEY).agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(*ARRIVAL)).alias("first"),
        )
        write_batch(part, out, "copies", batch_id)
        seen = read_batches(spark, out, "firsts", _FIRSTS_SCHEMA, before=batch_id).select(*_COPY_KEY)
        counted = spark.read.parquet(f"{out}/copies/batch={batch_id}")
        fresh = counted.join(seen, _same_line(counted, seen), "left_anti")
        write_batch(fresh.select(*_COPY_KEY, "first.received_at", "first.src_file", "first.src_line"),
                    out, "firsts", batch_id)

    run_available(feed_stream(spark, feed, max_files_per_trigger), handle, out)
    firsts = read_batches(spark, out, "firsts", _FIRSTS_SCHEMA)
    copies = read_batches(spark, out, "copies", _COPIES_SCHEMA).groupBy(*_COPY_KEY).agg(
        F.sum("n").cast("bigint").alias("n_copies"))
    joined = firsts.join(copies, _same_line(firsts, copies))
    return joined.select(firsts["src_file"], firsts["src_line"], firsts["sample"], "n_copies")


# --- arrivals per day ---------------------------------------------------------------

def _utc_day(col):
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def arrivals_by_day(spark: SparkSession, store: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines, distinct files and bad lines per UTC arrival day, kept up to date as files land.

    A stateful streaming aggregation keyed by arrival day and file holds each
    file-day's line and bad-line counts in the state store (one entry per file and
    day, so the state grows with files, not lines). In update mode a micro-batch
    emits the entries it changed, written under its batch id; the answer takes
    each entry's latest value and sums them per day.
    """
    out, feed = _start(spark, store, out, "stream_arrivals")
    typed = typed_rows(feed_stream(spark, feed, max_files_per_trigger)).withColumn("day", _utc_day(F.col("received_at")))
    per_file = typed.groupBy("day", "src_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(~is_good(), 1)).alias("bad_lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "file_days", batch_id)

    query = (
        per_file.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    path = f"{out}/file_days"
    if fs.exists(spark, path):
        updates = spark.read.parquet(path)
    else:
        updates = spark.createDataFrame([], "day date, src_file string, n_lines bigint, bad_lines bigint, batch int")
    latest = updates.groupBy("day", "src_file").agg(
        F.max_by(F.struct("n_lines", "bad_lines"), F.col("batch")).alias("v"))
    return latest.groupBy("day").agg(
        F.sum("v.n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("v.bad_lines").cast("bigint").alias("bad_lines"),
    )


# --- per-sample percentages ----------------------------------------------------------

SUMMARY_COLUMNS = "src_file string, src_line bigint, sample string, total_count bigint, population string, count bigint, percentage double"


def streaming_population_summary(spark: SparkSession, store: str, out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Population percentages of every good landed row, appended as files arrive (once per delivery).

    A stateless transformation written with the Parquet file sink, whose commit log
    makes each micro-batch's files visible exactly once, also after a restart.
    """
    out, feed = _start(spark, store, out, "stream_summary")
    good = typed_rows(feed_stream(spark, feed, max_files_per_trigger)).where(is_good())
    long = long_counts(with_total(good.select("src_file", "src_line", "sample", *POPULATIONS)),
                       ["src_file", "src_line", "sample", "total_count"])
    rows = long.withColumn("percentage", percent_of_total(F.col("count"), F.col("total_count"))).select(
        "src_file", "src_line", "sample", "total_count", "population", "count", "percentage")
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out}/summary")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SUMMARY_COLUMNS).parquet(f"{out}/summary")


# --- running baseline counts -------------------------------------------------------------

def streaming_baseline_counts(spark: SparkSession, store: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Baseline-cohort sample rows and distinct subjects per project over the landed stream.

    A stateful streaming aggregation keyed by project and subject keeps each
    subject's cohort row count in the state store (one entry per subject). In
    update mode a micro-batch emits the entries it changed under its batch id;
    the answer takes each entry's latest count, then sums rows and counts subjects
    per project.
    """
    out, feed = _start(spark, store, out, "stream_baseline")
    rows = typed_rows(feed_stream(spark, feed, max_files_per_trigger)).where(is_good() & equals_all(BASELINE_COHORT))
    per_subject = rows.groupBy("project", "subject").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "subjects", batch_id)

    query = (
        per_subject.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    path = f"{out}/subjects"
    if fs.exists(spark, path):
        updates = spark.read.parquet(path)
    else:
        updates = spark.createDataFrame([], "project string, subject string, n bigint, batch int")
    latest = updates.groupBy("project", "subject").agg(F.max_by("n", "batch").alias("n"))
    return latest.groupBy("project").agg(
        F.sum("n").cast("bigint").alias("sample_count"), F.count(F.lit(1)).alias("subject_count"))


# --- running cohort mean ------------------------------------------------------------------

def streaming_cohort_mean(spark: SparkSession, store: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean B-cell count (two decimals) and size of the male melanoma responders at baseline.

    A stateful streaming aggregation: the running sum and count live in the state
    store, which the checkpoint restores after a restart. Each micro-batch writes
    the complete current result under its batch id; the latest batch is the answer.
    """
    out, feed = _start(spark, store, out, "stream_mean")
    rows = typed_rows(feed_stream(spark, feed, max_files_per_trigger)).where(is_good() & equals_all(MALE_RESPONDER_COHORT))
    running = rows.agg(F.sum("b_cell").alias("s"), F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "running", batch_id)

    query = (
        running.writeStream.outputMode("complete").foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    path = f"{out}/running"
    latest = spark.read.parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], "s bigint, n bigint, batch int")
    last = latest.agg(F.max("batch").alias("_b"))
    current = latest.join(last, latest["batch"] == last["_b"]).select("s", "n")
    total = current.agg(F.max("s").alias("s"), F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("sample_count"))
    return total.select(F.round(F.try_divide(F.col("s").cast("double"), F.col("sample_count")), 2).alias("avg_b_cell"),
                        "sample_count")


# --- ingest into the store -----------------------------------------------------------------

SUBJECT_COLUMNS = ["subject_id", *SUBJECT_ATTRIBUTES]
_SUBJECT_SCHEMA = ("subject_id string, project string, condition string, age bigint, sex string, "
                   "treatment string, response string, received_at timestamp, src_file string, src_line bigint")


def stream_mark(stream: str) -> str:
    """The part of a run's name that tells from which stream it came."""
    return uuid.uuid5(uuid.NAMESPACE_URL, stream).hex


def merge_batch(spark: SparkSession, store: str, typed: DataFrame, merge: str, stream: str, batch_id: int) -> None:
    """Append a batch of the stream named ``stream`` to a merge folder, once however often the batch is run."""
    mark = f"-{stream_mark(stream)}-{batch_id}"
    if not any(run.endswith(mark) for run in committed_runs(spark, merge)):
        append_run(spark, store, typed, merge, new_version() + mark, ARRIVAL)


def streaming_feed_ingest(spark: SparkSession, store: str, out: str | None = None,
                          max_files_per_trigger: int | None = None, merge: str | None = None) -> DataFrame:
    """Ingest landed files as they arrive: append good samples, quarantine bad rows, insert new subjects once.

    A subject not in the store's ``projects`` is inserted from its earliest-arriving
    good row; batches arrive in file-arrival order, so the first batch that holds
    a new subject holds that row, and later batches skip subjects already inserted.
    Returns the inserted subjects. With ``merge``, each batch is also appended there with
    sample keys, without files that are already loaded there; ``merge_folder(store)`` makes
    the store's jobs see it at once.
    """
    out, feed = _start(spark, store, out, "stream_ingest")
    # The subjects stored when the stream first began, so that a restart lists those it has itself merged since.
    if not fs.is_complete(spark, f"{out}/stored_subjects"):
        read_table(spark, store, "projects").select(F.col("subject_id").alias("subject")).write.mode("overwrite").parquet(f"{out}/stored_subjects")
    stored = spark.read.parquet(f"{out}/stored_subjects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file that a merge or another stream has loaded into the same folder is not loaded again.
        # The rows are typed once, not for each table that they go to.
        typed = materialize(typed_rows(not_loaded(spark, batch, merge, stream_mark(out)) if merge else batch))
        good = typed.where(is_good())
        write_batch(good.select(F.col("subject").alias("subject_id"), "sample", "sample_type",
                                "time_from_treatment_start", *POPULATIONS, "src_file", "src_line"),
                    out, "treatments", batch_id)
        write_batch(typed.where(~is_good()), out, "quarantine", batch_id)
        earlier = read_batches(spark, out, "subjects", _SUBJECT_SCHEMA, before=batch_id).select(
            F.col("subject_id").alias("subject"))
        fresh = good.join(stored, "subject", "left_anti").join(earlier, "subject", "left_anti")
        first = fresh.groupBy("subject").agg(F.min(F.struct(*ARRIVAL, *SUBJECT_ATTRIBUTES)).alias("f"))
        write_batch(first.select(
            F.col("subject").alias("subject_id"), *[F.col(f"f.{a}").alias(a) for a in SUBJECT_ATTRIBUTES[:-1]],
            F.coalesce(F.col("f.response"), F.lit("unknown")).alias("response"),
            "f.received_at", "f.src_file", "f.src_line"), out, "subjects", batch_id)
        if merge:
            merge_batch(spark, store, typed, merge, out, batch_id)

    run_available(feed_stream(spark, feed, max_files_per_trigger), handle, out)
    return read_batches(spark, out, "subjects", _SUBJECT_SCHEMA).select(*SUBJECT_COLUMNS)


# Reference SQL (DuckDB): the final result of each stream equals these batch queries.
def _sql():
    from cellmix.plans._sql import PERCENT, long_union
    from cellmix.plans.loading import BAD_REASONS_SQL, FEED_TYPED_READ_SQL

    key = ", ".join(FEED_FIELDS)
    good = f"(SELECT * FROM ({FEED_TYPED_READ_SQL}) t WHERE len({BAD_REASONS_SQL}) = 0)"
    day = "DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER)"
    return {
        "dedup": f"""
SELECT src_file, src_line, sample, n_copies FROM (
  SELECT src_file, src_line, sample, count(*) OVER (PARTITION BY {key}) AS n_copies,
    row_number() OVER (PARTITION BY {key} ORDER BY received_at, src_file, src_line) AS rn FROM count_feed) x
WHERE rn = 1""",
        "arrivals": f"""
SELECT {day} AS day, count(*) AS n_lines, count(DISTINCT src_file) AS n_files,
  count(*) FILTER (WHERE len({BAD_REASONS_SQL}) > 0) AS bad_lines
FROM ({FEED_TYPED_READ_SQL}) t GROUP BY 1""",
        "summary": f"""
WITH g AS (SELECT src_file, src_line, sample, {', '.join(POPULATIONS)}, {' + '.join(POPULATIONS)} AS total_count FROM {good} x)
SELECT src_file, src_line, sample, total_count, population, count, {PERCENT} AS percentage
FROM ({long_union('g', 'src_file, src_line, sample, total_count')}) l""",
        "baseline": f"""
SELECT project, count(*) AS sample_count, count(DISTINCT subject) AS subject_count FROM {good} g
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC' AND time_from_treatment_start = 0
GROUP BY project""",
        "mean": f"""
SELECT CAST(round(CAST(sum(b_cell) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS avg_b_cell, count(*) AS sample_count
FROM {good} g WHERE condition = 'melanoma' AND sex = 'M' AND response = 'yes' AND time_from_treatment_start = 0""",
        "ingest": f"""
SELECT subject AS subject_id, project, condition, age, sex, treatment, coalesce(response, 'unknown') AS response
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY received_at, src_file, src_line) AS rn
      FROM {good} g WHERE subject NOT IN (SELECT subject_id FROM projects)) x WHERE rn = 1""",
    }


_S = _sql()
STREAMING_DEDUP_SAMPLES_SQL = _S["dedup"]
ARRIVALS_BY_DAY_SQL = _S["arrivals"]
STREAMING_POPULATION_SUMMARY_SQL = _S["summary"]
STREAMING_BASELINE_COUNTS_SQL = _S["baseline"]
STREAMING_COHORT_MEAN_SQL = _S["mean"]
STREAMING_FEED_INGEST_SQL = _S["ingest"]
