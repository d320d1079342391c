"""Taking data out of the store again: files that were sent anew, and subjects who withdrew their consent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.normalize import FILE_ORDER
from cellmix.plans.exports import report_frames, summary_size, write_report
from cellmix.plans.incremental import append_run, merge_typed, not_loaded
from cellmix.presets import WITHDRAWN_SUBJECTS
from cellmix.session import materialize, new_work_dir
from cellmix.sources import fs
from cellmix.sources.feed import ERASED_SUBJECTS, is_good, read_feed, subject_digest, typed_rows
from cellmix.sources.sinks import publish, write_tables
from cellmix.sources.store import (
    LEDGER, REPLACED_RUNS, STORE_TABLES, committed_runs, contained_runs, current_version, merge_folder, new_version, quarantined_rows, read_table,
    resolve_table, table_path, version_path,
)


def resent_files(feed: DataFrame) -> DataFrame:
    """Landed files that another one replaces: ``NAME.csv`` where ``NAME_resent.csv`` landed too."""
    names = feed.select("src_file").distinct()
    anew = names.where(F.col("src_file").endswith("_resent.csv")).select(
        F.col("src_file").alias("replaced_by"), F.expr("concat(left(src_file, length(src_file) - 11), '.csv')").alias("src_file"))
    return names.join(anew, "src_file")


def _ledger(spark: SparkSession, merge: str, runs: list[str]) -> DataFrame:
    """The files that some committed runs loaded, by run, and whether they have been withdrawn since."""
    # Entries of runs that withdrew nothing have no such column, so the schema is given.
    entries = spark.read.schema("src_file string, withdrawn boolean").parquet(*[f"{merge}/{LEDGER}/run={run}" for run in runs])
    return entries.select("src_file", F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"), F.regexp_extract("_metadata.file_path", "run=([^/]+)", 1).alias("run"))


def withdraw_files(spark: SparkSession, store: str, feed: DataFrame, merge: str, files: DataFrame, typed: DataFrame | None = None) -> int:
    """Take all that some landed ``files`` put into a merge folder out of it; return how many runs that changed.

    The runs from the first that holds such a file on are merged anew as one, without these files, so that subjects whose
    records came from them get the record of their first kept row. Stored rows and earlier runs stay as they are. The new run takes
    the place of the old ones when it is committed; until then, and after a stop, readers see the old ones. Its ledger
    entry keeps the withdrawn files, so no later merge loads them. ``typed`` are the rows of ``feed`` typed and stored, where they are at hand.
    """
    runs = committed_runs(spark, merge)
    if not runs:
        return 0
    entries = _ledger(spark, merge, runs)
    first = entries.where("not withdrawn").join(files, "src_file", "left_semi").agg(F.min("run")).first()[0]
    if first is None:
        return 0
    redone = [run for run in runs if run >= first]
    if merge == merge_folder(store):
        held = {run for name in STORE_TABLES for run in contained_runs(spark, store, resolve_table(spark, store, name)[1])}
        if held.intersection(redone):
            raise ValueError("a later load or update holds rows of these merges; load the store anew from the kept files")
    marked = files.select("src_file").distinct().withColumn("_now", F.lit(True))
    ledger = materialize(entries.where(F.col("run") >= first).join(marked, "src_file", "left").groupBy("src_file").agg(
        F.max(F.col("withdrawn") | F.coalesce("_now", F.lit(False))).alias("withdrawn")))
    kept = ledger.where("not withdrawn").select("src_file")
    if not kept.join(feed.select("src_file").distinct(), "src_file", "left_anti").isEmpty():
        raise ValueError("some merged files are no longer among the landed rows, so they can't be merged anew")
    if typed is None:
        typed = materialize(typed_rows(feed.join(kept, "src_file", "left_semi").select(feed.columns)))
    rows = typed.join(kept, "src_file", "left_semi").select(typed.columns)
    append_run(spark, store, rows, merge, new_version(), FILE_ORDER, redone, ledger)
    return len(redone)


def withdrawn_rows(typed: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Per replaced file: its good rows, those whose sample no kept file has, and the subjects that only replaced files have."""
    good = typed.where(is_good()).select("src_file", "subject", "sample")
    gone, kept = good.join(files, "src_file", "left_semi"), good.join(files, "src_file", "left_anti")
    # Rows are counted per file and sample or subject first, so a subject measured very often is one row in the joins.
    samples = gone.groupBy("src_file", "sample").agg(F.count(F.lit(1)).alias("n")).join(
        kept.select("sample").distinct().withColumn("kept", F.lit(True)), "sample", "left")
    samples = samples.groupBy("src_file").agg(F.sum("n").alias("samples_withdrawn"), F.sum(F.when(F.col("kept").isNull(), F.col("n"))).alias("samples_lost"))
    known = kept.select("subject").union(stored.select("subject_id")).distinct()
    subjects = gone.select("src_file", "subject").distinct().join(known, "subject", "left_anti").groupBy("src_file").agg(F.count(F.lit(1)).alias("subjects_lost"))
    counts = ["samples_withdrawn", "samples_lost", "subjects_lost"]
    return files.join(samples, "src_file", "left").join(subjects, "src_file", "left").select(
        "src_file", "replaced_by", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def resent_file_replacement(spark: SparkSession, store: str, merge: str | None = None) -> DataFrame:
    """Merge all landed files, then withdraw those that their site sent again, so that no sample counts twice.

    Without ``merge`` the rows go to a fresh folder beside the store, which stays as it is. Returns what each replaced
    file had put in.
    """
    merge = merge or new_work_dir(spark, "merge")
    feed = read_feed(spark, store)
    files = materialize(resent_files(feed))
    # All steps read the same typed rows: typing them takes longer than all else here.
    typed = materialize(typed_rows(feed))
    merge_typed(spark, store, not_loaded(spark, typed, merge), merge)
    withdraw_files(spark, store, feed, merge, files, typed)
    stored = read_table(spark, store, "projects", set(committed_runs(spark, merge_folder(store))))
    return withdrawn_rows(typed, files, stored)


def _is_one_of(subject: Column, subjects: tuple[str, ...]) -> Column:
    """Whether an id is among some, whatever its case and outer spaces; false for null."""
    wanted = [F.lower(F.trim(F.lit(s))) for s in subjects]
    return F.coalesce(F.lower(F.trim(subject)).isin(*wanted), F.lit(False)) if wanted else F.lit(False)


_KEYS = {"count_feed": "subject", "projects": "subject_id", "patients": "subject_id", "treatments": "subject_id"}


def rows_of_subjects(tables: dict[str, DataFrame], subjects: tuple[str, ...]) -> list[tuple[str, int, int]]:
    """Per table its name, its rows and those of some subjects."""
    found = [df.agg(F.count(F.lit(1)), F.count_if(_is_one_of(F.col(_KEYS[name]), subjects))).first() for name, df in tables.items()]
    return [(name, *counts) for name, counts in zip(tables, found)]


def subject_erasure(spark: SparkSession, store: str, out: str | None = None, subjects: tuple[str, ...] = WITHDRAWN_SUBJECTS) -> DataFrame:
    """Write the store anew into the folder ``out``, without some subjects, and return what was removed per table.

    Landed rows, tables, quarantined rows and the report (``<out>/report``) hold nothing of them, and later loads into
    ``out`` leave them out: it keeps digests of their ids. All other rows stay as they are, keys included. The
    store is committed last, so after a stop the same call starts over. The old folder still holds the subjects: its
    owner deletes it once all jobs use the new one.
    """
    out = (out or new_work_dir(spark, "erased")).rstrip("/")
    if out == store.rstrip("/") or current_version(spark, out):
        raise ValueError("the store without the subjects needs a folder of its own")
    tables = {name: read_feed(spark, store) if name == "count_feed" else read_table(spark, store, name) for name in _KEYS}
    counts = rows_of_subjects(tables, subjects)
    kept = {name: df.where(~_is_one_of(F.col(_KEYS[name]), subjects)) for name, df in tables.items()}

    erased = spark.createDataFrame([(s,) for s in subjects], "id string").select(subject_digest(F.col("id")).alias("digest"))
    if fs.exists(spark, f"{store.rstrip('/')}/{ERASED_SUBJECTS}"):
        erased = erased.union(spark.read.parquet(f"{store.rstrip('/')}/{ERASED_SUBJECTS}"))
    feed = kept.pop("count_feed")
    publish(spark, {ERASED_SUBJECTS: lambda path: erased.distinct().write.parquet(path), "count_feed.parquet": lambda path: feed.write.parquet(path)}, out)
    _copy_ledger(spark, merge_folder(store), merge_folder(out), subjects)
    write_report(spark, report_frames(spark, kept), f"{out}/report", summary_size(kept["treatments"]))
    if fs.exists(spark, table_path(store, "populations")):
        kept["populations"] = read_table(spark, store, "populations")
    version = current_version(spark, store)
    quarantine = version_path(store, version, "quarantine") if version else ""
    if version and fs.exists(spark, quarantine):
        kept["quarantine"] = spark.read.parquet(quarantine).where(~_is_one_of(F.col("subject"), subjects))
    write_tables(spark, kept, out)
    rows = [(name, before, removed, before - removed) for name, before, removed in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def _copy_ledger(spark: SparkSession, old: str, new: str, subjects: tuple[str, ...]) -> None:
    """Carry over which files were merged, and the rows quarantined then, as one run; those of a stopped copy no longer count."""
    runs = committed_runs(spark, old)
    if not runs:
        return
    run, earlier = new_version(), committed_runs(spark, new)
    quarantined_rows(spark, old).where(~_is_one_of(F.col("subject"), subjects)).write.parquet(f"{new}/quarantine/run={run}")
    if earlier:
        fs.write_text(spark, f"{new}/{REPLACED_RUNS}/{run}", "\n".join(earlier))
    _ledger(spark, old, runs).groupBy("src_file").agg(F.max("withdrawn").alias("withdrawn")).write.parquet(f"{new}/{LEDGER}/run={run}")
