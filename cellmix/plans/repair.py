"""Returning quarantined samples to the store when it knows what they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.normalize import FILE_ORDER
from cellmix.plans.incremental import keyed_samples, merge_feed, read_merged
from cellmix.presets import SUBJECT_ATTRIBUTES
from cellmix.session import materialize, new_work_dir
from cellmix.sources.feed import read_feed
from cellmix.sources.store import LEDGER, REPAIRED, SCHEMAS, new_version, repaired_rows

_REPAIRED = "src_file string, src_line bigint, subject_id string, sample string, filled array<string>"


def repairable(quarantine: DataFrame, projects: DataFrame) -> DataFrame:
    """Quarantined rows that lack nothing but attributes of a subject that is stored."""
    known = F.array(*[F.lit(a) for a in SUBJECT_ATTRIBUTES])
    rows = quarantine.where((F.size("reasons") > 0) & (F.size(F.array_except("reasons", known)) == 0))
    return rows.join(projects.select(F.col("subject_id").alias("subject")), "subject", "left_semi").select(quarantine.columns)


def repair_quarantine(spark: SparkSession, store: str, merge: str) -> int:
    """Move the repairable rows of a merge folder from its quarantine to its samples; return how many there were.

    They are one more run of the folder: its samples, and the rows that have left quarantine by it. The ledger entry commits
    both at once, so a stopped repair changes nothing. Subjects keep the attributes that they are stored with. When one of
    the rows' files is withdrawn later, this run is undone with those that loaded the files.
    """
    quarantine = read_merged(spark, store, merge, "quarantine")
    if quarantine is None:
        return 0
    rows = materialize(repairable(quarantine, read_merged(spark, store, merge, "projects")))
    if not (n := rows.count()):
        return 0
    run = new_version()
    out = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("projects", "patients")} | {
        "treatments": keyed_samples(spark, store, merge, rows, FILE_ORDER),
        "quarantine": rows.where("false"),
        REPAIRED: rows.select("src_file", "src_line", F.col("subject").alias("subject_id"), "sample", F.col("reasons").alias("filled")),
        LEDGER: rows.select("src_file").distinct(),
    }
    for name, df in out.items():
        df.write.mode("overwrite").parquet(f"{merge}/{name}/run={run}")
    return n


def quarantine_repair(spark: SparkSession, store: str, merge: str | None = None) -> DataFrame:
    """Merge all landed files, then return quarantined samples to the store that lack only what it knows of their subjects.

    Without ``merge`` the rows go to a fresh folder beside the store, which stays as it is. Returns all rows repaired in that
    folder so far, so a run after a stop lists them too.
    """
    merge = merge or new_work_dir(spark, "merge")
    merge_feed(spark, store, read_feed(spark, store), merge)
    repair_quarantine(spark, store, merge)
    repaired = repaired_rows(spark, merge)
    return spark.createDataFrame([], _REPAIRED) if repaired is None else repaired
