"""Landed-feed history: versioned subject attributes and files that arrived out of order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.operators.ordering import numbered, ranks_within_groups, with_previous, with_running_min_before, with_running_sum
from cellmix.plans.loading import FEED_TYPED_READ_SQL
from cellmix.presets import SUBJECT_ATTRIBUTES
from cellmix.session import new_work_dir
from cellmix.sources.feed import read_feed, typed_rows

ORDER = ["src_file", "src_line"]


def attribute_versions(typed: DataFrame) -> DataFrame:
    """Versions of each subject's attributes: a new one at the first row and at every change (nulls equal)."""
    rows = typed.where(F.col("subject").isNotNull()).select("subject", *ORDER, "received_at", *SUBJECT_ATTRIBUTES)
    rows = numbered(rows, ["subject", *ORDER])
    rows = with_previous(rows, ["subject"], list(SUBJECT_ATTRIBUTES))
    changed = reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"prev_{a}")) for a in SUBJECT_ATTRIBUTES])
    rows = rows.withColumn("_chg", (F.col("_first_of_group") | changed).cast("int"))
    rows = with_running_sum(rows, ["subject"], "_chg", "version")
    first = F.min(F.struct(*ORDER, "received_at", *SUBJECT_ATTRIBUTES)).alias("_v")
    versions = rows.groupBy("subject", "version").agg(first, F.count(F.lit(1)).alias("n_rows"))
    return versions.select(
        "subject", F.col("version").cast("int").alias("version"),
        *[F.col(f"_v.{a}").alias(a) for a in SUBJECT_ATTRIBUTES],
        F.col("_v.received_at").alias("valid_from"), "n_rows",
    )


def subject_attribute_history(spark: SparkSession, store: str, out: str | None = None) -> DataFrame:
    """Write the versioned history of each subject's attributes as a table and return it."""
    path = out or f"{new_work_dir(spark, 'history')}/subject_attribute_history.parquet"
    attribute_versions(typed_rows(read_feed(spark, store))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_DIFF = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in SUBJECT_ATTRIBUTES)

SUBJECT_ATTRIBUTE_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({FEED_TYPED_READ_SQL}) x WHERE subject IS NOT NULL),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR {_DIFF} THEN 1 ELSE 0 END AS chg
      FROM t WINDOW w AS (PARTITION BY subject ORDER BY src_file, src_line)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY subject ORDER BY src_file, src_line ROWS UNBOUNDED PRECEDING) AS version FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY subject, version ORDER BY src_file, src_line) AS rn,
        count(*) OVER (PARTITION BY subject, version) AS n_rows FROM v)
SELECT subject, CAST(version AS INTEGER) AS version, {', '.join(SUBJECT_ATTRIBUTES)}, received_at AS valid_from, n_rows
FROM r WHERE rn = 1
"""


def late_files(feed: DataFrame) -> DataFrame:
    """Files that arrived after a later-named file of the same folder.

    Files are never compared pair by pair. By their place in name order, a folder's
    files are halved again and again; any two files lie in the two halves of exactly
    one block. In a block sorted by arrival, the later-named files that passed a file
    are a running count, so n files cost n log n rows, however late they are.
    """
    files = feed.groupBy("src_file").agg(F.min("received_at").alias("arrival")).where(F.col("arrival").isNotNull())
    files = files.withColumn("folder", F.regexp_extract("src_file", r"^(.*/)", 1))
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("_n") - 1)) - 1)
    halves = ranks_within_groups(files, ["folder"], "src_file").withColumn("_level", F.explode(levels)).select(
        "folder", "src_file", "arrival", "_level",
        F.expr("shiftright(_rank, _level + 1)").alias("_block"), F.expr("shiftright(_rank, _level) % 2").alias("_second"))
    halves = halves.withColumn("_passer", F.when(F.col("_second") == 1, F.col("arrival")))
    block = ["folder", "_level", "_block"]
    # At equal arrival the first half comes first, as only an earlier arrival passes a file.
    rows = with_running_sum(numbered(halves, [*block, "arrival", "_second"]), block, "_second", "_passed")
    rows = with_running_min_before(rows, block, "_passer", "_first_later")
    late = rows.where((F.col("_second") == 0) & (F.col("_passed") > 0)).groupBy("src_file", "arrival").agg(
        F.sum("_passed").alias("passed_by"), F.min("_first_later").alias("_first_later"))
    delay = (F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("_first_later"))) / 1e6
    return late.select("src_file", "arrival", "passed_by", delay.alias("delay"))


def late_file_report(spark: SparkSession, store: str) -> DataFrame:
    """Landed files that arrived after files meant to follow them: how many passed them and by how long."""
    return late_files(read_feed(spark, store))


LATE_FILE_REPORT_SQL = """
WITH f AS (SELECT src_file, regexp_extract(src_file, '^(.*/)', 1) AS folder, min(received_at) AS arrival
           FROM count_feed GROUP BY src_file)
SELECT a.src_file, a.arrival, count(*) AS passed_by,
  (epoch_us(a.arrival) - epoch_us(min(b.arrival))) / 1e6 AS delay
FROM f a JOIN f b ON a.folder = b.folder AND b.src_file > a.src_file AND b.arrival < a.arrival
GROUP BY a.src_file, a.arrival
"""
