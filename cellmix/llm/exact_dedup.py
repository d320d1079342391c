"""Exact duplicates among whole texts, found by exchanging compressed fingerprints instead of texts.

Each task sends the sorted fingerprints of its texts, Golomb-coded, to the owners of their ranges. An owner answers
with a bitmap of those that another task holds too. Only texts marked that way, or repeated within their task, are
shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm import golomb
from cellmix.llm.graph import possibly_among
from cellmix.session import materialize

_SENT = "part int, owner int, doc_ids array<bigint>, digests array<binary>, prints binary"


def normalised(text: str = "text") -> F.Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sent_fingerprints(documents: DataFrame, owners: int) -> DataFrame:
    """One row per task and owner: ids and digests of its texts in fingerprint order, and the distinct fingerprints in code."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for batch in batches:
            ids.append(batch.column(0))
            digests += batch.column(1).to_pylist()
        if not digests:
            return
        ids, digests = pa.concat_arrays(ids), np.array(digests, "S32")
        prints = np.frombuffer(digests.tobytes(), ">u8")[::4].astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        owner = ((prints[order] >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[k] : cuts[k + 1]]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([k], pa.int32()), pa.array([ids.take(pa.array(rows)).to_pylist()], pa.list_(pa.int64())), pa.array([[d.ljust(32, b"\0") for d in digests[rows].tolist()]], pa.list_(pa.binary())), pa.array([golomb.encode(np.unique(prints[rows]))], pa.binary())], [f.split()[0] for f in _SENT.split(", ")])

    return documents.select(F.col("doc_id").cast("bigint"), F.unhex(F.sha2(normalised(), 256))).mapInArrow(send, _SENT)


def answered(sent: DataFrame) -> DataFrame:
    """For each task and owner, a bit per distinct fingerprint: whether another task holds it too."""

    def answer(rows: pa.Table) -> pa.Table:
        prints = [golomb.decode(coded) for coded in rows["prints"].to_pylist()]
        found, count = np.unique(np.concatenate(prints), return_counts=True)
        marks = [np.packbits(count[np.searchsorted(found, own)] > 1).tobytes() for own in prints]
        return pa.table({"part": rows["part"], "owner": rows["owner"], "shared": pa.array(marks, pa.binary())})

    return sent.select("part", "owner", "prints").groupBy("owner").applyInArrow(answer, "part int, owner int, shared binary")


def marked(sent: DataFrame) -> DataFrame:
    """`doc_id`, `digest` and `suspect` of each text: whether its fingerprint occurs again."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints = np.frombuffer(b"".join(row["digests"]), ">u8")[::4].astype(np.uint64)
                own, at, count = np.unique(prints, return_inverse=True, return_counts=True)
                suspect = (np.unpackbits(np.frombuffer(row["shared"], np.uint8), count=len(own)) > 0) | (count > 1)
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["digests"], pa.binary()), pa.array(suspect[at])], ["doc_id", "digest", "suspect"])

    return sent.drop("prints").join(answered(sent), ["part", "owner"]).select("doc_ids", "digests", "shared").mapInArrow(mark, "doc_id bigint, digest binary, suspect boolean")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """For each row: `doc_id`, `keep_id` (smallest id with an equal text), `group_size`, `kept` and `text_sha256`.

    Texts are equal when they are after each run of white space became one space; null counts as empty. Rows that
    repeat id and text too count as members and are all kept or all dropped. A null id is kept only where no equal text has an
    id. Other columns are ignored.
    """
    owners = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(marked(materialize(sent_fingerprints(documents, owners))))
    suspects = rows.where("suspect").select(F.col("doc_id").alias("id")).distinct()
    # Most texts are no suspects and stay where they are; the join concerns the others alone.
    texts = possibly_among(documents.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", suspects).withColumn("text", normalised())
    # Grouping by the text itself compares all bytes; equal texts meet once per task before the shuffle.
    groups = texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies of which."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
