"""From raw documents to packed training sequences: each stage reads what the one before it wrote.

A stage's result must be written before the next stage is called, which begins by deleting the tables that the stage before it
made for itself.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmix.llm import exact_dedup, jaccard_join, packing, quality_model, secrets
from cellmix.llm.graph import divided_by
from cellmix.llm.tokens import tokenizer_file
from cellmix.session import materialize, new_work_dir, noted_tables
from cellmix.sources import fs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_used: ContextVar[list[str]] = ContextVar("used", default=[])


def stage(function: Stage) -> Stage:
    """Delete the tables of the stage before, and note those of this one."""

    @wraps(function)
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for path in _used.get():
            fs.delete(spark, path)
        with noted_tables() as paths:
            _used.set(paths)
            return function(spark, docs, sf_dir)

    return staged


@stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality_model.held_out())
    return quality_model.accepted(docs, quality_model.train(docs, labels))


def one_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """Of each group of rows keep the one with the smallest id, nulls last; ids may repeat.

    `grouped` gets `doc_id` and `text` with an id of its own for each row, and returns these ids with the smallest one of their
    group in the column `group`. Only rows that may have to go take part in a join.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").take(1):
        found = grouped(docs.select("doc_id", "text"))
        dropped = materialize(found.where(F.col(group) != F.col("doc_id")).select("doc_id"))
        doubtful, kept = divided_by(docs, "doc_id", dropped)
        return kept.unionByName(doubtful.join(dropped, "doc_id", "left_anti").select(docs.columns))
    # Rows get a number each, which has to be stored.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    found = grouped(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), F.col(group).alias("first"))
    others = materialize(found.where("number != first"))
    members = others.union(others.select("first", "first").distinct())
    order = F.min(F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")).alias("kept")
    kept = rows.join(members, "number").groupBy("first").agg(order).select("kept.number")
    return rows.join(members.join(kept, "number", "left_anti"), "number", "left_anti").select("row.*")


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text keep the one with the smallest id."""
    return one_of_each(docs, exact_dedup.duplicate_groups, "keep_id")


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each family of near copies keep the document with the smallest id."""
    return one_of_each(docs, jaccard_join.near_copies, "component_id")


@stage
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secrets.without_secrets(docs, new_work_dir(spark, "secret_ledger"))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document's tokens their places in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what they write on the way is deleted once it has been read."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, apply in STAGES:
        path = new_work_dir(spark, "corpus")
        apply(spark, docs, sf_dir).write.parquet(path)
        if before:
            fs.delete(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
