"""Incremental merge and report refresh: counts, idempotence, restart safety and report equality."""

import os
import shutil
import tempfile

import pytest
from cellmix.sources.feed import read_feed
from cellmix.sources.store import merge_folder, read_table
from cellmix.streaming import feed_stream

from row_checks import assert_same_rows, duck_rows


def own_store(data_root, folder):
    """A store of its own with the small tables, so that a test may merge into it."""
    folder = folder / "store"
    folder.mkdir()
    for name in ("projects", "patients", "treatments", "populations", "count_feed"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", f"{folder}/{name}.parquet")
    return str(folder)


def test_streamed_batches_reach_the_store_once(spark, data_root, tmp_path):
    store = own_store(data_root, tmp_path)
    before = {n: read_table(spark, store, n).count() for n in ("projects", "treatments")}
    last_key = read_table(spark, store, "treatments").agg({"treatment_id": "max"}).first()[0]
    out = f"{tmp_path}/stream"
    subjects = feed_stream.streaming_feed_ingest(spark, store, out, merge=merge_folder(store)).count()
    samples = spark.read.parquet(f"{out}/treatments").count()
    typed = feed_stream.typed_rows(read_feed(spark, store))
    feed_stream.merge_batch(spark, store, typed, merge_folder(store), out, 0)  # the same batch, run again
    assert read_table(spark, store, "projects").count() == before["projects"] + subjects
    new = read_table(spark, store, "treatments").where(f"treatment_id > {last_key}")
    assert new.count() == new.select("treatment_id").distinct().count() == samples
    assert read_table(spark, store, "treatments").count() == before["treatments"] + samples
    assert feed_stream.streaming_feed_ingest(spark, store, out, merge=merge_folder(store)).count() == subjects
