"""Files sent anew and subjects who withdrew their consent leave the store whole."""

import pytest
from pyspark.sql import functions as F
from cellmix.plans import removal
from cellmix.sources.store import read_table
from cellmix.streaming.feed_stream import streaming_feed_ingest


def test_what_replaced_files_had_put_in(spark):
    # Rows made up for this test: file, subject, sample; a null sample makes a row unfit to load.
    rows = [("a/1.csv", "s1", "x"), ("a/1.csv", "s1", "x"), ("a/1.csv", "s2", "y"), ("a/1.csv", "s3", None), ("a/1_resent.csv", "s1", "x"), ("a/2.csv", "s4", "z")]
    typed = spark.createDataFrame(rows, "src_file string, subject string, sample string")
    required = ["project", "condition", "age", "sex", "treatment", "sample_type", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    typed = typed.withColumns({c: F.lit(1) for c in required})
    files = removal.resent_files(typed)
    for stored, lost in ((["s9"], 1), (["s2"], 0)):
        got = removal.withdrawn_rows(typed, files, spark.createDataFrame([(s,) for s in stored], "subject_id string")).collect()
        assert [tuple(r) for r in got] == [("a/1.csv", "a/1_resent.csv", 3, 1, lost)]
