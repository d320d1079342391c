"""Results as the store grows, and loads that overlap."""

import shutil

import pytest
from pyspark.sql import functions as F
from cellmix.plans.comparison import  response_comparison
from cellmix.plans.loading import quarantine_load
from cellmix.plans.replay import interim_results, results_after_loads
from cellmix.sources.feed import  typed_rows
from cellmix.sources.store import  read_table
from cellmix.streaming.feed_stream import streaming_feed_ingest

from row_checks import assert_same_rows


def own_store(data_root, folder, scale="odd"):
    store = folder / "store"
    store.mkdir()
    for name in ("projects", "patients", "treatments", "count_feed"):
        shutil.copy(f"{data_root}/{scale}/{name}.parquet", f"{store}/{name}.parquet")
    return str(store)


def test_subject_moves_to_the_other_arm(spark):
    # Rows made up for this test: file, day of arrival, response, B cells of 100.
    landed = [("f2", "2026-01-31 23:59:59", "yes", 10), ("f3", "2026-01-31 23:59:59", "yes", 10), ("f1", "2026-03-01 00:00:00", "no", 40)]
    rows = spark.createDataFrame(landed, "src_file string, at string, response string, b_cell bigint").selectExpr(
        "src_file", "1L src_line", "cast(at as timestamp) received_at", "'p' project", "'s' subject", "'melanoma' condition", "50L age", "'F' sex",
        "'miraclib' treatment", "response", "'x' sample", "'PBMC' sample_type", "0L time_from_treatment_start", "b_cell",
        "100 - b_cell cd8_t_cell", "0L cd4_t_cell", "0L nk_cell", "0L monocyte")
    got = {str(r.month): tuple(r)[2:] for r in interim_results(rows).where("population = 'b_cell'").collect()}
    assert got["2026-01-01"] == (2, 1, 10.0, 0.0, None, None, None)
    assert got["2026-03-01"][:4] == (3, 1, None, None) and got["2026-03-01"][4] == pytest.approx(20) and got["2026-03-01"][5] == pytest.approx(300**0.5)
