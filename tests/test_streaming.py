"""Streaming jobs: the final result equals the batch answer, over one or many micro-batches, and after a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cellmix.streaming import feed_stream as st

from row_checks import assert_same_rows, duck_rows

JOBS = [
    (st.streaming_dedup_samples, st.STREAMING_DEDUP_SAMPLES_SQL),
    (st.arrivals_by_day, st.ARRIVALS_BY_DAY_SQL),
    (st.streaming_population_summary, st.STREAMING_POPULATION_SUMMARY_SQL),
    (st.streaming_baseline_counts, st.STREAMING_BASELINE_COUNTS_SQL),
    (st.streaming_cohort_mean, st.STREAMING_COHORT_MEAN_SQL),
    (st.streaming_feed_ingest, st.STREAMING_FEED_INGEST_SQL),
]
IDS = [j[0].__name__ for j in JOBS]


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_single_file_feed(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, sql))


def land(data_root, root, parts):
    """Deliver the given parts of the feed (of five, in arrival order) as separate landed files."""
    src = f"{data_root}/sf0.01"
    feed_dir = f"{root}/count_feed.parquet"
    os.makedirs(feed_dir, exist_ok=True)
    table = pq.read_table(f"{src}/count_feed.parquet").sort_by(
        [("received_at", "ascending"), ("src_file", "ascending"), ("src_line", "ascending")])
    step = -(-table.num_rows // 5)
    for i in parts:
        path = f"{feed_dir}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    if not os.path.exists(f"{root}/projects.parquet"):
        pq.write_table(pq.read_table(f"{src}/projects.parquet"), f"{root}/projects.parquet")


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_many_batches_and_restart(spark, data_root, job, sql):
    root = tempfile.mkdtemp(prefix="landed-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    land(data_root, root, [0, 1])
    job(spark, root, out=out, max_files_per_trigger=1).collect()
    # The stream stops; three more deliveries land; it restarts from its checkpoint.
    land(data_root, root, [2, 3, 4])
    got = [tuple(r) for r in job(spark, root, out=out, max_files_per_trigger=1).collect()]
    assert_same_rows(got, duck_rows_multi(root, sql))
    again = [tuple(r) for r in job(spark, root, out=out, max_files_per_trigger=1).collect()]
    assert_same_rows(again, got)


def duck_rows_multi(root, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW count_feed AS SELECT * FROM read_parquet('{root}/count_feed.parquet/*.parquet')")
    con.execute(f"CREATE VIEW projects AS SELECT * FROM read_parquet('{root}/projects.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
