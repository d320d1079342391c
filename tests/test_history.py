"""History and late-file jobs against reference SQL, including a hand-made feed."""

import datetime as dt

import pytest

from cellmix.operators.ordering import global_positions, numbered, ranks_within_groups, with_previous, with_running_sum
from cellmix.plans import history

from row_checks import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (history.subject_attribute_history, history.SUBJECT_ATTRIBUTE_HISTORY_SQL),
    (history.late_file_report, history.LATE_FILE_REPORT_SQL),
], ids=["subject_attribute_history", "late_file_report"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(got, duck_rows(folder, sql))


def test_late_files_small_case(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        ("s1/a.csv", t0 + dt.timedelta(days=3)),   # passed by b and c
        ("s1/b.csv", t0 + dt.timedelta(days=1)),
        ("s1/c.csv", t0 + dt.timedelta(days=2)),
        ("s1/d.csv", t0 + dt.timedelta(days=4)),
        ("s2/a.csv", t0),                           # other folder: never compared with s1
    ]
    feed = spark.createDataFrame(rows, "src_file string, received_at timestamp")
    got = {r["src_file"]: (r["passed_by"], r["delay"]) for r in history.late_files(feed).collect()}
    assert got == {"s1/a.csv": (2, 2 * 86400.0)}


def test_segmented_operators_match_plain_windows(spark):
    # A hot group spread over many partitions next to small groups.
    rows = [("hot", i, i % 3) for i in range(500)] + [(f"k{j}", i, (i + j) % 2) for j in range(20) for i in range(7)]
    df = spark.createDataFrame(rows, "key string, pos long, v long").repartition(13)
    n = numbered(df, ["key", "pos"])
    out = with_running_sum(with_previous(n, ["key"], ["v"]), ["key"], "v", "cum")
    got = {(r["key"], r["pos"]): (r["prev_v"], r["cum"]) for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((p, v) for k, p, v in rows if k == key)
        total, prev = 0, None
        for p, v in seq:
            total += v
            expected[(key, p)] = (prev, total)
            prev = v
    assert got == expected
    ranks = ranks_within_groups(df, ["key"], "pos").collect()
    assert all(r["_rank"] == (r["pos"]) for r in ranks)
    pos = sorted(r["position"] for r in global_positions(df, ["key", "pos"]).collect())
    assert pos == list(range(1, len(rows) + 1))


def test_late_files_match_a_pairwise_count(spark):
    # Forty made-up files of one folder arrive in a shuffled order, some at the same second.
    arrivals = {f"landing/a/{i:02d}.csv": (i * 17) % 40 // 2 for i in range(40)}
    feed = spark.createDataFrame(list(arrivals.items()), "src_file string, s bigint").selectExpr("src_file", "timestamp_seconds(s) as received_at")
    passers = {f: [t for g, t in arrivals.items() if g > f and t < s] for f, s in arrivals.items()}
    got = {r["src_file"]: (r["passed_by"], r["delay"]) for r in history.late_files(feed).collect()}
    assert got == {f: (len(p), float(arrivals[f] - min(p))) for f, p in passers.items() if p}
