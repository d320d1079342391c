"""Overdue deliveries: the same alerts from one batch or many, after a restart, and by a plain walk over all arrivals."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmix.sources.store import SCHEMAS, read_table
from cellmix.streaming.deliveries import missing_delivery_alerts


def expected(rows):
    """Alerts by definition, from (src_file, microseconds) pairs."""
    files = {}
    for file, at in rows:
        files[file] = min(at, files.get(file, at))
    sites, latest, out = defaultdict(set), max(at for _, at in rows), set()
    for file, at in files.items():
        sites[file.rpartition("/")[0]].add(at)
    for site, times in sites.items():
        times = sorted(times)
        for n in range(2, len(times) + 1):
            last = times[n - 1]
            due = (last * (n - 1) + 2 * (last - times[0])) // (n - 1) // 10**6
            if latest > due * 10**6 and not (n < len(times) and times[n] <= due * 10**6):
                out.add((site, last, n, due))
    return out


def alerts(df):
    rows = [tuple(r) for r in df.select("site", F.unix_micros("last_arrival"), "n_arrivals", F.unix_seconds("due_at")).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def deliver(spark, folder, part, rows):
    """One more landed file with its own modification time, as the stream takes files in that order."""
    df = spark.createDataFrame(rows, "src_file string, at bigint").select("src_file", F.timestamp_micros("at").alias("received_at"))
    fields = [f.split()[0] for f in SCHEMAS["count_feed"].split(", ")]
    df = df.select(*[F.col(f) if f in df.columns else F.lit(None).cast("bigint" if f == "src_line" else "string").alias(f) for f in fields])
    target = folder / "count_feed.parquet" / f"part-{part:03d}.parquet"
    target.parent.mkdir(exist_ok=True)
    pq.write_table(df.toArrow(), target)
    os.utime(target, (1_700_000_000 + part, 1_700_000_000 + part))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_feed(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = [tuple(r) for r in read_table(spark, folder, "count_feed").select("src_file", F.unix_micros("received_at")).collect()]
    assert alerts(missing_delivery_alerts(spark, folder)) == expected([r for r in rows if None not in r])


def test_batches_restart_and_ties(spark, tmp_path):
    # Arrivals made up for this test, in seconds: gaps, files sent in pieces, equal times, and rows exactly when a file is due.
    s = 10**6
    rows = [("a/1", 0), ("b/1", 0), ("a/2", 10 * s), ("b/2", 10 * s), ("a/2", 11 * s), ("c/1", 30 * s), ("c/1", 30 * s), ("a/3", 30 * s), ("c/2", 30 * s + 1),
            ("a/3", 45 * s), ("c/3", 60 * s), ("a/4", 60 * s), ("a/5", 60 * s), ("b/3", 100 * s), ("x", 100 * s), ("a/6", 100 * s)]
    for part, row in enumerate(rows[:9]):
        deliver(spark, tmp_path, part, [row])
    out = f"{tmp_path}/out"
    assert alerts(missing_delivery_alerts(spark, str(tmp_path), out, 1)) == expected(rows[:9])
    for part, row in enumerate(rows[9:], 9):
        deliver(spark, tmp_path, part, [row])
    assert alerts(missing_delivery_alerts(spark, str(tmp_path), out, 2)) == expected(rows)
    assert alerts(missing_delivery_alerts(spark, str(tmp_path), out)) == expected(rows)
    assert alerts(missing_delivery_alerts(spark, str(tmp_path))) == expected(rows)
