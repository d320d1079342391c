"""Session helpers: the shared work folder, and a session builder for command-line runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and result tables below it. When the setting is
    unset and Spark runs in local mode, a fresh local folder is set as the session's
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    local = tempfile.mkdtemp(prefix="cellmix-checkpoint-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """A list of the tables that :func:`materialize` writes in this thread meanwhile, so that they can be deleted once used."""
    paths: list[str] = []
    before = _written.set(paths)
    try:
        yield paths
    finally:
        _written.reset(before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, so every later use sees the same
    rows and a lost executor never recomputes the plan above it, but stores the
    rows columnar and compressed, which is much cheaper to write and read than
    serialised row objects.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cellmix/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/cellmix/{job}/{uuid.uuid4().hex}"


def build_session(
    app: str = "cellmix",
    master: str | None = None,
    initial_partitions: int = 4096,
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins at run time: a dimension side that turns out
    small after filtering is broadcast (a size-checked broadcast), skewed join
    partitions are split, and shuffles start at ``initial_partitions`` partitions
    and are merged down to about ``partition_bytes`` each, so one setting serves
    both small and very large inputs. Scans split files into pieces of the same
    size. For a 100 TB run, raise ``initial_partitions`` so that the largest
    shuffle (the sample rows, sorted or ranked) gives pieces near ``partition_bytes``.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.shuffle.partitions", str(initial_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
