"""Small file-system checks and moves on the cluster's file system (HDFS, S3, local), via Hadoop."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table is complete when it is a single file, or a folder whose write committed (``_SUCCESS``)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose write committed (``_SUCCESS`` present)."""
    fsys, p = _fs(spark, path)
    if not fsys.exists(p):
        return []
    names = []
    for status in fsys.listStatus(p):
        if status.isDirectory() and fsys.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return sorted(names)


def list_files(spark: SparkSession, path: str) -> list[str]:
    fsys, p = _fs(spark, path)
    if not fsys.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fsys.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fsys, p = _fs(spark, path)
    out = fsys.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    fsys, p = _fs(spark, path)
    if not fsys.exists(p):
        return None
    stream = fsys.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
