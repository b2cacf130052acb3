"""Small file operations through the Hadoop FileSystem of a path, so the
same code works on local disk, HDFS or an object store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text`` atomically: write a temporary file next
    to it, then rename it onto the new name.  Nothing is ever overwritten or
    deleted; if ``path`` already exists (someone committed first) an
    ``OSError`` is raised and the temporary file is left aside."""
    fs, p, jvm = _fs(spark, path)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{stamp}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}: it exists or the rename failed")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote itself in the same run."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (missing paths count 0)."""
    total = 0
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def file_stamps(spark: SparkSession, paths: list[str]) -> frozenset[tuple[str, int, int]]:
    """Path, size and time of change of every file under ``paths``."""
    found = set()
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(found)
