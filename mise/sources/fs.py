"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any scheme the cluster is configured for (local, HDFS, object
stores), which is what the publishing protocol in `datasets` relies on.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole: write a hidden temporary
    file next to it, then rename it into place. An existing file is kept."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        # Already there (a repeated step, or another thread was first): keep it and drop
        # our temporary copy.
        fs.delete(tmp, False)
        if not fs.exists(p):
            raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A short digest of the files under `paths` (names, sizes, modification
    times). Two runs over unchanged input get the same fingerprint."""
    h = hashlib.sha256(salt.encode("utf-8"))
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            s = files.next()
            entries.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode("utf-8"))
    return h.hexdigest()[:16]
