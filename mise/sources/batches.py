"""Append-only tables written one batch at a time, safe to repeat.

    <path>/<key>-<attempt>/<part>/      Parquet files of one attempt at a batch
    <path>/_committed/<key>-<attempt>   marker that makes the attempt readable

A batch may have several parts, say the rows it bound and the files it read.
All are written into a new folder and then committed together by one marker,
so a reader sees a whole batch or nothing of it. Writing a key that is already
committed is skipped, and an attempt that failed before committing is never
read. Nothing already written is replaced or removed, so a batch repeated
after a failure cannot lose or double rows. The marker's name says it all: one
listing gives the state of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from mise.sources import fs

ROWS = "rows"


def committed(spark: SparkSession, path: str) -> dict[str, str]:
    """Committed batch keys of the table, each with its folder. Should two
    attempts at one batch have raced, the first by name counts."""
    folders: dict[str, str] = {}
    for folder in fs.list_names(spark, f"{path}/_committed"):
        if not folder.startswith("."):
            folders.setdefault(folder.rsplit("-", 1)[0], folder)
    return folders


def write_parts(spark: SparkSession, parts: Mapping[str, DataFrame], path: str, key: str) -> str:
    """Write the parts as batch `key` unless that key is committed; returns
    the committed folder."""
    done = committed(spark, path)
    if key in done:
        return done[key]
    folder = f"{key}-{uuid.uuid4().hex[:8]}"
    for name, part in parts.items():
        part.write.mode("errorifexists").parquet(f"{path}/{folder}/{name}")
    fs.write_text_new(spark, f"{path}/_committed/{folder}", "")
    return folder


def write_batch(df: DataFrame, path: str, key: str) -> str:
    """Write df as the only part of batch `key`, see write_parts."""
    return write_parts(df.sparkSession, {ROWS: df}, path, key)


def read_batches(
    spark: SparkSession, path: str, schema: str, keys: Iterable[str] | None = None, part: str = ROWS
) -> DataFrame:
    """Rows of one part of the committed batches (all, or those in `keys`); an
    empty frame with `schema` when there are none."""
    done = committed(spark, path)
    wanted = sorted(done) if keys is None else sorted(k for k in keys if k in done)
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{done[k]}/{part}" for k in wanted])
