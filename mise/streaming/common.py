"""Pieces shared by the streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mise.sources.pages import PAGE_FILE_OPTIONS, check_envelopes, page_file_rows

LANDED_SCHEMA = (
    "page_file string, report string, branch_code bigint, fetch_no int, page_no int, "
    "page_count int, landed_at timestamp_ntz, body string"
)
FILES_PER_BATCH = 1000
# How long a page file is remembered, in landing time.
REMEMBERED_DAYS = 90
# Partitions a stream's pages are dealt out to, at most.
STREAM_PARTITIONS = 32
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_starting = threading.Lock()


def landed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                  page_files: bool = False) -> DataFrame:
    """Landed pages as a stream, oldest file first.

    By default source_dir receives Parquet files in the landed_pages shape;
    with page_files=True it receives the JSON page files themselves
    (`<report>/branch=<code>/run=<run>/page-<n>.json`).
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
    )
    if page_files:
        files = reader.options(**PAGE_FILE_OPTIONS).text(source_dir)
        return page_file_rows(files.select("value", "_metadata"))
    return reader.schema(LANDED_SCHEMA).parquet(source_dir)


def _earliest(deliveries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest delivery of each page file among those of one partition."""
    batches = list(deliveries)
    if not batches:
        return
    files = pd.concat([b.select(["page_file", "landed_at"]).to_pandas() for b in batches], ignore_index=True)
    kept = files.index.isin(files.sort_values("landed_at", kind="stable").drop_duplicates("page_file").index)
    start = 0
    for batch in batches:
        yield batch.filter(pa.array(kept[start:start + batch.num_rows]))
        start += batch.num_rows


def checked_stream(stream: DataFrame) -> DataFrame:
    """The valid pages of a stream of landed pages, with their parsed `_rows`.

    Pages are dealt out by page file before they are parsed, so the work is even however
    large the landed files are.
    """
    return check_envelopes(stream.repartition("page_file")).where("_reason IS NULL")


def first_deliveries(valid: DataFrame) -> DataFrame:
    """The earliest delivery of each page file of checked_stream, with the same columns.

    Of a micro-batch's deliveries the earliest is taken where they meet. Structured
    Streaming's state remembers the page files, each for REMEMBERED_DAYS of landing time at
    least, so it stays bounded and survives restarts. Pages are expected to land
    in order, give or take that time; one that comes later still is not read.
    """
    earliest = valid.mapInArrow(_earliest, valid.schema)
    dated = earliest.withColumn("arrived", F.col("landed_at").cast("timestamp"))
    dated = dated.withWatermark("arrived", f"{REMEMBERED_DAYS} days")
    return dated.dropDuplicatesWithinWatermark(["page_file"]).drop("arrived")


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream with at most STREAM_PARTITIONS partitions, or fewer if the session has fewer.

    In every micro-batch each partition writes files of its own, for the page files it
    remembers and for its rows, however few they are. A batch is small next to the tables
    that the session's shuffles are sized for. A query keeps the settings it was started
    with, and its checkpoint the number of partitions of the first start.
    """
    with _starting:
        usual = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), STREAM_PARTITIONS)))
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, usual)


def append_available(rows: DataFrame, path: str, checkpoint: str, *partitions: str) -> StreamingQuery:
    """Append a stream's rows to plain Parquet until every file available now is
    processed, in several micro-batches; a later call resumes from the checkpoint.

    Spark's file sink shows each micro-batch once, whatever is stopped or repeated.
    """
    writer: DataStreamWriter = rows.writeStream.format("parquet").outputMode("append").option("path", path)
    if partitions:
        writer = writer.partitionBy(*partitions)
    query = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True), rows.sparkSession)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
