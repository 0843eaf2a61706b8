"""Helpers of the corpus operators: tables in the cluster's shared folder and
positions within very large groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, in the folder that spark.checkpoint.dir names."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """df written to a new folder and read from there."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class StagedTables:
    """The tables that `staged` wrote while this was collecting, in one thread."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    @contextmanager
    def collect(self) -> Iterator[None]:
        outer = _collecting.set(self._folders)
        try:
            yield
        finally:
            _collecting.reset(outer)

    def discard(self, spark: SparkSession) -> None:
        """Delete them. Results that were built on them must have been written by then."""
        while self._folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_collecting: ContextVar[list[str] | None] = ContextVar("collecting", default=None)


def staging_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for tables that only this run needs."""
    folder = shared_folder(spark, name)
    folders = _collecting.get()
    if folders is not None:
        folders.append(folder)
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written to a shared table and read from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and each reads only the columns it needs.
    """
    return stored(df, staging_folder(df.sparkSession, name))


def with_row(df: DataFrame, name: str = "_row") -> DataFrame:
    """df with a distinct number per row; stage the result before using it twice.

    The number's upper bits are the task that wrote the row, see `running_total`.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def with_file_row(df: DataFrame, name: str = "_row") -> DataFrame:
    """df, as read from files, with a distinct number per row that follows the files'
    names and the rows in them. Spark itself reads large files first.

    The number's upper bits are the file, see `running_total`.
    """
    path = F.col("_metadata.file_path").alias("_file")
    files = df.select(path).distinct().withColumn("_nth", F.row_number().over(Window.orderBy("_file")))
    rows = df.select("*", path, F.col("_metadata.row_index").alias("_index"))
    number = F.shiftleft(F.col("_nth").cast("long"), 33) + F.col("_index")
    return rows.join(F.broadcast(files), "_file").withColumn(name, number).drop("_file", "_nth", "_index")


def running_total(
    rows: DataFrame, group: Sequence[str], size: Column, name: str, order: Sequence[str] = ("_row",)
) -> DataFrame:
    """Add column `name`: the sum of `size` over the group's earlier rows.

    rows is a staged table; the order columns tell its rows apart, and the first of
    them is a number by `with_row` or `with_file_row`. Group columns hold no nulls. A group may hold most of the rows: each task's share
    of it is summed apart, and only the shares' totals meet in one place.
    """
    keys = [*group, "_share"]
    shares = rows.withColumns({"_share": F.shiftright(order[0], 33), "_size": size})
    totals = shares.groupBy(*keys).agg(F.sum("_size").alias("_before"))
    earlier = Window.partitionBy(*group).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0)))
    above = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("_size").over(above), F.lit(0))
    return (
        shares.join(totals, keys)
        .withColumn(name, F.col("_before") + inside)
        .drop("_share", "_size", "_before")
    )
