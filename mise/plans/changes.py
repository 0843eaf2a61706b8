"""What a refresh changed in the published datasets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.sources.datasets import branch_folders, current_folder, output_root, read_parts, read_version

# Moves for every student whenever a newer lesson is recorded anywhere.
NOT_COMPARED = {"UltimaFreqLancada"}


def published_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of the current version of each published dataset."""
    folders = {name: current_folder(spark, root, name) for name in schemas.DATASETS}
    return {name: folder for name, folder in folders.items() if folder is not None}


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for a row's values. Each value is preceded by its length, and
    null is no text, so different rows never give the same text to digest."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(*parts)))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per branch (Unidade) the rows before and after, and how many were added and
    removed. Rows are the same when all columns are equal, null equal to null; a
    changed row is one removed and one added. Only digests of rows are shuffled."""
    row = row_digest([c for c in before.columns if c not in NOT_COMPARED]).alias("_row")
    both = before.select("Unidade", row, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select("Unidade", row, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    times = both.groupBy("Unidade", "_row").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    more = F.col("_after") - F.col("_before")
    return times.groupBy("Unidade").agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
    )


def version_changes(spark: SparkSession, root: str, name: str, earlier: str, now: str) -> DataFrame:
    """row_changes between two versions of a dataset. Folders that belong to both are
    the same rows, which are only counted."""
    listed = [branch_folders(spark, root, name, f) for f in (earlier, now)]
    if None in listed:
        return row_changes(*[read_version(spark, root, name, f) for f in (earlier, now)])
    before, after = [{p for parts in folders.values() for p in parts} for folders in listed]
    changed = row_changes(
        read_parts(spark, root, name, earlier, sorted(before - after)),
        read_parts(spark, root, name, now, sorted(after - before)),
    )
    same = read_parts(spark, root, name, now, sorted(before & after)).groupBy("Unidade").agg(
        F.count("*").alias("rows_before"), F.count("*").alias("rows_after"),
        F.lit(0).cast("bigint").alias("added"), F.lit(0).cast("bigint").alias("removed"),
    )
    counts = ["rows_before", "rows_after", "added", "removed"]
    return changed.unionByName(same).groupBy("Unidade").agg(*[F.sum(c).alias(c) for c in counts])


def refresh_change_report(
    spark: SparkSession, earlier: Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Per dataset and branch, how the published rows differ from those of earlier
    versions (see published_versions); shows a broken fetch before dashboards do."""
    root = output_root(spark, output_dir)

    def changes(name: str, now: str) -> DataFrame:
        return version_changes(spark, root, name, earlier[name], now).select(F.lit(name).alias("dataset"), "*")

    current = published_versions(spark, root)
    return reduce(DataFrame.unionByName, [changes(n, f) for n, f in current.items() if n in earlier])
