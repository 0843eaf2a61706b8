"""Access to the report tables.

A tables folder holds one Parquet dataset per table, named `<table>.parquet`.
Reads are lazy; each query selects only the columns it uses, so the Parquet
scan reads only those (column pruning) and receives its filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy handles on the tables of one tables folder.

    With branch_codes, the tables hold the rows of those branches only; the
    filter reaches the scan, and prunes tables partitioned by branch_code.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, branch_codes: Sequence[int] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.branch_codes = branch_codes

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.tables_dir, name)
        if self.branch_codes is None:
            return table
        return table.where(F.col("branch_code").isin(list(self.branch_codes)))

    def paths(self, *names: str) -> list[str]:
        return [table_path(self.tables_dir, n) for n in names]
