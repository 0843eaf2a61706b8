"""Data-quality reports over the six report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions import parse_date
from mise.schemas import REPORT_TABLES
from mise.sources.tables import Tables

# Report columns that hold day/month/year dates.
DATE_COLUMNS = {"DataPagamento", "DataVencimento", "Data", "DataMatricula", "DataBaixa", "DataAula"}


def _profile_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One scan of the table: every measure of every column in one aggregation,
    then one row per column."""
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        measures.append(F.count_if(col.isNull()).alias(f"n{i}"))
        measures.append(F.count_if(col == "").alias(f"e{i}"))
        if c in DATE_COLUMNS:
            bad = col.isNotNull() & (col != "") & parse_date(col).isNull()
            measures.append(F.count_if(bad).alias(f"b{i}"))
    agg = df.agg(*measures)
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"e{i}").alias("empties"),
            (F.col(f"b{i}") if c in DATE_COLUMNS else F.lit(None).cast("bigint")).alias("bad_dates"),
        )
        for i, c in enumerate(columns)
    ])).alias("p")
    return agg.select(F.lit(table).alias("report_table"), "rows", per_column).select(
        "report_table", "p.column_name", "rows", "p.nulls", "p.empties", "p.bad_dates"
    )


def profile_report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report table and cell column: rows, nulls, empty texts, and date
    texts that do not parse (for the date columns only)."""
    t = Tables(spark, tables_dir)
    parts = [_profile_table(getattr(t, table), table, cols) for table, cols in REPORT_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report table: rows, distinct rows (report cells and branch, null
    equal to null), repeated rows and the largest group of copies."""
    t = Tables(spark, tables_dir)
    parts = []
    for table, cols in REPORT_TABLES.items():
        groups = getattr(t, table).groupBy(*cols, "branch_code").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(table).alias("report_table"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("largest_group"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "report_table", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "largest_group",
    )
