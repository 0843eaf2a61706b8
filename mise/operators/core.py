"""Operators shared by the reports.

- not_equal_keep_null: an exclusion filter that keeps null values, as the
  reports expect ("every line that is not interest", a null type included).
- sum_or_zero: a group sum that is 0, not null, when every value is null.
- first_in_source_order: the first row per key in delivery order. It is an
  aggregation (min_by over the source position), so each map task reduces
  its rows per key before the shuffle; a hot key never gathers its rows in
  one task, unlike a window sort.
- spread_by: rows dealt out by key into partitions that stay small in memory.
- attach_branch_label: the branch label (Unidade) of every row, from the
  branches dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension joined by broadcast must have at most this many rows; beyond
# it the join is left to the planner (shuffle join).
BROADCAST_ROW_LIMIT = 100_000


def not_equal_keep_null(c: Column | str, value) -> Column:
    """True when c differs from value, null included (text compared exactly)."""
    c = F.col(c) if isinstance(c, str) else c
    return ~c.eqNullSafe(F.lit(value))


def sum_or_zero(c: Column | str, data_type: str) -> Column:
    """Sum of c as data_type; 0 when the group has no non-null value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(data_type)


def count_where(cond: Column) -> Column:
    """Number of rows of the group where cond is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def first_in_source_order(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ("src_file", "src_pos"),
) -> DataFrame:
    """One row per key: the values of the key's first row by `order`.

    Null keys form their own group. Rows equal in `order` are copies, so the
    choice among them does not matter.
    """
    picked = F.min_by(
        F.struct(*[F.col(v) for v in values]),
        F.struct(*[F.col(o) for o in order]),
    ).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast join only after counting that df has at most max_rows.

    Above the limit the frame is returned unchanged and the planner picks a
    shuffle join, so a dimension that grows never floods executor memory.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows partitioned by keys into as many partitions as the session's shuffles have.

    Without a number Spark merges partitions up to a size that it measures compressed.
    Report rows repeat their texts, so such a partition takes gigabytes in the sorts and
    hash tables of what follows.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys)


def attach_branch_label(df: DataFrame, branches: DataFrame, name: str = "Unidade") -> DataFrame:
    """Add the branch label of each row's branch_code as column `name`.

    A row whose branch is not in the dimension keeps a null label. The planner
    broadcasts the dimension while its files are small.
    """
    labels = branches.select(
        F.col("branch_code").alias("_label_code"),
        F.col("branch_label").alias(name),
    )
    joined = df.join(labels, df["branch_code"] == labels["_label_code"], "left")
    return joined.drop("_label_code")
