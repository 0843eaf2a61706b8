"""Positions within groups of a globally sorted table, without putting a
whole group in one task.

A window row_number partitioned by the group sorts each group in a single
task, so one branch holding a third of the rows would land on one executor.
Here the table is range-partitioned by (group, order) instead, which splits
a large group over many tasks. Each task numbers its rows; a small table of
per-(group, task) counts, one row per task and group, gives the offset of
each task within its group; the position is offset plus local index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.core import broadcast_if_small
from mise.session import ensure_checkpoint_dir


def positions_in_sorted_groups(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """df sorted by (group, *order) with a 1-based `name` within each group.

    The sorted, numbered rows are checkpointed (reliable checkpoint in the
    session's checkpoint folder) so the count pass and the numbering pass
    see the same rows, and a lost executor recomputes nothing upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(F.col(group).asc_nulls_last(), *order)
    numbered = sorted_df.select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint()
    per_task = numbered.groupBy(group, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        group, "_task", "_first_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    small = broadcast_if_small(offsets)
    cond = numbered["_task"] == small["_task"]
    cond = cond & numbered[group].eqNullSafe(small[group])
    out = numbered.join(small, cond, "inner").select(
        numbered["*"],
        (small["_offset"] + numbered["_id"] - small["_first_id"] + 1).alias(name),
    ).drop("_task", "_id")
    if small is offsets:  # joined by a shuffle, which loses the order
        return out.orderBy(F.col(group).asc_nulls_last(), F.col(name))
    return out
