"""Merging newly landed report rows into a report table: latest version wins.

For each (branch_code, key) with a non-null key among the candidates, the
candidate with the latest (landed_at, src_file, src_pos) replaces every row
of that pair in the base table. Candidates with a null key are appended.
Base rows whose (src_file, src_pos) is a candidate's are the same delivered
row applied before, so they are replaced too: applying the same candidates
twice gives the same table, which makes replays after a failure safe.

The winner per pair is an aggregation (max_by), so candidates are reduced
per pair on the map side before the shuffle. Landed candidates are few next
to the table: their keys are broadcast when a row count shows they are
small, so the large table is filtered where it is read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.core import broadcast_if_small

VERSION_ORDER = ["landed_at", "src_file", "src_pos"]


def latest_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """The winning candidate of each (branch_code, key) with a non-null key."""
    cols = candidates.columns
    keyed = candidates.where(F.col(key).isNotNull())
    win = F.max_by(F.struct(*cols), F.struct(*VERSION_ORDER)).alias("_w")
    return keyed.groupBy("branch_code", key).agg(win).select("_w.*")


def upsert_latest(base: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """The base table with the candidates merged in; base columns and order."""
    cols = base.columns
    candidates = candidates.select(*cols)
    winners = latest_per_key(candidates, key)
    appended = candidates.where(F.col(key).isNull())
    replaced = broadcast_if_small(winners.select("branch_code", key))
    kept_keyed = base.where(F.col(key).isNotNull()).join(replaced, ["branch_code", key], "left_anti")
    applied = broadcast_if_small(appended.select("src_file", "src_pos"))
    kept_null = base.where(F.col(key).isNull()).join(applied, ["src_file", "src_pos"], "left_anti")
    return (
        kept_keyed.select(*cols)
        .unionByName(kept_null.select(*cols))
        .unionByName(winners)
        .unionByName(appended)
    )


def state_transitions(base: DataFrame, candidates: DataFrame, key: str, state: str) -> DataFrame:
    """How the winning candidates change the state of pairs already in base.

    from_state is the state of the pair's first base row in source order,
    to_state the winner's; pairs whose state does not change (null-safe,
    case-sensitive) are left out. One row per (from_state, to_state).
    """
    winners = latest_per_key(candidates.select(*base.columns), key).select(
        "branch_code", key, F.col(state).alias("to_state")
    )
    touched = broadcast_if_small(winners.select("branch_code", key))
    first = base.join(touched, ["branch_code", key], "left_semi").groupBy("branch_code", key).agg(
        F.min_by(F.col(state), F.struct("src_file", "src_pos")).alias("from_state")
    )
    changed = first.join(winners, ["branch_code", key]).where(
        ~F.col("from_state").eqNullSafe(F.col("to_state"))
    )
    return changed.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("payments"))
