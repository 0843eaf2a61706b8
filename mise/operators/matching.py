"""One-to-one matching of two tables by best pairs first.

Taking the best pair, dropping its two sides and repeating gives the same result as
taking at once every pair that is the best of both its sides, and repeating that. Each
round is one distributed step, and most pairs are settled in the first ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir


def match_best_first(pairs: DataFrame, left: Sequence[str], right: Sequence[str], order: str) -> DataFrame:
    """The pairs taken, best (least `order`) first, when each side is used only once.

    left and right are the columns that name a pair's sides. `order` is a column that
    tells any two pairs of one side apart, such as a struct ending with both names.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    remaining, taken = pairs.checkpoint(), None
    while not remaining.isEmpty():
        best_left = remaining.groupBy(*left).agg(F.min(order).alias("_best"))
        best_right = remaining.groupBy(*right).agg(F.min(order).alias("_best"))
        both = remaining.withColumn("_best", F.col(order)).join(best_left, [*left, "_best"], "left_semi")
        won = both.join(best_right, [*right, "_best"], "left_semi").drop("_best").checkpoint()
        taken = won if taken is None else taken.unionByName(won)
        for side in (left, right):
            remaining = remaining.join(won.select(*side), list(side), "left_anti")
        remaining = remaining.checkpoint()
    return pairs.limit(0) if taken is None else taken
