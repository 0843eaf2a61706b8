"""Spending credits on charges, each used up before the next.

Credits and charges of a party are two lists on one scale of money: each item covers
the stretch from the running sum before it to the running sum after it. Sweeping the
scale once gives every stretch where a credit and a charge meet. No pairs are formed, so
the result has at most as many rows as there are items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.core import spread_by


def spend_in_order(credits: DataFrame, charges: DataFrame, party: Sequence[str]) -> DataFrame:
    """One row (*party, credit, charge, amount) per credit and charge that meet.

    credits has the party columns, `amount`, and `credit`, a struct that names the credit
    and whose order is the order of spending; charges likewise has `charge`. Amounts must
    be above 0 and credits and charges distinct within a party. Both are shuffled once, by
    party. What a party has left over, on either side, is not shown.
    """
    items = credits.select(*party, "amount", "credit").unionByName(
        charges.select(*party, "amount", "charge"), allowMissingColumns=True
    )
    is_credit = F.col("credit").isNotNull()
    side = spread_by(items, party).withColumn("_credit", is_credit)
    list_so_far = Window.partitionBy(*party, "_credit").orderBy("credit", "charge")
    placed = side.withColumn(
        "_from", F.sum("amount").over(list_so_far.rowsBetween(Window.unboundedPreceding, 0)) - F.col("amount")
    ).withColumn("_to", F.col("_from") + F.col("amount"))
    everything = Window.partitionBy(*party)
    both_sides = F.least(
        F.coalesce(F.max(F.when(is_credit, F.col("_to"))).over(everything), F.lit(0)),
        F.coalesce(F.max(F.when(~is_credit, F.col("_to"))).over(everything), F.lit(0)),
    )
    # from each item's start to the next one's, on either list, the same two items meet
    sweep = Window.partitionBy(*party).orderBy("_from", "_credit")
    until_now = sweep.rowsBetween(Window.unboundedPreceding, 0)
    met = placed.withColumn("_end", both_sides).select(
        *party,
        F.last("credit", ignorenulls=True).over(until_now).alias("credit"),
        F.last("charge", ignorenulls=True).over(until_now).alias("charge"),
        (F.least(F.lead("_from").over(sweep), F.col("_end")) - F.col("_from")).alias("amount"),
    )
    return met.where("amount > 0")
