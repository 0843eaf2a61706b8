"""Mixing of sources to target weights, by a proportionally fair schedule.

Each source is a stream of blocks of equal size. The k-th block of a source with
weight w may start from k / w on and is due by (k + 1) / w; of the blocks that may
start, the one due first goes next. While all sources last, none is ever a whole
block ahead of its weight or behind it. A source that runs out leaves its turns to
the others.

The bound holds for any number of sources and any length, as weights are reckoned
with as exact fractions. The driver puts the blocks in order; it sees the sources'
sizes only, and a block stands for BLOCK_BYTES of text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.shared import running_total, staged, with_row

BLOCK_BYTES = 1 << 18
AT_ONCE = 500_000  # blocks whose turns are in memory together
UNTARGETED = 1 / 1_000  # what all sources without a target weigh together, to the others' 1

_TURN = pa.schema(
    [("source", pa.string())]
    + [(name, pa.int64()) for name in ("stream", "block", "release", "deadline", "turn")]
)


def turns(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """The turns of all blocks as (stream, block, release, deadline, turn), where stream
    i has weights[i] and blocks[i]: earliest deadline first."""
    ratios = [float(w).as_integer_ratio() for w in weights]
    # denominators are powers of two, so the largest is a multiple of each
    scale = max((below for _, below in ratios), default=1)
    parts = [above * (scale // below) for above, below in ratios]
    total = sum(parts)
    waiting = [(0, stream, 0) for stream, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int, int]] = []
    turn = 0
    while waiting or ready:
        if not ready:
            turn = max(turn, waiting[0][0])
        while waiting and waiting[0][0] <= turn:
            release, stream, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-((block + 1) * total // -parts[stream]), stream, block, release))
        deadline, stream, block, release = heapq.heappop(ready)
        yield stream, block, release, deadline, turn
        if block + 1 < blocks[stream]:
            heapq.heappush(waiting, ((block + 1) * total // parts[stream], stream, block + 1))
        turn += 1


def _block_turns(rows: DataFrame, targets: DataFrame, block_bytes: int) -> DataFrame:
    """The turn of every block: source, stream, block, release, deadline, turn."""
    blocks = F.ceil(F.sum("size") / F.lit(block_bytes)).alias("blocks")
    sources = rows.groupBy("source").agg(blocks).join(targets.select("source", "weight"), "source", "left")
    found = sorted((r["source"], r["blocks"], r["weight"]) for r in sources.collect())
    known = float(sum(w for *_, w in found if w is not None)) or 1.0
    others = known * UNTARGETED / max(sum(w is None for *_, w in found), 1)
    planned = turns([others if w is None else w for *_, w in found], [n for _, n, _ in found])
    parts = []
    while (some := list(islice(planned, AT_ONCE))) or not parts:
        streams, *numbers = zip(*some) if some else [()] * 5
        columns = [[found[s][0] for s in streams], streams, *numbers]
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, _TURN)], schema=_TURN)
        parts.append(staged(rows.sparkSession.createDataFrame(table), "turns"))
    return reduce(DataFrame.union, parts)


def natural_weights(docs: DataFrame, exponent: float, text: str = "text", source: str = "source") -> DataFrame:
    """Weights (source, weight) between the sources' sizes (exponent 1) and equal
    shares (exponent 0)."""
    size = F.sum(F.octet_length(F.coalesce(F.col(text), F.lit(""))) + F.lit(1))
    return docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("source")).agg(
        F.pow(size, F.lit(exponent)).alias("weight")
    )


def _scheduled(rows: DataFrame, targets: DataFrame, block_bytes: int) -> DataFrame:
    """rows (source, size, _row, ...) with stream, block, release, deadline and turn."""
    placed = running_total(rows, ["source"], F.col("size"), "_start")
    placed = placed.withColumn("block", F.floor(F.col("_start") / F.lit(block_bytes))).drop("_start")
    return placed.join(_block_turns(rows, targets, block_bytes), ["source", "block"])


def _sized(text: str, source: str) -> dict[str, Column]:
    size = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long") + F.lit(1)
    return {"source": F.coalesce(F.col(source), F.lit("")), "size": size}


def schedule(
    docs: DataFrame, targets: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """When each document's turn comes: doc_id, source, size, stream, block, release,
    deadline and turn, the last three counted in blocks of the whole mixture.

    docs has doc_id, text and source; targets has source and weight, over zero.
    Documents keep their order within a source. size is the text's bytes and one
    more. A missing text counts as empty and a missing source as the source named
    "". Sources without a target share a thousandth of the turns. stream numbers the
    sources by name. Repeated rows are scheduled each; no documents give no rows.
    """
    sized = _sized("text", "source")
    rows = staged(with_row(docs.select("doc_id", *[c.alias(n) for n, c in sized.items()])), "mixing")
    return _scheduled(rows, targets, block_bytes).select(
        "doc_id", "source", "size", "stream", "block", "release", "deadline", "turn"
    )


def mixed(docs: DataFrame, targets: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents with all their columns, in the order of the mixture: written to
    files, the first file holds the first turns."""
    sized = _sized("text", "source")
    boxed = docs.select(F.struct("*").alias("doc"), *[c.alias(n) for n, c in sized.items()])
    rows = staged(with_row(boxed), "mixing")
    turns = _scheduled(rows.drop("doc"), targets, block_bytes).select("_row", "turn")
    ordered = rows.select("_row", "doc").join(turns, "_row")
    return (
        ordered.repartitionByRange("turn", "_row").sortWithinPartitions("turn", "_row").select("doc.*")
    )
