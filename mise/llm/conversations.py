"""Repair of chat conversations with as few changes as possible.

A conversation in good order has an optional system turn and then pairs of a user's and
an assistant's turn. Turns that are blank or repeat an earlier one must go; turns that
break off in mid-sentence should. What to keep, relabel, delete or insert is a shortest
path through a graph with a node per turn and state of that order.

A path's weight is one whole number. Its high digits are the cost. Below them every turn
has three digits of its own, for the letters of the edits made there, padded with zeros
at the end: so the least number is the cheapest repair and, of several, the one whose
letters come first in the alphabet. The letters, one per edit, are the audit from which
the repair can be replayed.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mise.llm.shared import staged

DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"  # digits 1 to 4, in alphabetical order
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # added for a turn that breaks off and stays

# The orderly conversation (s?(ua)+)? as states: what may follow each of them.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}  # the roles that an edit may give

# A turn for the graph is one byte: its role's initial and its fault.
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = " sua"  # a space for any other role

DIGIT_BITS = 3
TURN_BITS = 3 * DIGIT_BITS  # at most two insertions make sense before a turn's own edit
# Weights cover this many turns at once. Different edits at one node have different
# letters, so what comes after a stretch cannot decide a tie within it.
STRETCH = 256

_SPACE = " \t\n\x0b\f\r"


def _digits(letters: str) -> int:
    """Letters as digits, padded with zeros at the end."""
    padded = letters.ljust(TURN_BITS // DIGIT_BITS)
    return sum((LETTERS.find(x) + 1) << DIGIT_BITS * i for i, x in enumerate(reversed(padded)))


def given_role(state: int) -> int:
    """The state after a turn whose role an edit chose; there is only one choice."""
    return next(after for after in NEXT[state].values() if after in ROLES)


def step(state: int, letter: str, initial: str) -> int:
    """The state after an edit of a turn with this role's initial."""
    if letter == DELETE:
        return state
    return NEXT[state][initial] if letter == KEEP else given_role(state)


@lru_cache(maxsize=None)
def _edges(turn: int | None) -> list[list[tuple[int, int, int]]]:
    """Per state the ways past a turn, or past the end: (state after, cost, digits)."""
    edges: list[list[tuple[int, int, int]]] = []
    for start in NEXT:
        ways, state, inserted = [], start, ""
        for _ in range(3):
            cost = COST[INSERT] * len(inserted)
            if turn is None:
                if state in COMPLETE:
                    ways.append((state, cost, _digits(inserted)))
            else:
                initial, fault = INITIALS[turn % 4], FAULTS[turn // 4]
                ways.append((state, cost + COST[DELETE], _digits(inserted + DELETE)))
                if fault not in ("blank", "duplicate"):
                    cost += TRUNCATED_COST if fault == "truncated" else 0
                    ways.append((given_role(state), cost + COST[REROLE], _digits(inserted + REROLE)))
                    if initial in NEXT[state]:
                        ways.append((NEXT[state][initial], cost + COST[KEEP], _digits(inserted + KEEP)))
            state, inserted = given_role(state), inserted + INSERT
        edges.append(ways)
    return edges


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits' letters."""
    nodes: list[int | None] = [*turns, None]
    costs = [0] * len(NEXT)  # from each state behind the stretch at hand
    stretches = []
    for end in range(len(nodes), 0, -STRETCH):
        start = max(0, end - STRETCH)
        bits = TURN_BITS * (end - start)
        weights = [cost << bits for cost in costs]
        for place, turn in enumerate(reversed(nodes[start:end])):
            shift = TURN_BITS * place
            weights = [
                min(((cost << bits) + (digits << shift) + weights[after] for after, cost, digits in ways))
                for ways in _edges(turn)
            ]
        costs = [weight >> bits for weight in weights]
        stretches.append((start, end, weights))
    audit, state = [], START
    for start, end, weights in reversed(stretches):
        turn, digits = start, weights[state]
        for shift in range(TURN_BITS * (end - start) - DIGIT_BITS, -1, -DIGIT_BITS):
            digit = digits >> shift & (1 << DIGIT_BITS) - 1
            if digit:
                letter = LETTERS[digit - 1]
                audit.append(letter)
                state = step(state, letter, INITIALS[turns[turn] % 4] if letter == KEEP else "")
                turn += letter != INSERT
    return costs[START], "".join(audit)


def _named(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns used, by fixed names and without missing texts or roles, and what
    orders turns that share a number: role, start of the text, and a digest of both."""
    named = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return named.withColumns({"digest": F.unhex(F.md5(said)), "start": F.left("text", F.lit(50))})


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's turns together and in order."""
    order = [*first, F.asc_nulls_first("turn"), "role", "start", "digest"]
    return turns.repartition("conv").sortWithinPartitions("conv", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def audits(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: conv, what is wrong with it, and its cheapest repair.

    gaps are turn numbers missing between the first and the last; blank, duplicate and
    truncated count turns by their first fault, illegal the neighbours whose roles do not
    follow each other. cost and audit are of the repair that `repaired` carries out.

    Turns go by number, missing ones first; those that share a number go by role, then text.
    A missing role or text is a blank one, so the turn is deleted or gets a role. Other
    columns are ignored. No rows give no rows. An audit has a letter per turn, so a
    conversation's turns, a byte each, pass through one task; their texts do not.
    """
    said, initial = F.rtrim("text", F.lit(_SPACE)), F.left("role", F.lit(1))
    judged = _named(turns, conv, turn, role, text).select(
        "conv", "turn", "role", "start", "digest",
        (said == "").alias("blank"),
        F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.coalesce(*[F.when(initial == x, F.lit(i)) for i, x in enumerate(INITIALS) if i], F.lit(0)).alias("initial"),
    )  # texts stay behind
    earlier = Window.partitionBy("conv", "digest").orderBy(F.asc_nulls_first("turn"))
    judged = judged.withColumn("seen", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("blank"), 1).when(F.col("seen"), 2).when(~F.col("ended"), 3).otherwise(0)
    coded = judged.withColumn("code", fault * 4 + F.col("initial"))
    ordered = _in_order(coded).select("conv", "turn", "code")

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examined() -> Iterator[tuple]:
            for key, group in groupby(_rows(batches), itemgetter(0)):
                codes, first, last, numbers = bytearray(), None, None, 0
                for _, number, code in group:
                    codes.append(code)
                    if number is not None and number != last:
                        first, last, numbers = number if first is None else first, number, numbers + 1
                roles = bytes(c % 4 for c in codes).translate(_INITIAL_BYTES)
                faults = Counter(c // 4 for c in codes)
                illegal = sum(roles[i : i + 2] not in (b"su", b"ua", b"au") for i in range(len(roles) - 1))
                gaps = last - first + 1 - numbers if numbers else 0
                yield key, gaps, faults[1], faults[2], faults[3], illegal, *cheapest_edits(bytes(codes))

        yield from _batches(examined(), schema)

    kind = turns.schema[conv].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv", to_arrow_type(kind)), *[(c, pa.int64()) for c in counts], ("audit", pa.string())])
    columns = ", ".join(f"{c} long" for c in counts)
    return ordered.mapInArrow(examine, f"conv {kind.simpleString()}, {columns}, audit string")


_INITIAL_BYTES = INITIALS.encode().ljust(256)


def replay(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns (role, text) of a conversation, by its audit."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter != DELETE:
            state = step(state, letter, role[:1])
            yield role if letter == KEEP else ROLES[state], text


def repaired(
    turns: DataFrame, audited: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations (conv, place, role, text), place counting from 1.

    audited is what `audits` returns for the same turns. Texts are read one by one, so a
    conversation may be of any length. Its rows stay together and in order.
    """
    named = _named(turns, conv, turn, role, text).withColumn("edits", F.lit(None).cast("string"))
    both = named.unionByName(audited.select("conv", F.col("audit").alias("edits")), allowMissingColumns=True)
    ordered = _in_order(both, F.col("edits").isNull()).select("conv", "edits", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[tuple]:
            for key, group in groupby(_rows(batches), itemgetter(0)):
                _, edits, _, _ = next(group)
                for place, turn in enumerate(replay(edits, (row[2:] for row in group)), 1):
                    yield key, place, *turn

        yield from _batches(lines(), schema)

    kind = turns.schema[conv].dataType
    schema = pa.schema([("conv", to_arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(repair, f"conv {kind.simpleString()}, place long, role string, text string")


def transcript_digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv, sha256) of each conversation as lines `role:text`; the rows must be as
    `repaired` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for key, group in groupby(_rows(batches), itemgetter(0)):
                total = hashlib.sha256()
                for _, place, role, text in group:
                    total.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
                yield key, total.hexdigest()

        yield from _batches(digests(), schema)

    kind = repaired_turns.schema["conv"].dataType
    schema = pa.schema([("conv", to_arrow_type(kind)), ("sha256", pa.string())])
    return repaired_turns.mapInArrow(digest, f"conv {kind.simpleString()}, sha256 string")


def audits_with_digests(turns: DataFrame) -> DataFrame:
    """What `audits` finds, and the digest of each repaired conversation."""
    audited = staged(audits(turns), "conversation-audits")
    digests = transcript_digests(repaired(turns, audited))
    nothing = hashlib.sha256().hexdigest()
    return audited.join(digests, "conv", "left").withColumn("sha256", F.coalesce("sha256", F.lit(nothing)))
