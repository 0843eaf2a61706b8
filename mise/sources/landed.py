"""The log of landed report pages: what was delivered, bound and refused.

Pages are appended in batches (see mise.sources.batches) of these parts:

    <report>     the rows bound from new pages of a report, under its column names
    quarantine   deliveries that could not be bound, with the reason
    deliveries   every delivery of the batch: page_file, landed_at and whether
                 its page was valid

A page file counts once, at its earliest valid delivery, even when it has no
rows. Later batches learn from the small `deliveries` part what is already
known and never read the rows bound before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators.upsert import upsert_latest
from mise.schemas import REPORT_KEYS, REPORTS
from mise.session import ensure_checkpoint_dir
from mise.sources import batches, pages
from mise.sources.tables import Tables

DELIVERY_SCHEMA = "page_file string, landed_at timestamp_ntz, valid boolean"
QUARANTINE_SCHEMA = (
    "page_file string, landed_at timestamp_ntz, report string, branch_code bigint, reason string"
)


def log_path(root: str) -> str:
    return f"{root}/landed"


def report_schema(report: str) -> str:
    _, columns = REPORTS[report]
    cells = ", ".join(f"`{c}` string" for c in columns)
    return f"{cells}, branch_code bigint, src_file string, src_pos int, landed_at timestamp_ntz"


def checked_once(landed: DataFrame) -> DataFrame:
    """The landed pages with their parsed rows, or the reason why there are none;
    checkpointed, so that no later step parses a body again."""
    ensure_checkpoint_dir(landed.sparkSession)
    return pages.check_envelopes(landed).drop("body").checkpoint()


def new_deliveries(checked: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What checked pages add to the deliveries already known: the first valid
    delivery of each new page file, new quarantine rows, and the log of both."""
    seen = known.where("valid").select("page_file").distinct()
    first = pages.first_valid(checked).join(seen, "page_file", "left_anti")
    bad = pages.refused(checked).join(known.where("NOT valid"), ["page_file", "landed_at"], "left_anti")
    log = first.select("page_file", "landed_at", F.lit(True).alias("valid")).unionByName(
        bad.select("page_file", "landed_at", F.lit(False).alias("valid"))
    )
    return first, bad, log


def append(checked: DataFrame, root: str) -> bool:
    """Add checked pages to the log under root; False when all were known.

    The batch is named after the deliveries it adds, so an attempt repeated or
    raced over the same pages is one batch.
    """
    spark = checked.sparkSession
    path = log_path(root)
    known = batches.read_batches(spark, path, DELIVERY_SCHEMA, part="deliveries")
    first, bad, log = new_deliveries(checked, known)
    log = log.checkpoint()
    count, digest = log.agg(F.count("*"), F.bit_xor(F.xxhash64("page_file", "landed_at", "valid"))).first()
    if not count:
        return False
    bound = pages.bind_rows(first.persist(StorageLevel.MEMORY_AND_DISK))
    parts = {r: pages.named_rows(bound, r) for r in REPORTS} | {"quarantine": bad, "deliveries": log}
    try:
        batches.write_parts(spark, parts, path, f"{count}x{digest & (1 << 64) - 1:016x}")
    finally:
        first.unpersist()
    return True


def read_landed(spark: SparkSession, root: str, report: str, keys: Iterable[str] | None = None) -> DataFrame:
    """The rows of one report bound so far, or in some batches only."""
    return batches.read_batches(spark, log_path(root), report_schema(report), keys, part=report)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries refused so far."""
    return batches.read_batches(spark, log_path(root), QUARANTINE_SCHEMA, part="quarantine")


class CurrentTables(Tables):
    """The report tables of a folder with everything in the log merged in, or only
    the batches in `keys`.

    Ledger and enrolment rows replace older versions of their payment or
    enrolment; the other reports have no key, and their rows are added. The
    merge starts from the given tables and the whole log each time, so it does
    not matter in how many runs the pages arrived.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, keys: Iterable[str] | None = None):
        super().__init__(spark, tables_dir)
        self.root = root
        self.keys = keys

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        report = next((r for r, (t, _) in REPORTS.items() if t == name), None)
        if report is None:
            return table
        rows = read_landed(self.spark, self.root, report, self.keys).select(*table.columns)
        key = REPORT_KEYS.get(report)
        return upsert_latest(table, rows, key) if key else table.unionByName(rows)
