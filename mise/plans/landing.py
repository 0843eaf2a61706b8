"""Jobs over landed report pages: binding, quarantine, fetch completeness,
and merging landed ledger and enrolment rows into their report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators import attach_branch_label
from mise.operators.upsert import state_transitions, upsert_latest
from mise.schemas import LEDGER_COLUMNS
from mise.session import ensure_checkpoint_dir
from mise.sources import fs, landed, pages
from mise.sources.datasets import folder_path, output_root, publish, stage_parquet
from mise.sources.tables import Tables


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).landed_pages


def _version(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    return fs.fingerprint(spark, Tables(spark, tables_dir).paths(*tables), salt="landing-2")


def ingest_landed_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bind every valid landed page (each page file once, at its earliest
    valid delivery) into report rows of text cells.

    Also adds the pages that were not known yet to the log of landed pages
    (see mise.sources.landed) under the output root: one table per report, and
    the quarantine list, so pages that cannot be bound can be fetched again.
    Returns the bound rows.
    """
    checked = landed.checked_once(_landed(spark, tables_dir))
    landed.append(checked, output_root(spark, output_dir))
    return pages.bind_rows(pages.first_valid(checked)).select(*pages.BOUND_COLUMNS)


def _publish_quarantine(spark: SparkSession, landed_pages: DataFrame, root: str, version: str) -> DataFrame:
    folder = stage_parquet(pages.quarantine(landed_pages), root, "quarantine", version)
    publish(spark, root, "quarantine", folder)
    return spark.read.parquet(folder_path(root, "quarantine", folder))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every landed delivery that cannot be bound, with the reason; written
    as the quarantine table under the output root."""
    root = output_root(spark, output_dir)
    version = _version(spark, tables_dir, "landed_pages")
    return _publish_quarantine(spark, _landed(spark, tables_dir), root, version)


def fetch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report fetch: pages announced, received and bound, and whether
    the fetch delivered all of its pages."""
    return pages.fetch_completeness(_landed(spark, tables_dir))


def _candidates(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    """The landed rows of one report; checkpointed, since a merge reads them several times."""
    ensure_checkpoint_dir(spark)
    delivered = _landed(spark, tables_dir).where(F.col("report") == report)
    return pages.named_rows(pages.bind_pages(delivered), report).checkpoint()


def merged_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment ledger with the landed ledger rows merged in."""
    base = Tables(spark, tables_dir).payment_ledger
    return upsert_latest(base, _candidates(spark, tables_dir, "ledger"), "CodigoCobranca")


def merged_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolment report with the landed enrolment rows merged in."""
    base = Tables(spark, tables_dir).enrolment_report
    return upsert_latest(base, _candidates(spark, tables_dir, "enrolments"), "Matricula")


def _publish_table(spark: SparkSession, df: DataFrame, tables_dir: str, name: str,
                   output_dir: str | None, inputs: list[str]) -> DataFrame:
    root = output_root(spark, output_dir)
    folder = stage_parquet(df, root, name, _version(spark, tables_dir, *inputs))
    publish(spark, root, name, folder)
    return spark.read.parquet(folder_path(root, name, folder))


def upsert_payment_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge landed ledger rows into the payment ledger (latest version of
    each payment wins) and publish the result as the new ledger table."""
    return _publish_table(spark, merged_ledger(spark, tables_dir), tables_dir, "payment_ledger",
                          output_dir, ["payment_ledger", "landed_pages"])


def upsert_enrolments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge landed enrolment rows into the enrolment report (latest version
    of each enrolment wins) and publish it as the new enrolment table."""
    return _publish_table(spark, merged_enrolments(spark, tables_dir), tables_dir, "enrolment_report",
                          output_dir, ["enrolment_report", "landed_pages"])


def ledger_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How landed ledger updates change the state of payments in the ledger."""
    base = Tables(spark, tables_dir).payment_ledger
    return state_transitions(base, _candidates(spark, tables_dir, "ledger"), "CodigoCobranca", "Estado")


def version_history(ledger: DataFrame, landed_rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Every version of each payment with the time it was valid.

    Deliveries of a payment are taken in landing order. One that repeats all
    cells of the delivery before it opens no version; a state that comes back
    later does. Rows without a payment id are left out.
    """
    delivery = Window.partitionBy("branch_code", "CodigoCobranca").orderBy("landed_at", "src_file", "src_pos")
    cells = F.struct(*LEDGER_COLUMNS)
    rows = ledger.unionByName(landed_rows.select(*ledger.columns)).where("CodigoCobranca IS NOT NULL")
    versions = rows.withColumn("_before", F.lag(cells).over(delivery)).where(~F.col("_before").eqNullSafe(cells))
    until = F.lead("landed_at").over(delivery)
    dated = versions.withColumns({
        "version": F.row_number().over(delivery).cast("bigint"),
        "valid_to": until,
        "current": ~F.lead(F.lit(True), 1, False).over(delivery),
    })
    return attach_branch_label(dated, branches).select(
        "Unidade", "CodigoCobranca", "version", "Estado", "Valor", "DataPagamento", "DataVencimento",
        F.col("landed_at").alias("valid_from"), "valid_to", "current",
    )


def ledger_version_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the history of every payment in the ledger, for audits of past states."""
    t = Tables(spark, tables_dir)
    history = version_history(t.payment_ledger, _candidates(spark, tables_dir, "ledger"), t.branches)
    return _publish_table(spark, history, tables_dir, "ledger_history", output_dir,
                          ["payment_ledger", "landed_pages", "branches"])
