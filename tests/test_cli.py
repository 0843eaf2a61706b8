"""The command line runs a report and the refresh."""

import tempfile

from mise.__main__ import main
from mise.plans import reports
from tests.conftest import data_dir


def test_report_command_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="mise-cli-") + "/overdue"
    assert main(["report", "summary_overdue", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["Unidade", "CodigoAluno"]


def test_refresh_command(spark):
    out = tempfile.mkdtemp(prefix="mise-cli-")
    assert main(["refresh", data_dir("sf0.001"), out]) == 0


def test_stream_commands(spark):
    tables = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="mise-cli-") + "/landing"
    spark.read.parquet(f"{tables}/landed_pages.parquet").write.parquet(landing)
    for name in ("stream-pages", "stream-ledger", "stream-attendance"):
        out = tempfile.mkdtemp(prefix="mise-cli-")
        after = [] if name == "stream-pages" else [tables]
        assert main([name, landing, f"{out}/out", f"{out}/checkpoint", *after, "--files-per-batch", "5"]) == 0


def test_loaders_take_branches(spark):
    every = reports.load_debts(spark, data_dir("sf0.01"))
    code = spark.read.parquet(f"{data_dir('sf0.01')}/branches.parquet").first()
    some = reports.load_debts(spark, data_dir("sf0.01"), [code.branch_code])
    assert some.count() == every.where(every.Unidade == code.branch_label).count() > 0
