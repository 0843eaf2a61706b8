"""The log of landed pages, the refresh that builds on it, and what it reports."""

import datetime as dt

from pyspark.sql import functions as F

from mise import schemas
from mise.plans import changes, landing, refresh
from mise.sources import landed
from mise.sources.datasets import current_folder, read_dataset
from mise.streaming.common import LANDED_SCHEMA
from tests import golden

START = dt.datetime(2024, 7, 1)


def page(spark, day, body, name="debts/branch=1/run=1/page-00001.json"):
    """One made-up delivery of a debt report page."""
    row = (name, "debts", 1, 1, 1, 1, START + dt.timedelta(days=day), body)
    return spark.createDataFrame([row], LANDED_SCHEMA)


def test_a_page_without_rows_is_remembered(spark, out_dir):
    empty, late = page(spark, 0, '{"aaData": []}'), page(spark, 1, '{"aaData": [["7"]]}')
    assert landed.append(landed.checked_once(empty), out_dir)
    assert not landed.append(landed.checked_once(empty), out_dir)
    assert not landed.append(landed.checked_once(late), out_dir)
    assert landed.read_landed(spark, out_dir, "debts").count() == 0


def test_a_refused_page_counts_once_it_is_valid(spark, out_dir):
    name = "debts/branch=1/run=2/page-00001.json"
    for day, body in enumerate(["<html>", '{"aaData": [["7"]]}', "<html>"]):
        landed.append(landed.checked_once(page(spark, day, body, name)), out_dir)
    assert [r.CodigoAluno for r in landed.read_landed(spark, out_dir, "debts").collect()] == ["7"]
    assert landed.read_quarantine(spark, out_dir).count() == 2


def test_new_debts_are_added_to_the_published_ones(spark, out_dir, monkeypatch):
    tables = golden.write_tables(spark, f"{out_dir}/tables")
    refresh.refresh_reports(spark, tables, out_dir)
    first = read_dataset(spark, out_dir, "dividas")

    def after_page(number):
        """Debts after one more page, and how many of them the last refresh wrote."""
        new = page(spark, number, '{"aaData": [["7"]]}', f"debts/branch=1/run=1/page-0000{number}.json")
        refresh.refresh_landed_reports(spark, tables, new, out_dir)
        written = spark.read.parquet(f"{out_dir}/dividas/{current_folder(spark, out_dir, 'dividas')}")
        return read_dataset(spark, out_dir, "dividas").count() - first.count(), written.count()

    assert after_page(1) == (1, 1)
    assert after_page(2) == (2, 1)
    monkeypatch.setattr(refresh, "MOST_FOLDERS", 3)  # small files are put together again
    assert after_page(3) == (3, first.count() + 3)
    golden.write_tables(spark, f"{out_dir}/other")
    refresh.refresh_landed_reports(spark, f"{out_dir}/other", page(spark, 1, "{}"), out_dir)
    written = spark.read.parquet(f"{out_dir}/dividas/{current_folder(spark, out_dir, 'dividas')}")
    assert written.count() == first.count() + 3


def test_changes_are_found_by_digests_of_rows(spark):
    values = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("a", "1:b"), ("a1:", "b"), (None, None), ("-", None)]
    rows = spark.createDataFrame(values, "x string, y string")
    assert rows.select(changes.row_digest(["x", "y"])).distinct().count() == len(values)
    plan = changes.row_changes(*[rows.withColumn("Unidade", F.lit("a"))] * 2)._jdf.queryExecution().toString()
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("x#" in line or "y#" in line for line in keys)


def test_changes_count_repeated_rows(spark):
    schema = "Unidade string, v int, UltimaFreqLancada int"
    before = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("a", None, 1), ("b", 1, 1), (None, 1, 1)], schema)
    after = spark.createDataFrame([("a", 1, 2), ("a", None, 2), ("a", 3, 2), ("c", 1, 2), (None, 1, 1)], schema)
    got = {r.Unidade: tuple(r)[1:] for r in changes.row_changes(before, after).collect()}
    assert got == {"a": (3, 3, 1, 1), "b": (1, 0, 0, 1), "c": (0, 1, 1, 0), None: (1, 1, 0, 0)}
