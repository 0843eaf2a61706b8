"""Strict rules stop the job; lenient ones give null."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mise.functions import lesson_shift, parse_date, parse_date_strict, parse_money_strict
from mise.plans import datasets
from tests import golden


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text", ["31/02/2019", "2019-04-06", "1/2/19", " 1/2/2019", "--/--/----"])
def test_strict_date_fails(spark, text):
    with pytest.raises(PySparkException):
        one(spark, parse_date_strict(F.col("v"), "date"), text)


@pytest.mark.parametrize("text", [None, ""])
def test_strict_date_missing_is_null(spark, text):
    assert one(spark, parse_date_strict(F.col("v"), "date"), text) is None


@pytest.mark.parametrize("text", ["31/02/2020", "00/00/0000", "", "2020-02-01", "1/2/2019 "])
def test_lenient_date_is_null(spark, text):
    assert one(spark, parse_date(F.col("v")), text) is None


@pytest.mark.parametrize("text", ["1.234,56", "", "R$ 10,00", "1e3"])
def test_strict_money_fails(spark, text):
    with pytest.raises(PySparkException):
        one(spark, parse_money_strict(F.col("v"), "amount"), text)


@pytest.mark.parametrize("text,want", [("150.5", "150.50"), ("150", "150.00"), ("-2.5", "-2.50")])
def test_money_parses(spark, text, want):
    assert str(one(spark, parse_money_strict(F.col("v"), "amount"), text)) == want


@pytest.mark.parametrize("text", ["8:00", "", "às 10"])
def test_lesson_time_without_two_digits_fails(spark, text):
    with pytest.raises(PySparkException):
        one(spark, lesson_shift(F.col("v")), text)


def test_null_lesson_time_has_no_shift(spark):
    assert one(spark, lesson_shift(F.col("v")), None) is None


def test_malformed_ledger_date_fails_payments(spark):
    ledger = golden.ledger(spark).withColumn(
        "DataPagamento", F.when(F.col("src_pos") == 0, F.lit("31/02/2019")).otherwise(F.col("DataPagamento"))
    )
    df = datasets.payments(ledger, golden.detail(spark), golden.branches(spark))
    with pytest.raises(PySparkException):
        df.collect()


def test_threads_may_write_the_same_marker_at_once(spark, out_dir):
    from concurrent.futures import ThreadPoolExecutor

    from mise.sources import fs

    with ThreadPoolExecutor(8) as pool:
        for n in range(40):
            list(pool.map(lambda _: fs.write_text_new(spark, f"{out_dir}/{n}", "same"), range(8)))
    assert fs.list_names(spark, out_dir) == sorted(str(n) for n in range(40))
