"""Merging landed rows into report tables, and the landing jobs' writes."""

import pytest
from pyspark.sql import functions as F
from mise.plans import landing
from mise.sources import landed
from tests.conftest import data_dir


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_upsert_job_publishes_the_new_ledger(spark, out_dir):
    d = data_dir("sf0.01")
    published = landing.upsert_payment_ledger(spark, d, out_dir)
    assert published.count() == landing.merged_ledger(spark, d).count()
    assert published.where(F.col("src_file").contains("run=000-001")).count() > 0
