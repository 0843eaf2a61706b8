"""Streaming jobs: batches in landing order, a restart and a re-delivered page file."""

import datetime as dt
import tempfile
from collections import Counter

from mise.operators.upsert import upsert_latest


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def land(spark, df, folder, name):
    """Deliver df as one Parquet file named `name` into folder."""
    staged = tempfile.mkdtemp(prefix="mise-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staged + "/p")
    import glob
    import os
    import shutil
    os.makedirs(folder, exist_ok=True)
    src = glob.glob(staged + "/p/*.parquet")[0]
    shutil.copy(src, f"{folder}/{name}.parquet")


def made_up_ledger_pages(spark):
    """Made-up ledger pages: a payment updated twice, a bad page, and the
    first page delivered again later with the same body."""
    t = dt.datetime(2024, 7, 1)
    row = lambda pid, state: '["%s","N","D","R$ 1","R$ 1","R$ 0","PIX","C","01/01/2024","01/2024","01/01/2024","%s","1.00","1.00","0.00"]' % (pid, state)
    b1 = '{"aaData": [%s, %s]}' % (row("1", "pendiente"), row("2", "confirmado"))
    b2 = '{"aaData": [%s]}' % row("1", "confirmado")
    mk = lambda f, when, body: (f, "ledger", 1, 1, 1, 1, when, body)
    return [
        [mk("ledger/branch=1/run=1/page-00001.json", t, b1)],
        [mk("ledger/branch=1/run=2/page-00001.json", t + dt.timedelta(days=1), "<html>"),
         mk("ledger/branch=1/run=3/page-00001.json", t + dt.timedelta(days=2), b2)],
        [mk("ledger/branch=1/run=1/page-00001.json", t + dt.timedelta(days=3), b1)],
    ]


def test_upsert_is_idempotent_on_made_up_rows(spark):
    schema = "CodigoCobranca string, Estado string, branch_code bigint, src_file string, src_pos int, landed_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    base = spark.createDataFrame([("1", "pendiente", 1, "a", 0, t), (None, "x", 1, "a", 1, t), ("1", "old", 1, "a", 2, t)], schema)
    cands = spark.createDataFrame([
        ("1", "confirmado", 1, "b", 0, t + dt.timedelta(days=2)),
        ("1", "anulado", 1, "c", 5, t + dt.timedelta(days=1)),
        (None, "y", 1, "b", 1, t + dt.timedelta(days=2)),
    ], schema)
    once = upsert_latest(base, cands, "CodigoCobranca")
    assert sorted(((r["CodigoCobranca"], r["Estado"]) for r in once.collect()), key=repr) == sorted(
        [("1", "confirmado"), (None, "x"), (None, "y")], key=repr)
    assert rows(upsert_latest(once, cands, "CodigoCobranca")) == rows(once)
