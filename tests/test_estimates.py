"""Queries without DuckDB SQL: checked against exact or brute-force answers."""

import math
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mise.plans import attendance, finance, identity, risk
from mise.plans.reports import Reports
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_student_estimates_within_five_percent(spark, scale):
    d = data_dir(scale)
    est = {(r["Unidade"], r["year"], r["month"]): r["students_est"]
           for r in attendance.approx_distinct_students_by_month(spark, d).collect()}
    att = Reports(spark, d).attendance.where(F.col("DataAula").isNotNull() & (F.col("Presente") == "Presente"))
    exact = {(r["Unidade"], r["y"], r["m"]): r["n"] for r in att.groupBy(
        "Unidade", F.year("DataAula").alias("y"), F.month("DataAula").alias("m")
    ).agg(F.count_distinct("CodigoAluno").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_payment_quantiles_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    got = {r["Unidade"]: r for r in finance.approx_payment_quantiles(spark, d).collect()}
    ledger = spark.read.parquet(f"{d}/payment_ledger.parquet")
    branches = {r["branch_code"]: r["branch_label"] for r in spark.read.parquet(f"{d}/branches.parquet").collect()}
    values = defaultdict(list)
    for r in ledger.where((F.col("Estado") == "confirmado") & F.col("Valor").isNotNull()).collect():
        values[branches.get(r["branch_code"])].append(float(r["Valor"]))
    assert set(got) == set(values)
    for unit, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[unit]["payments"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            v = got[unit][col]
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            tol = 0.01 * n
            assert lo - tol <= target <= hi + tol, (unit, col, v, target, lo, hi)


def _union_find_components(spark, d):
    keys = identity.student_keys(spark, d).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in keys:
        a, b = find(("n", r["node"])), find(("k", r["key"]))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for r in keys:
        members[find(("n", r["node"]))].add(r["node"])
    out = {}
    for nodes in members.values():
        if len(nodes) >= 2:
            for n in nodes:
                out[n] = (min(nodes), len(nodes))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_links_match_union_find(spark, scale):
    d = data_dir(scale)
    got = {f"{r['Unidade']}|{r['CodigoAluno']}": (r["person_key"], r["component_size"])
           for r in identity.student_identity_links(spark, d).collect()}
    assert got == _union_find_components(spark, d)
    assert got


def test_long_chain_of_shared_keys_is_one_person(spark):
    n = 1000
    keys = [(f"B|{i:04d}", f"doc:{k}") for i in range(n) for k in (i, i + 1)]
    got = identity.linked_students(spark.createDataFrame(keys, "node string, key string")).collect()
    assert {r["node"]: r["component"] for r in got} == {f"B|{i:04d}": "B|0000" for i in range(n)}


def test_withdrawal_risk_ranks_held_out_enrolments(spark):
    d = data_dir("sf0.1")
    scored = risk.withdrawal_risk_model(spark, d)
    rows = scored.collect()
    assert rows and all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert all(r["Matricula"][-1] in "01" for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        scored.withColumn("label", F.col("withdrawn").cast("double"))
    )
    assert auc >= 0.75, auc


def test_ledger_newest_first_order(spark):
    d = data_dir("sf0.01")
    rows = finance.ledger_newest_first(spark, d).collect()
    by_unit = defaultdict(list)
    for r in rows:
        by_unit[r["Unidade"]].append(r)
    for unit, rs in by_unit.items():
        assert [r["position"] for r in rs] == list(range(1, len(rs) + 1))
        numeric = [int(r["CodigoCobranca"]) for r in rs
                   if r["CodigoCobranca"] is not None and r["CodigoCobranca"].isdigit()]
        assert numeric == sorted(numeric, reverse=True)
    keys = [(r["Unidade"], r["position"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1]))


def test_ledger_order_ties_and_text_ids(spark):
    # Made-up ids: equal numbers written differently tie and keep source order.
    from mise.operators.ranking import positions_in_sorted_groups

    rows = [("N", "7", 0), ("N", "007", 1), ("N", "10", 2), ("N", "abc", 3), ("N", None, 4),
            ("N", "abd", 5), ("N", "9" * 45, 6)]
    df = spark.createDataFrame([(u, c, "f", p) for u, c, p in rows],
                               "Unidade string, CodigoCobranca string, src_file string, src_pos int")
    got = [r["src_pos"] for r in positions_in_sorted_groups(df, "Unidade", finance.newest_first_order()).collect()]
    assert got == [6, 2, 0, 1, 5, 3, 4]


def test_identity_chain_through_document_and_email(spark):
    # Made-up keys: A and B share a document, B and C an e-mail.
    keys = spark.createDataFrame(
        [("U|1", "doc:1"), ("U|2", "doc:1"), ("U|2", "mail:x"), ("V|3", "mail:x"), ("W|4", "doc:9")],
        "node string, key string",
    )
    persons = {r["node"]: r["component"] for r in identity.linked_students(keys).collect()}
    assert persons == {"U|1": "U|1", "U|2": "U|1", "V|3": "U|1", "W|4": "W|4"}
