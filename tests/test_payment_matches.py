"""Probable payment matches against trying every pair in order of closeness."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest

from mise.operators.matching import match_best_first
from mise.plans import payment_matches
from mise.schemas import DETAIL_COLUMNS
from tests.compare import duck
from tests.conftest import data_dir


def day(text):
    try:
        return dt.datetime.strptime(text or "", "%d/%m/%Y").date()
    except ValueError:
        return None


def words(name):
    plain = unicodedata.normalize("NFD", (name or "").lower())
    return set("".join(c for c in plain if not unicodedata.combining(c)).split())


def every_pair(tables_dir):
    con = duck(tables_dir)
    rows = {t: con.sql(f"SELECT * FROM {t} WHERE CodigoCobranca IS NOT NULL ORDER BY src_file, src_pos").fetchdf().astype(object)
            for t in ("payment_ledger", "payment_detail")}
    sides = []
    for table in rows.values():
        groups = defaultdict(list)
        for row in table.where(table.notna(), None).to_dict("records"):
            groups[row["branch_code"], row["CodigoCobranca"]].append(row)
        sides.append(groups)
    ledger, detail = sides
    pairs = []
    for (branch, payment), (p, *_) in ((k, r) for k, r in ledger.items() if k not in detail):
        for (other, orphan), lines in ((k, r) for k, r in detail.items() if k not in ledger and k[0] == branch):
            o, a, b = lines[0], day(p["DataPagamento"]), day(lines[0]["Data"])
            if not a or not b or abs((a - b).days) > 7:
                continue
            numbers = [re.sub("[^0-9]", "", x["Documento"] or "") for x in (p, o)]
            same, names = numbers[0] == numbers[1] != "", (words(p["Nome"]), words(o["Nome"]))
            shared, union = len(names[0] & names[1]), len(names[0] | names[1])
            if same or union and 3 * shared >= 2 * union:
                once = {tuple(x[c] for c in DETAIL_COLUMNS): x["Valor"] for x in lines}
                total = sum(Decimal(v) for v in once.values() if v is not None)
                gap = None if p["Valor"] is None else Decimal(p["Valor"]) - total
                pairs.append(((gap is None, abs(gap or 0), abs((a - b).days), payment, orphan), branch, gap, same))
    labels = dict(con.sql("SELECT branch_code, branch_label FROM branches").fetchall())
    used, taken = set(), set()
    for (_, _, apart, payment, orphan), branch, gap, same in sorted(pairs, key=lambda x: x[0]):
        if not used & {("p", branch, payment), ("o", branch, orphan)}:
            used |= {("p", branch, payment), ("o", branch, orphan)}
            taken.add((labels.get(branch), payment, orphan, gap, apart, same))
    return taken


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_trying_every_pair(spark, scale):
    got = payment_matches.probable_payment_matches(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in got} == every_pair(data_dir(scale)) and len(got) == len({tuple(r) for r in got})


def test_chains_of_pairs_take_several_rounds(spark):
    rows = [(a, b, a + b) for a in range(30) for b in (a, a + 1)]  # each pair blocks the next
    pairs = spark.createDataFrame(rows, "a int, b int, place int")
    taken = match_best_first(pairs, ["a"], ["b"], "place").collect()
    assert {(r.a, r.b) for r in taken} == {(a, a) for a in range(30)}
    assert match_best_first(pairs.limit(0), ["a"], ["b"], "place").count() == 0
