"""Copies of the report tables without personal data."""

import pytest
from pyspark.sql import functions as F

from mise import schemas
from mise.plans import pseudonyms
from mise.plans.reports import summary_attendance_totals, summary_overdue, summary_paid
from mise.sources.datasets import read_dataset
from mise.sources.tables import Tables
from tests.conftest import data_dir


def _same(name, value):
    """The part of a value that its stand-in depends on."""
    if value is None or name not in ("Documento", "Email"):
        return value
    kept = "".join(c for c in value if c in "0123456789") if name == "Documento" else value.strip().lower()
    return kept or None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies_replace_personal_data_one_to_one(spark, scale, out_dir):
    returned = pseudonyms.publish_pseudonymised_reports(spark, data_dir(scale), output_dir=f"{out_dir}/p")
    tables = Tables(spark, data_dir(scale))
    assert returned.columns == tables.payment_detail.columns
    known = {}
    for table in schemas.REPORT_TABLES:
        before = getattr(tables, table)
        after = read_dataset(spark, f"{out_dir}/p/{pseudonyms.COPIES}", table)
        assert after.schema.simpleString() == before.schema.simpleString()
        untouched = [c for c in before.columns if c not in pseudonyms.REPLACED + pseudonyms.REMOVED]
        assert before.select(untouched).exceptAll(after.select(untouched)).isEmpty()
        assert before.count() == after.count()
        assert all(after.where(F.col(c).isNotNull()).isEmpty() for c in pseudonyms.REMOVED if c in after.columns)
        # rows that are the only ones from their place in the files can be compared cell by cell
        found = {}
        for side, rows in enumerate((before.collect(), after.collect())):
            for row in rows:
                found.setdefault((row.src_file, row.src_pos), ([], []))[side].append(row)
        for old, new in found.values():
            if len(old) == 1:
                for c in set(pseudonyms.REPLACED) & set(before.columns):
                    known.setdefault((c, _same(c, old[0][c])), set()).add(new[0][c])
    assert all(len(stand_ins) == 1 for stand_ins in known.values())
    assert all((value is None) == (stand_ins == {None}) for (_, value), stand_ins in known.items())
    distinct = [s for stand_ins in known.values() for s in stand_ins if s is not None]
    assert len(distinct) == len(set(distinct)) > 0


def test_summaries_of_the_copies_differ_in_codes_only(spark, out_dir):
    root, tables_dir = f"{out_dir}/p", data_dir("sf0.001")
    pseudonyms.publish_pseudonymised_reports(spark, tables_dir, output_dir=root)
    copied = f"{out_dir}/tables"
    Tables(spark, tables_dir).branches.write.parquet(f"{copied}/branches.parquet")
    for table in schemas.REPORT_TABLES:
        read_dataset(spark, f"{root}/{pseudonyms.COPIES}", table).write.parquet(f"{copied}/{table}.parquet")
    for summary in (summary_paid, summary_overdue, summary_attendance_totals):
        old, new = (summary(spark, d).drop("CodigoAluno") for d in (tables_dir, copied))
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty() and not old.isEmpty()


def test_the_secret_decides_and_stays_out_of_plans(spark, out_dir):
    # made-up addresses and secrets
    people = spark.createDataFrame([(" Ana@x.br", "1"), ("ana@X.br\t", "1"), (" ", None)], "Email string, CodigoAluno string")
    copies = []
    for i, secret in enumerate(["first secret", "second secret", "first secret"]):
        spark.createDataFrame([(secret,)], "value string").coalesce(1).write.text(f"{out_dir}/{i}")
        copy = pseudonyms.pseudonymised(people, pseudonyms.secret_in(spark, f"{out_dir}/{i}"))
        rows = copy.collect()
        assert secret not in copy._jdf.queryExecution().toString()
        copies.append(rows)
    assert copies[0] == copies[2] and copies[0][0] == copies[0][1] and copies[0][2] == (None, None)
    assert copies[0][0].Email != copies[1][0].Email
