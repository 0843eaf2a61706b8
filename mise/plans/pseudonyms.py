"""Copies of the report tables that outside analysts may see.

Codes, documents and the like become stand-ins: keyed hashes of the column's name and
the value. Equal values have equal stand-ins in every table, so the copies join and group
as the originals do. Nobody can find out whose a stand-in is by hashing all possible codes,
for that takes the secret. The secret lies in a file of its own, which Spark reads while the
job runs; it is neither in the copies nor in the query plans that Spark logs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise import schemas
from mise.sources import fs
from mise.sources.datasets import output_root, publish, read_dataset, stage_parquet
from mise.sources.tables import Tables

REPLACED = ["CodigoAluno", "Matricula", "Documento", "Email", "Usuario", "Professor"]
REMOVED = ["Nome", "Telefone", "Telefones", "Endereco", "Bairro", "CEP"]
COPIES = "pseudonymised"  # the copies' folder under the output root
STAND_IN_DIGITS = 32  # 128 bits: no two values of any table share a stand-in


def _identity(name: str) -> Column:
    """What makes two values of a column the same; null if there is nothing to replace."""
    value = F.col(name)
    if name == "Documento":
        value = F.regexp_replace(value, "[^0-9]", "")
    elif name == "Email":
        value = F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+\z", ""))
    else:
        return value
    return F.when(value != "", value)


def _stand_in(name: str, secret: Column) -> Column:
    # hashed twice, as in HMAC, so that a stand-in can't be extended to that of a longer value
    inner = F.sha2(F.concat(secret, F.lit(f":{name}:"), _identity(name)), 256)
    return F.substring(F.sha2(F.concat(secret, inner), 256), 1, STAND_IN_DIGITS)


def pseudonymised(table: DataFrame, secret: Column) -> DataFrame:
    """A report table row for row, with its personal data replaced or removed.

    Documents are the same if their digits are, e-mail addresses whatever their case and
    the white space around them; other values must be equal to the letter. A missing value,
    a document without digits and a blank address become null. secret is a text.
    """
    changed = {c: _stand_in(c, secret) for c in REPLACED if c in table.columns}
    changed |= {c: F.lit(None).cast(table.schema[c].dataType) for c in REMOVED if c in table.columns}
    return table.withColumns(changed)


def secret_in(spark: SparkSession, path: str) -> Column:
    """The secret of a file, as a subquery: its value is read by the job itself."""
    return spark.read.text(path, wholetext=True).agg(F.max("value")).scalar()


def publish_pseudonymised_reports(
    spark: SparkSession, tables_dir: str, secret_file: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Publish copies of the six report tables under <output>/pseudonymised.

    The same secret gives the same stand-ins in later runs, another one others. Without a
    secret_file, a random secret is made once and kept beside the output folder, in
    <output>-secrets; analysts must not be given that folder. All copies are written
    before the first is published. Returns the copy of payment_detail.
    """
    root = output_root(spark, output_dir)
    if secret_file is None:
        secret_file = f"{root}-secrets/stand-ins"
        if not fs.exists(spark, secret_file):
            fs.write_text_new(spark, secret_file, secrets.token_hex(32))
    elif not fs.read_text(spark, secret_file).strip():
        raise ValueError(f"no secret in {secret_file}")
    tables, copies = Tables(spark, tables_dir), f"{root}/{COPIES}"
    staged = {
        name: stage_parquet(pseudonymised(getattr(tables, name), secret_in(spark, secret_file)), copies, name, "copy")
        for name in schemas.REPORT_TABLES
    }
    for name, folder in staged.items():
        publish(spark, copies, name, folder)
    return read_dataset(spark, copies, "payment_detail")
