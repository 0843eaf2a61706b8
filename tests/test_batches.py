"""Append-only batch tables: repeats are skipped, failed attempts never read."""

import os
import tempfile

from mise.sources import batches

SCHEMA = "k string, v int"


def test_repeated_batch_is_skipped_and_nothing_removed(spark):
    path = tempfile.mkdtemp(prefix="mise-batches-") + "/t"
    first = batches.write_batch(spark.createDataFrame([("a", 1)], SCHEMA), path, "000000000001")
    again = batches.write_batch(spark.createDataFrame([("a", 2)], SCHEMA), path, "000000000001")
    assert first == again
    assert [tuple(r) for r in batches.read_batches(spark, path, SCHEMA).collect()] == [("a", 1)]
    assert os.path.isdir(f"{path}/{first}")


def test_uncommitted_attempt_is_not_read(spark):
    path = tempfile.mkdtemp(prefix="mise-batches-") + "/t"
    # An attempt that wrote its files but stopped before committing.
    spark.createDataFrame([("lost", 9)], SCHEMA).write.parquet(f"{path}/000000000001-deadbeef")
    batches.write_batch(spark.createDataFrame([("b", 2)], SCHEMA), path, "000000000001")
    batches.write_batch(spark.createDataFrame([], SCHEMA), path, "000000000002")
    got = sorted(tuple(r) for r in batches.read_batches(spark, path, SCHEMA).collect())
    assert got == [("b", 2)]
    assert batches.read_batches(spark, path, SCHEMA, ["000000000002"]).count() == 0
