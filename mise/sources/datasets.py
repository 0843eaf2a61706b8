"""Publishing named datasets and their CSV exports.

Layout under an output root:

    <root>/<dataset>/<version>-<attempt>/      Parquet files of one write
    <root>/<dataset>/_published/<seq>-<folder> one pointer per publication
    <root>/exports/<dataset>/...               the CSV export, same scheme

A write goes to a fresh folder that nothing reads yet. Publishing adds a new
pointer file, which appears whole (temporary file + rename), and readers
take the newest pointer. A reader therefore sees either the previous complete
version or the new complete one, never a partial write, on any file system
the cluster uses. Older versions are kept; removing them is left to the
owner's retention policy.

A dataset may be written by branch: each branch's rows then lie in a folder of their
own, and the file _branches in the version's folder lists the folders that make up the
version. Rows that a write leaves alone, of other branches or only added to, stay where
an earlier version put them. `read_version` reads either layout.
"""

from __future__ import annotations

import json
import tempfile
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mise.sources import fs

BRANCH_KEY = "branch"
BRANCH_LIST = "_branches"
OUTPUT_DIR_CONF = "spark.mise.outputDir"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # blanks at the ends of a value belong to it
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where datasets are published: the argument, else the session setting
    spark.mise.outputDir, else a folder inside spark.checkpoint.dir (the
    shared folder the cluster names for durable intermediate data). Only a
    local-mode session without either falls back to a private temporary
    folder."""
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/mise-published"
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder; use a private one.
        folder = tempfile.mkdtemp(prefix="mise-published-")
        spark.conf.set(OUTPUT_DIR_CONF, folder)
        return folder
    raise ValueError(
        "no output folder: pass output_dir, or set spark.mise.outputDir or spark.checkpoint.dir"
    )


def _dataset_dir(root: str, name: str, export: bool) -> str:
    return f"{root}/exports/{name}" if export else f"{root}/{name}"


def stage_parquet(df: DataFrame, root: str, name: str, version: str, branch: str | None = None,
                  kept: Sequence[str] = ()) -> str:
    """Write df to a fresh folder of the dataset; returns the folder name.

    With `branch`, the column that names a row's branch, df is written by branch, and
    the branch folders in `kept` (see branch_folders) belong to the new version too.
    Spark evens out the files' sizes: a large branch gets many files, a small one few.
    """
    folder = f"{version}-{uuid.uuid4().hex[:8]}"
    path = folder_path(root, name, folder)
    if branch is None:
        df.write.mode("errorifexists").parquet(path)
        return folder
    # the key is made after the shuffle, which so moves less
    keyed = df.hint("rebalance", branch).withColumn(BRANCH_KEY, branch_key(F.col(branch)))
    keyed.write.mode("errorifexists").partitionBy(BRANCH_KEY).parquet(path)
    spark = df.sparkSession
    written = [f"{folder}/{n}" for n in fs.list_names(spark, path) if n.startswith(f"{BRANCH_KEY}=")]
    fs.write_text_new(spark, f"{path}/{BRANCH_LIST}", "\n".join([df.schema.json(), *kept, *written]))
    return folder


def branch_key(branch: Column) -> Column:
    """What a branch's folder is called; any label makes a valid folder name."""
    return F.md5(branch)


def branch_folders(spark: SparkSession, root: str, name: str, folder: str) -> dict[str, list[str]] | None:
    """The folders that make up a version, by branch key; None if it was not written by branch."""
    listed = f"{folder_path(root, name, folder)}/{BRANCH_LIST}"
    if not fs.exists(spark, listed):
        return None
    found: dict[str, list[str]] = {}
    for part in fs.read_text(spark, listed).split("\n")[1:]:
        found.setdefault(part.rsplit("=", 1)[1], []).append(part)
    return found


def read_version(spark: SparkSession, root: str, name: str, folder: str) -> DataFrame:
    """The rows of one version of a dataset."""
    parts = branch_folders(spark, root, name, folder)
    if parts is None:
        return spark.read.parquet(folder_path(root, name, folder))
    return read_parts(spark, root, name, folder, [p for ps in parts.values() for p in ps])


def read_parts(spark: SparkSession, root: str, name: str, folder: str, parts: Sequence[str]) -> DataFrame:
    """The rows in some of the branch folders that make up a version (see branch_folders)."""
    path = folder_path(root, name, folder)
    schema = StructType.fromJson(json.loads(fs.read_text(spark, f"{path}/{BRANCH_LIST}").split("\n")[0]))
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folder_path(root, name, p) for p in parts])


def stage_csv(df: DataFrame, root: str, name: str, version: str, drop: Sequence[str] = (),
              order: Sequence[str] = ()) -> str:
    """Write the CSV export of df (header row, doubled quotes) to a fresh folder.

    The part files are gzipped: as plain text the exports are far larger than the datasets.
    With `order`, rows are sorted by those columns (nulls last) across the
    part files, through a range-partitioned sort.
    """
    folder = f"{version}-{uuid.uuid4().hex[:8]}"
    out = df.drop(*drop) if drop else df
    if order:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    out.write.mode("errorifexists").options(**CSV_OPTIONS, compression="gzip").csv(
        f"{_dataset_dir(root, name, True)}/{folder}"
    )
    return folder


def current_folder(spark: SparkSession, root: str, name: str, export: bool = False) -> str | None:
    pointers = fs.list_names(spark, f"{_dataset_dir(root, name, export)}/_published")
    pointers = [p for p in pointers if not p.startswith(".") and p.split("-", 1)[0].isdigit()]
    if not pointers:
        return None
    newest = max(pointers, key=lambda p: (int(p.split("-", 1)[0]), p))
    return newest.split("-", 1)[1]


_last_sequence = 0
_sequence_lock = threading.Lock()


def _next_sequence() -> int:
    """Increasing publication numbers: the clock in nanoseconds, never repeated
    within a process, so the newest pointer always sorts last."""
    global _last_sequence
    with _sequence_lock:
        _last_sequence = max(time.time_ns(), _last_sequence + 1)
        return _last_sequence


def publish(spark: SparkSession, root: str, name: str, folder: str, export: bool = False) -> None:
    """Make `folder` the current version of the dataset (or of its export)."""
    if current_folder(spark, root, name, export) == folder:
        return
    seq = f"{_next_sequence():020d}"
    fs.write_text_new(
        spark, f"{_dataset_dir(root, name, export)}/_published/{seq}-{folder}", folder
    )


def folder_path(root: str, name: str, folder: str, export: bool = False) -> str:
    return f"{_dataset_dir(root, name, export)}/{folder}"


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current published version of a dataset."""
    folder = current_folder(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"dataset {name} has not been published under {root}")
    return read_version(spark, root, name, folder)


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current CSV export of a dataset, every value as text."""
    folder = current_folder(spark, root, name, export=True)
    if folder is None:
        raise FileNotFoundError(f"export {name} has not been published under {root}")
    # A quoted value may hold line breaks. The null value only has to differ from the
    # empty text: a cell without quotes is null, "" is empty.
    return spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue="\u0000").csv(folder_path(root, name, folder, export=True))
