"""Session settings for running the jobs on a large cluster.

The jobs leave physical choices to Catalyst and adaptive query execution;
these settings let AQE size shuffle partitions from the data, split skewed
partitions of a join (one branch may hold a large share of the rows), and
read Parquet in splits that fit executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(
    shuffle_partitions: int = 2000,
    partition_mb: int = 256,
    file_split_mb: int = 256,
) -> dict[str, str]:
    """Settings for data of hundreds of terabytes; AQE coalesces the
    shuffle partitions down when a stage is small."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{file_split_mb}m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }


def apply(spark: SparkSession, **kwargs) -> SparkSession:
    """Set the recommended runtime settings on an existing session.

    The strict parsers rely on ANSI mode being on (the default), and the
    jobs' checkpoints go to spark.checkpoint.dir, which the cluster names.
    """
    for k, v in recommended_conf(**kwargs).items():
        spark.conf.set(k, v)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder reliable checkpoints go to: the session's spark.checkpoint.dir.

    When the setting was given after the context started, it is passed on to
    the context here. Only a local-mode session without any setting gets a
    private temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="mise-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
