"""Where tables live: input tables in a data folder, outputs in a work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table in a data folder.

    A table is either one Parquet file ``<name>.parquet`` or a directory of that
    name (for example the event log partitioned by ``date=``).
    """
    base = data_dir.rstrip("/")
    plain = f"{base}/{name}"
    if "://" not in base and os.path.isdir(plain):
        return plain
    return f"{base}/{name}.parquet"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    This is the session's ``spark.checkpoint.dir``, which a cluster points at
    shared storage. Only a local-mode session without the setting gets a fresh
    temporary folder, which is then also made its checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can write tables and checkpoints that survive executor loss"
        )
    path = tempfile.mkdtemp(prefix="geomarts-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory, and return it."""
    path = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint directory and read back.

    For what several branches of a plan read: it is computed once, and a lost executor
    costs no more than a reread.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the session's work folder and read back.

    For jobs that go in rounds. A checkpoint keeps the size that Spark estimated for its plan,
    for a join the product of both sides. Over rounds that number gets millions of digits,
    until planning takes longer than the work and fills the driver. Files have a size of their
    own. They also take less room than a checkpoint; they stay until you prune them.
    """
    path = f"{work_dir(df.sparkSession)}/geomarts/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
